"""Storage for intermediate results, and file system utilities.

Intermediate results are written to `scratch` under the shared `spark.checkpoint.dir` folder, so they survive executor
loss. Tables without an explicit output folder are written to the sibling `stores` folder and are never deleted.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_GLOB_CHARACTERS = "\\*?[]{},"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, fall back to a temporary folder in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tickwright-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for the tables of one job run."""
    return f"{get_checkpoint_folder(spark)}/stores/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for reuse by later steps, in a table that is deleted when the application exits.

    Unlike `DataFrame.checkpoint`, Parquet supports column pruning and gives the planner accurate size statistics.
    """
    folder = _new_scratch_folder(rows.sparkSession)
    materialized_df = _write_and_read(rows, folder)
    file_system, hadoop_path = _get_filesystem_and_path(rows.sparkSession, folder)
    file_system.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the `with` block exits."""
    folder = _new_scratch_folder(spark)
    try:
        yield lambda rows: _write_and_read(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrent_writes(
    spark: SparkSession, writes: Iterable[Callable[[], object]]
) -> None:
    """Run independent writes concurrently in the caller's job group. Any error is raised after all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that `text` matches literally."""
    return "".join(
        f"\\{character}" if character in _GLOB_CHARACTERS else character
        for character in text
    )


def qualified_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with its scheme and authority, matching how Spark reports the files under it."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob, on any file system Spark can read."""
    return sorted(
        status.getPath().toString() for status in _glob(spark, folder, pattern)
    )


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under `folder` matches a glob."""
    return len(_glob(spark, folder, pattern)) > 0


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists, without a directory listing."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def _new_scratch_folder(spark: SparkSession) -> str:
    return f"{get_checkpoint_folder(spark)}/scratch/{uuid.uuid4().hex}"


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` to Parquet and read them back, letting Spark clean up shuffle files that are no longer needed."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder))


def _glob(spark: SparkSession, folder: str, pattern: str):
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return file_system.globStatus(hadoop_path) or ()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

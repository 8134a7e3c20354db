"""Read text files as a DataFrame of lines: `file_path` (relative to the root folder), `line_id` and `line_text`."""

import gzip
import io
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    replace,
    shiftright,
    substr,
    url_decode,
)

from tickwright.operators.rows import create_local_dataframe
from tickwright.operators.slices import SLICE_COL, with_row_number
from tickwright.reporting import log
from tickwright.sources.tables import LINES_SCHEMA
from tickwright.workspace import escape_glob, has_glob_match, qualified_path

# Line numbers are computed in slices of 2 ** 18 line ids, which bounds the window partition size for large files.
_SLICE_BITS = 18


@dataclass(frozen=True)
class FileSelector:
    """Selects files matching `name` in `folders` under `root`. Both are globs, and no other folder is listed."""

    root: str
    folders: Sequence[str] = ("*",)
    name: str = "*"

    def paths(self, spark: SparkSession) -> DataFrame:
        """List each `file_path`, relative to the root, without opening the files."""
        files = self._load(spark, "binaryFile")
        return (
            create_local_dataframe(spark, "file_path string")
            if files is None
            else files.select("file_path")
        )

    def lines(self, spark: SparkSession, skip_damage: bool = False) -> DataFrame:
        """Read the lines of the plain or gzip files; `line_id` increases monotonically within each file.

        With `skip_damage`, a corrupt file yields the lines before the corruption instead of failing the read.
        """
        lines = self._load(spark, "text", lineSep="\n", ignoreCorruptFiles=skip_damage)
        if lines is None or lines.isEmpty():
            log.warning("No file to read below %s", self.root)
            return create_local_dataframe(spark, LINES_SCHEMA)
        return _to_lines_schema(lines)

    def damaged(self, spark: SparkSession) -> DataFrame:
        """Return `file_path` and the error (`damage`) for invalid gzip files. Loads each compressed file in full."""
        files = self._load(spark, "binaryFile")
        if files is None:
            return create_local_dataframe(spark, "file_path string, damage string")

        def detect_gzip_errors(contents: pa.Array) -> pa.Array:
            return pa.array(
                [_detect_gzip_error(content.as_py()) for content in contents],
                pa.string(),
            )

        # Mark the UDF nondeterministic so Spark does not decompress each file a second time for the filter.
        gzip_error = arrow_udf(detect_gzip_errors, "string").asNondeterministic()(
            "content"
        )
        return files.select("file_path", gzip_error.alias("damage")).filter(
            col("damage").isNotNull()
        )

    def _load(
        self, spark: SparkSession, file_format: str, **options: object
    ) -> DataFrame | None:
        matched_folders = [
            folder
            for folder in dict.fromkeys(self.folders)
            if has_glob_match(spark, self.root, folder)
        ]
        if not matched_folders:
            return None
        reader = spark.read.format(file_format).options(
            pathGlobFilter=self.name, recursiveFileLookup=True, **options
        )
        df = reader.load(
            [f"{escape_glob(self.root)}/{folder}" for folder in matched_folders]
        )
        return df.withColumn("file_path", _relative_path(spark, self.root))


def build_folder_globs(names: Iterable[str] | None, glob_suffix: str = "") -> list[str]:
    """Build globs for the named folders (all folders if None), with `glob_suffix` appended."""
    return (
        [f"*{glob_suffix}"]
        if names is None
        else [f"{escape_glob(name)}{glob_suffix}" for name in names if name]
    )


def filter_by_folders(lines: DataFrame, names: Iterable[str] | None) -> DataFrame:
    """Keep lines from files in the named top-level folders, or all lines if `names` is None."""
    if names is None:
        return lines
    return lines.filter(
        reduce(
            or_, (col("file_path").startswith(f"{name}/") for name in names), lit(False)
        )
    )


def read_file_lines(
    spark: SparkSession, root: str, file_paths: Sequence[str]
) -> DataFrame:
    """Read the lines of the given files. `file_paths` are relative to `root`."""
    lines = spark.read.text(
        [escape_glob(f"{root}/{path}") for path in file_paths], lineSep="\n"
    )
    return _to_lines_schema(lines.withColumn("file_path", _relative_path(spark, root)))


def stream_lines(
    spark: SparkSession,
    root: str,
    name_pattern: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream lines from files under `root` whose name matches a glob, as they arrive. See `with_line_ids`."""
    reader = spark.readStream.options(
        lineSep="\n", recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.format("text").load(escape_glob(root))
    return lines.select(
        _relative_path(spark, root).alias("file_path"), col("value").alias("line_text")
    )


def with_line_ids(batch: DataFrame) -> DataFrame:
    """Add a 0-based `line_id` per file, if missing. Needs a micro-batch of whole files; streams cannot number lines."""
    if "line_id" in batch.columns:
        return batch
    numbered_lines = with_line_numbers(
        batch.withColumn("line_id", monotonically_increasing_id())
    )
    return numbered_lines.withColumn("line_id", col("line_no") - 1).drop("line_no")


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add `line_no`, the 1-based line number within each file."""
    sliced_lines = lines.withColumn(SLICE_COL, shiftright("line_id", _SLICE_BITS))
    return with_row_number(sliced_lines, ["file_path"], ["line_id"], "line_no")


def _to_lines_schema(df: DataFrame) -> DataFrame:
    return df.select(
        monotonically_increasing_id().alias("line_id"),
        "file_path",
        col("value").alias("line_text"),
    )


def _detect_gzip_error(content: bytes) -> str | None:
    try:
        gzip.GzipFile(fileobj=io.BytesIO(content)).seek(0, io.SEEK_END)
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        return str(error)
    return None


def _relative_path(spark: SparkSession, root: str) -> Column:
    # The metadata path is percent-encoded except for plus signs; escape them so they are not decoded as spaces.
    decoded_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return substr(decoded_path, lit(len(qualified_path(spark, root)) + 2))

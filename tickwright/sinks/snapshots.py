"""Date-partitioned table snapshots."""

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickwright.operators.rows import create_local_dataframe, union_by_name
from tickwright.sinks.revisions import Revisions
from tickwright.workspace import escape_glob, find_paths

_KIND = "snapshots"


@dataclass(frozen=True)
class SnapshotStore:
    """A folder of snapshots, one Parquet partition per date. `schema` includes `snapshot_date`.

    Saving a date again supersedes its earlier snapshot, which is never read again and may be expired.
    """

    folder: str
    schema: str

    def dates(self, spark: SparkSession) -> list[dt.date]:
        """Return the dates that have a snapshot, oldest first."""
        return sorted(map(_parse_partition_date, self._revisions(spark).live()))

    def save(self, df: DataFrame, dates: Iterable[dt.date] = ()) -> None:
        """Overwrite the snapshots for only the dates in `df` or `dates`. A date with no rows gets an empty snapshot."""
        # Placeholder rows with a null `snapshot_date` create a partition for each of `dates`; `load` filters them out.
        placeholders = create_local_dataframe(
            df.sparkSession, "date date", [(day,) for day in dates]
        )
        output_df = union_by_name(
            [df.withColumn("date", col("snapshot_date")), placeholders]
        )
        self._revisions(df.sparkSession).write(
            output_df.hint("rebalance", "date"), _KIND, ["date"]
        )

    def load(
        self, spark: SparkSession, snapshot_date: dt.date | None = None
    ) -> DataFrame:
        """Load the snapshot for `snapshot_date`, or all snapshots if it is None."""
        partition_paths = [
            path
            for path in self._revisions(spark).live()
            if snapshot_date in (None, _parse_partition_date(path))
        ]
        if not partition_paths:
            return create_local_dataframe(spark, self.schema)
        df = spark.read.schema(self.schema).parquet(
            *[escape_glob(f"{self.folder}/{path}") for path in partition_paths]
        )
        return df.filter(col("snapshot_date").isNotNull())

    def load_or_build(
        self,
        spark: SparkSession,
        snapshot_date: dt.date,
        build: Callable[[], DataFrame],
    ) -> DataFrame:
        """Load the snapshot for `snapshot_date`, first creating it with `build` and saving it if it does not exist."""
        if snapshot_date not in self.dates(spark):
            self.save(
                build().withColumn("snapshot_date", lit(snapshot_date)), [snapshot_date]
            )
        return self.load(spark, snapshot_date)

    def _revisions(self, spark: SparkSession) -> Revisions:
        def merge_partition_paths(live_paths: list[str], revision: str) -> list[str]:
            new_paths = [
                f"{revision}/{path.rpartition('/')[2]}"
                for path in find_paths(spark, self.folder, f"{revision}/date=*")
            ]
            return list(
                {
                    _parse_partition_date(path): path for path in live_paths + new_paths
                }.values()
            )

        return Revisions(spark, self.folder, (_KIND,), merge_partition_paths)


def _parse_partition_date(path: str) -> dt.date:
    return dt.date.fromisoformat(path.rpartition("=")[2])

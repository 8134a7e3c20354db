"""Storage for OHLC bars of a single bar size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import StructType

from tickwright.operators.rows import create_local_dataframe
from tickwright.sinks.append import FORMAT_OPTIONS, AppendTable
from tickwright.workspace import escape_glob, has_glob_match

BAR_SCHEMA = """symbol string, ts timestamp_ntz, open double, high double, low double, close double, spread double,
    volume bigint"""

# Parquet bars are partitioned by month to limit the history an append scans. CSV bars are partitioned by symbol.
_PARTITION_COLUMN_BY_FORMAT = {"parquet": "bar_month", "csv": "symbol"}


@dataclass(frozen=True)
class BarStore:
    """An append-only bar table. `schema` declares the allowed columns.

    An existing bar takes precedence over a new one with the same symbol and timestamp. Reads return only the
    columns common to all runs.
    """

    folder: str
    file_format: str = "parquet"
    schema: str = BAR_SCHEMA

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all stored bars, or an empty DataFrame if the table does not exist yet."""
        table = self._table(self._stored_columns(spark))
        return table.read(spark).drop("bar_month", *self._dropped_columns(spark))

    def append(self, bars: DataFrame) -> None:
        """Append the bars that are not already stored, creating the table if needed."""
        spark = bars.sparkSession
        bars = bars.withColumn("bar_month", trunc(col("ts").cast("date"), "month"))
        table = self._table(self._stored_columns(spark) or bars.columns)
        missing_fields = [
            field for field in table.schema if field.name not in bars.columns
        ]
        # All files share one schema. Columns missing from this run are written as null and excluded from later reads.
        if missing_fields:
            self._dropped().append_new(
                create_local_dataframe(
                    spark, "name string", [(field.name,) for field in missing_fields]
                )
            )
        null_columns = {
            field.name: lit(None).cast(field.dataType) for field in missing_fields
        }
        table.append_new(bars.withColumns(null_columns).select(*table.schema.names))

    def _table(self, columns: list[str] | None) -> AppendTable:
        partition_column = _PARTITION_COLUMN_BY_FORMAT[self.file_format]
        declared_schema = StructType.fromDDL(
            self.schema
            + (", bar_month date" if partition_column == "bar_month" else "")
        )
        table_schema = StructType(
            [
                field
                for field in declared_schema
                if columns is None or field.name in columns
            ]
        )
        return AppendTable(
            self.folder,
            table_schema,
            ("symbol", "ts"),
            (partition_column,),
            file_format=self.file_format,
        )

    def _stored_columns(self, spark: SparkSession) -> list[str] | None:
        if not has_glob_match(
            spark,
            self.folder,
            f"{_PARTITION_COLUMN_BY_FORMAT[self.file_format]}=*/part-*",
        ):
            return None
        reader = spark.read.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        return reader.load(escape_glob(self.folder)).columns

    def _dropped(self) -> AppendTable:
        return AppendTable(f"{self.folder}/_columns/dropped", "name string", ("name",))

    def _dropped_columns(self, spark: SparkSession) -> list[str]:
        return [row.name for row in self._dropped().read(spark).collect()]

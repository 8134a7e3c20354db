"""Reader for daily FX market volatility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def read_volatility_csv(
    spark: SparkSession, path: str, column: str = "vol_portfolio"
) -> DataFrame:
    """Read (vol_date, vol_portfolio) from a CSV file that has a header and the date in its first column.

    The header is only used to find the position of `column`; the schema is explicit, not inferred.
    """
    _, *series_names = spark.read.csv(path, header=True).columns
    if column not in series_names:
        raise ValueError(
            f"{path} has no column {column}, only {', '.join(series_names)}."
        )
    schema = ", ".join(
        [
            "vol_date date",
            *(f"series_{index} double" for index in range(len(series_names))),
        ]
    )
    df = spark.read.csv(path, header=True, schema=schema).filter(
        col("vol_date").isNotNull()
    )
    return df.select(
        "vol_date", col(f"series_{series_names.index(column)}").alias("vol_portfolio")
    )

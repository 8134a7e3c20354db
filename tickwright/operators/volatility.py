"""Realised volatility of the currency market, computed from minute bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    log,
    max_by,
    min_by,
    sqrt,
    zeroifnull,
)

from tickwright.functions.market import SESSION_START_HOUR, session_date
from tickwright.functions.numbers import finite


def compute_realised_volatility(
    bars: DataFrame, start_hour: int = SESSION_START_HOUR
) -> DataFrame:
    """Compute realised volatility (the square root of summed squared log returns) per symbol and session.

    `vol_portfolio` is the session's mean volatility across symbols. Sessions are aggregated in parallel, and each
    session's opening return is then derived from the session summaries.
    """
    session_keys = ["symbol", "vol_date"]
    close = col("close")
    intraday_return = log(
        close / lag(close).over(Window.partitionBy(*session_keys).orderBy("ts"))
    )
    opening_return = log(
        col("first")
        / lag("last").over(Window.partitionBy("symbol").orderBy("vol_date"))
    )
    return (
        bars.filter(finite(close) > 0)
        .withColumn("vol_date", session_date(col("ts"), start_hour))
        .withColumn("square", intraday_return**2)
        .groupBy(*session_keys)
        .agg(
            min_by(close, "ts").alias("first"),
            max_by(close, "ts").alias("last"),
            count("square").alias("count"),
            F.sum("square").alias("squares"),
        )
        .withColumn("opening", opening_return)
        .select(
            *session_keys,
            (col("count") + col("opening").isNotNull().cast("int")).alias(
                "return_count"
            ),
            sqrt(zeroifnull("squares") + zeroifnull("opening") ** 2).alias(
                "volatility"
            ),
        )
        .filter(col("return_count") > 0)
        .withColumn(
            "vol_portfolio", avg("volatility").over(Window.partitionBy("vol_date"))
        )
    )

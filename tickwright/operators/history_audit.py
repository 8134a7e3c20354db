"""Data quality checks on each product's stored quotes before they are used in research."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lag,
    log,
    max_by,
    row_number,
    when,
)

from tickwright.functions.numbers import finite
from tickwright.functions.times import is_weekday
from tickwright.operators.panel import QUOTE_KEYS, symbol_date_window
from tickwright.workspace import materialize


def audit_histories(daily_quotes: DataFrame, products: DataFrame) -> DataFrame:
    """Report superseded and invalid quotes, shared-calendar gaps, flat runs and jumps per symbol in either table."""
    latest_quote = finite(max_by("quote", "seq"))
    valid_quote = when(latest_quote > 0, latest_quote).alias("quote")
    deduplicated = materialize(
        daily_quotes.groupBy(*QUOTE_KEYS).agg(valid_quote, count("*").alias("versions"))
    )
    load_stats = deduplicated.groupBy("symbol").agg(
        F.sum(col("versions") - 1).alias("superseded"),
        count_if(col("quote").isNull()).alias("unusable"),
    )
    return (
        products.select("symbol", "status")
        .distinct()
        .join(
            load_stats.join(
                _compute_continuity_stats(
                    deduplicated.filter(col("quote").isNotNull())
                ),
                "symbol",
                "left",
            ),
            "symbol",
            "full",
        )
        .fillna(
            0,
            [
                "superseded",
                "unusable",
                "quotes",
                "missing_days",
                "longest_hole",
                "longest_flat",
            ],
        )
    )


def _compute_continuity_stats(quotes: DataFrame) -> DataFrame:
    quote = col("quote")
    prev_quote = lag("quote").over(symbol_date_window())
    weekday_flag = is_weekday(col("quote_date")).cast("long")
    quote_changes = quotes.join(
        _count_cumulative_weekdays(quotes), "quote_date"
    ).withColumns(
        {
            "row_no": row_number().over(symbol_date_window()).cast("long"),
            "is_new": ~quote.eqNullSafe(prev_quote),
            "move": F.abs(log(quote / prev_quote)),
            "hole": col("weekdays")
            - weekday_flag
            - lag("weekdays").over(symbol_date_window()),
        }
    )
    run_start = F.max(when(col("is_new"), col("row_no"))).over(symbol_date_window())
    return (
        quote_changes.withColumn("flat", col("row_no") - run_start + 1)
        .groupBy("symbol")
        .agg(
            count("*").alias("quotes"),
            F.min("quote_date").alias("first_date"),
            F.max("quote_date").alias("last_date"),
            F.sum("hole").alias("missing_days"),
            F.max("hole").alias("longest_hole"),
            F.max("flat").alias("longest_flat"),
            F.max("move").alias("largest_move"),
        )
    )


def _count_cumulative_weekdays(quotes: DataFrame) -> DataFrame:
    """Return a running count of quoted `weekdays` per quoted date, broadcast because the calendar bounds its size."""
    running_count = count_if(is_weekday(col("quote_date"))).over(
        Window.orderBy("quote_date")
    )
    return broadcast(
        quotes.select("quote_date").distinct().withColumn("weekdays", running_count)
    )

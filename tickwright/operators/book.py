"""Build a two-sided book from one-sided ticks (symbol, side, ts, seq, price, size)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, max_by, when

from tickwright.functions.market import DEFAULT_DIGITS, mid_price, spread
from tickwright.functions.numbers import finite
from tickwright.functions.times import TimeLike, millis_between
from tickwright.operators import slices
from tickwright.operators.rows import all_not_null, union_by_name, filter_time_range

SIDES = ("BID", "ASK")
BOOK_VALUES = ("ask_price", "ask_size", "bid_price", "bid_size")

# Hours with more than ROWS_PER_SLICE rows are split into equal intervals of about that many rows. A burst can still
# skew one interval: up to 200,000 rows for millisecond ticks, or 7 million for microsecond ticks.
BOOK_SLICE, ROWS_PER_SLICE = "1h", 10_000


def book_updates(ticks: DataFrame) -> DataFrame:
    """Return one row per symbol and timestamp with each side's latest values, or null if missing or non-finite."""

    def latest_value(side: str, field: str) -> Column:
        side_seq = when(col("side") == side, col("seq"))
        return finite(max_by(field, side_seq)).alias(f"{side.lower()}_{field}")

    return (
        ticks.filter(col("side").isin(*SIDES) & all_not_null(["symbol", "ts"]))
        .groupBy("symbol", "ts")
        .agg(
            *[
                latest_value(side, field)
                for side in SIDES
                for field in ("price", "size")
            ]
        )
    )


def slice_book_updates(
    ticks: DataFrame,
    start: TimeLike | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Split `book_updates` into hourly slices, or shorter ones where a symbol has high tick volume.

    Updates before `start` are compacted into one row per symbol that holds their last non-null values.
    """
    ticks_in_range = filter_time_range(ticks, start)
    updates = book_updates(ticks_in_range)
    if start is not None:
        prior_updates = book_updates(filter_time_range(ticks, end=start)).groupBy(
            "symbol"
        )
        updates = union_by_name(
            [
                updates,
                prior_updates.agg(
                    *slices.last_non_null_aggs(["ts"], ["ts", *BOOK_VALUES])
                ),
            ]
        )
    return slices.slice_by_load(
        updates, ticks_in_range, ["symbol"], BOOK_SLICE, rows_per_slice
    )


def merge_bid_ask(
    ticks: DataFrame, start: TimeLike | None = None, end: TimeLike | None = None
) -> DataFrame:
    """Return each side's latest finite price and size at every tick timestamp, once all four values are available.

    Values are forward-filled without limit, including from before the range [`start`, `end`). Crossed books are kept.
    """
    book = _forward_fill_book(
        slice_book_updates(filter_time_range(ticks, end=end), start), BOOK_VALUES
    )
    return filter_time_range(book, start).select("symbol", "ts", *BOOK_VALUES)


def book_with_gaps(
    ticks: DataFrame,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return `merge_bid_ask` plus `gap_ms`, the time since the symbol's previous book row, with no extra shuffle."""
    book = _forward_fill_book(
        slice_book_updates(filter_time_range(ticks, end=end), start, rows_per_slice),
        [*BOOK_VALUES, "ts"],
    )
    has_opening_book = all_not_null(
        f"{slices.OPENING_COL}.{name}" for name in BOOK_VALUES
    )
    previous_ts = coalesce(
        lag("ts").over(slices.slice_window(["symbol"], ["ts"])),
        when(has_opening_book, col(f"{slices.OPENING_COL}.ts")),
    )
    gaps = book.select(
        "symbol",
        "ts",
        *BOOK_VALUES,
        millis_between(previous_ts, col("ts")).alias("gap_ms"),
    )
    return filter_time_range(gaps, start)


def with_mid_and_spread(
    book: DataFrame, instruments: DataFrame | None = None
) -> DataFrame:
    """Add `mid`, rounded to the `digits` of the symbol's instrument (5 if unknown), and `spread`."""
    scale = lit(10.0**DEFAULT_DIGITS)
    if instruments is not None:
        book = book.join(
            instruments.select("symbol", F.pow(10.0, "digits").alias("scale")),
            "symbol",
            "left",
        )
        scale = coalesce("scale", scale)
    ask, bid = col("ask_price"), col("bid_price")
    return book.withColumns(
        {"mid": mid_price(ask, bid, scale), "spread": spread(ask, bid)}
    ).drop("scale")


def _forward_fill_book(updates: DataFrame, opening_cols: Sequence[str]) -> DataFrame:
    """Forward-fill sliced updates into complete book rows, each with its slice's opening values for `opening_cols`."""
    partitioned = slices.repartition_by_slice(updates, ["symbol"])
    openings = slices.compute_openings_by_day(
        partitioned, ["symbol"], ["ts"], opening_cols
    )
    book = slices.forward_fill_from_openings(
        partitioned, openings, ["symbol"], ["ts"], BOOK_VALUES
    )
    return book.filter(all_not_null(BOOK_VALUES))

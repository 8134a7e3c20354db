"""General-purpose row and column helpers used throughout the library."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwright.functions.times import TimeLike, time_literal

Symbols = Iterable[str] | DataFrame


def create_local_dataframe(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so the planner knows its size and no Python worker is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def build_sort_key(columns: Sequence[str]) -> Column:
    """Combine columns into a sortable struct. A single column is left unwrapped, which aggregates faster."""
    return col(columns[0]) if len(columns) == 1 else struct(*columns)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all `columns` are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_salt(rows: DataFrame) -> Column:
    """Return a salt that spreads a group across partitions. Hashing the row keeps task retries deterministic."""
    return pmod(xxhash64(*rows.columns), lit(get_shuffle_partitions(rows)))


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from the latest record per key according to `order`, including null values.

    Uses an aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    if len(order) == 1:
        return rows.groupBy(*keys).agg(
            *[max_by(name, order[0]).alias(name) for name in columns]
        )
    latest_record = max_by(struct(*columns), build_sort_key(order))
    return (
        rows.groupBy(*keys).agg(latest_record.alias("newest")).select(*keys, "newest.*")
    )


def top_n(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_col`.

    Each task keeps only its local top `n` before the shuffle, so no task receives an entire skewed group. Spark does
    this automatically up to `windowGroupLimitThreshold`; for larger `n`, rows are first ranked within salted subgroups.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}.")

    def select_top_n(
        candidates: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        ranked = candidates.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*order)),
        )
        return ranked.where(col(rank_col) <= n)

    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = select_top_n(rows, [*keys, row_salt(rows)])
    return select_top_n(rows, keys)


def explode_values(rows: DataFrame, label_col: str, values: Iterable) -> DataFrame:
    """Replicate each row once per distinct value, storing the value in `label_col`."""
    return rows.withColumn(label_col, explode(lit(list(dict.fromkeys(values)))))


def explode_variants(
    rows: DataFrame, label_col: str, variants: Mapping[object, Mapping[str, Column]]
) -> DataFrame:
    """Replicate each row once per variant, applying its column expressions and storing its name in `label_col`.

    This computes multiple bar sizes, timeframes or lookbacks in a single pass over the input.
    """
    variant_cols = list(next(iter(variants.values())))
    variant_structs = [
        struct(
            lit(variant).alias(label_col),
            *[exprs[name].alias(name) for name in variant_cols],
        )
        for variant, exprs in variants.items()
    ]
    return rows.select(
        *[name for name in rows.columns if name not in variant_cols],
        inline(array(*variant_structs)),
    )


def explode_matching_labels(
    rows: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, storing the condition's name in `label_col`."""
    exploded = explode_variants(
        rows,
        label_col,
        {name: {"is_match": condition} for name, condition in conditions.items()},
    )
    return exploded.where("is_match").drop("is_match")


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns while preventing Spark from re-evaluating them in each downstream filter."""
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(dict(columns)).select(
        *other_cols, inline(array(struct(*columns)))
    )


def select_columns(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Select `keys` followed by `columns`, filling missing columns with nulls. Keep all if `columns` is empty."""
    if not columns:
        return rows
    null_col = lit(None).cast("double")
    selected_cols = [
        col(name) if name in rows.columns else null_col.alias(name)
        for name in columns
        if name not in keys
    ]
    return rows.select(*keys, *selected_cols)


def get_distinct_symbols(rows: DataFrame) -> DataFrame:
    """Return the distinct symbols in a DataFrame."""
    return rows.select("symbol").distinct()


def select_symbols(rows: DataFrame, symbols: Symbols | None) -> DataFrame:
    """Filter to the symbols in a list or in another DataFrame's `symbol` column. None keeps all rows."""
    if symbols is None:
        return rows
    if isinstance(symbols, DataFrame):
        return rows.join(symbols.select("symbol"), "symbol", "left_semi").select(
            *rows.columns
        )
    return rows.where(
        col("symbol").isin([symbols] if isinstance(symbols, str) else list(symbols))
    )


def filter_time_range(
    rows: DataFrame,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    column: str = "ts",
) -> DataFrame:
    """Filter to rows from `start` (inclusive) to `end` (exclusive). Either bound may be omitted."""
    if start is not None:
        rows = rows.where(col(column) >= time_literal(start))
    if end is not None:
        rows = rows.where(col(column) < time_literal(end))
    return rows


def union_by_name(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )

"""Finding hot keys and spreading them over many tasks, such as a product that a third of all accounts hold."""

from collections.abc import Callable, Mapping, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickwright.operators.rows import row_salt, get_shuffle_partitions

# The most keys that are ever broadcast.
MAX_HOT_KEYS = 100_000

# Grouping or sorting this many narrow rows takes under 100 MB.
ROWS_PER_TASK = 500_000


class LoadProfile(NamedTuple):
    """The `tasks` that a table needs, and the `hot` keys that would each overfill one. Those are fewer than tasks."""

    tasks: int
    hot: list


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_part: int
) -> DataFrame:
    """All keys with more than `rows_per_part` rows and the `parts` that each needs; marked for broadcast if few."""
    needs = _count_hot_key_parts(rows, keys, rows_per_part)
    first = needs.limit(MAX_HOT_KEYS + 1).toArrow()
    return (
        needs
        if len(first) > MAX_HOT_KEYS
        else broadcast(rows.sparkSession.createDataFrame(first, needs.schema))
    )


def measure_load(rows: DataFrame, key: str, rows_per_task: int) -> LoadProfile:
    """Run a job that counts the rows of each `key`, for tasks of about `rows_per_task` rows."""
    size = col("size")
    sizes = rows.groupBy(key).agg(count("*").alias("size"))
    total, hot = sizes.agg(
        F.sum(size), collect_list(when(size > rows_per_task, col(key)))
    ).first()
    fewest = min(
        get_shuffle_partitions(rows), rows.sparkSession.sparkContext.defaultParallelism
    )
    return LoadProfile(max(fewest, ceil((total or 0) / rows_per_task)), hot)


def partition_by_load(
    rows: DataFrame,
    key: str,
    collapse: Callable[[DataFrame], DataFrame],
    load: LoadProfile | None = None,
) -> DataFrame:
    """Shuffle by `key` into the tasks of `load`. Without one, the call counts the rows for tasks of `ROWS_PER_TASK`.

    A larger table thus gets more tasks, not larger ones. The rows of a hot key pass through `collapse` before the
    shuffle.
    """
    tasks, hot = load or measure_load(rows, key, ROWS_PER_TASK)
    if hot:
        is_hot = col(key).isNotNull() & col(key).isin(hot)
        rows = rows.filter(~is_hot).unionByName(collapse(rows.filter(is_hot)))
    return rows.repartition(tasks, key)


def salted_join(
    rows: DataFrame,
    lookups: Mapping[str, DataFrame],
    rows_per_salt: int = 256,
    tasks: int | None = None,
) -> DataFrame:
    """Inner-join `rows` to each lookup on its key column, spreading a frequent key over many tasks.

    Adaptive execution measures skew by a join's input and cannot see how far the output fans out. Here a key gets one
    salt per `rows_per_salt` of its rows, and only the lookup rows of such frequent keys are copied.
    """
    joined, parts, tasks = (
        rows,
        coalesce("parts", lit(1)),
        tasks or get_shuffle_partitions(rows),
    )
    for key, lookup in lookups.items():
        # A key beyond the hottest ones holds under a 100,000th of all rows, and needs no salt.
        hottest = (
            _count_hot_key_parts(rows, [key], rows_per_salt)
            .orderBy(desc("parts"), key)
            .limit(MAX_HOT_KEYS)
        )
        hot, salt = broadcast(hottest), f"{key}_salt"
        salted = joined.join(hot, key, "left").withColumn(
            salt, pmod(xxhash64(*rows.columns), parts)
        )
        copies = lookup.join(hot, key, "left").withColumn(
            salt, explode(sequence(lit(0), parts - 1))
        )
        # An explicit count keeps the small input from being coalesced into few tasks.
        left, right = (
            side.drop("parts").repartition(tasks, key, salt)
            for side in (salted, copies)
        )
        joined = left.join(right, [key, salt]).drop(salt)
    return joined


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """`groupBy(keys).agg(...)` for a summary that is joined back to rows of which one key may hold many.

    Adaptive execution splits a hot key only if both sides of the join come straight from a shuffle. Grouped by a
    struct, the summary does not count as partitioned by the keys, and gets that shuffle.
    """
    return (
        rows.groupBy(struct(*keys).alias("group"))
        .agg(*aggregates)
        .select("group.*", "*")
        .drop("group")
    )


def with_group_minimum(
    rows: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add each group's least `value` to its rows. Only the minima of the group's salted parts meet in one task."""
    parts = [*keys, "salt"]
    salted = rows.withColumn("salt", row_salt(rows)).repartition(*parts)
    minima = salted.groupBy(*parts).agg(F.min(value).alias(name))
    least = minima.withColumn(name, F.min(name).over(Window.partitionBy(*keys)))
    return salted.join(least, parts).drop("salt")


def _count_hot_key_parts(
    rows: DataFrame, keys: Sequence[str], rows_per_part: int
) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(F.ceil(count("*") / rows_per_part).alias("parts"))
        .filter(col("parts") > 1)
    )

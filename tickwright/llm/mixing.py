"""Weighted source mixing: allocate epochs by capped water-filling, then repeat and deterministically sample rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tickwright.llm.documents import (
    unique_column_name,
    has_word,
    with_lookup,
    split_into_words,
)
from tickwright.operators.rows import get_shuffle_partitions, create_local_dataframe
from tickwright.operators.slices import with_row_number, slice_by_range
from tickwright.workspace import materialize, scratch_tables


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    budget: float | None = None,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's word count (`size`), its source's `source_size` and `target`, and its number of `copies`.

    `budget` is the total number of words to allocate and defaults to the corpus size. It is split across sources in
    proportion to `weights`, either a mapping or a DataFrame with `source` and `weight` columns. A null source is
    treated as its own group, and sources without a positive weight get no allocation. Each document gets one copy per
    full epoch of its source. The final partial epoch samples documents in seeded hash order and stops within half a
    document of the target.

    Documents with no words get zero copies. Rows with the same id and text are sampled together.
    """
    spark = docs.sparkSession
    source_key = struct("source")
    if not isinstance(weights, DataFrame):
        weights = create_local_dataframe(
            spark, "source string, weight double", weights.items()
        )
    weights = weights.groupBy(source_key.alias("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    size = F.size(split_into_words(col("text"))).cast("long")
    sample_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 1)

    with scratch_tables(spark) as write_scratch:
        doc_sizes = write_scratch(
            docs.select(
                source_key.alias("source"),
                sample_hash.alias("draw"),
                size.alias("size"),
            )
        )
        sources = write_scratch(
            doc_sizes.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .join(weights, "source", "left")
        )
        sampling_plan = materialize(
            _with_sampling_cutoffs(water_fill(sources, budget, max_epochs), doc_sizes)
        )

    def build_columns(plan: Column) -> dict[str, Column]:
        copies = floor(plan["epochs"]) + when(
            sample_hash <= plan["last_draw"], 1
        ).otherwise(0)
        return {
            "source_size": plan["source_size"],
            "target": plan["epochs"] * plan["source_size"],
            "copies": when(has_word(col("text")), copies).otherwise(0),
        }

    return with_lookup(
        docs.withColumn("size", size), source_key, sampling_plan, build_columns
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times."""
    temp_col = unique_column_name(mixed, "copy")
    return mixed.withColumn(
        temp_col, explode(array_repeat(lit(0), col("copies").cast("int")))
    ).drop(temp_col)


def water_fill(
    sources: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    """Add each source's `epochs`, computed from its `source_size` and `weight` and capped at `max_epochs`.

    Each iteration caps the sources that reach `max_epochs` at the current level (words per unit of weight) and
    redistributes their excess to the rest. An iteration is a single aggregation, so this scales to any number of
    sources. If every source is capped, the remaining budget is left unallocated.
    """
    if max_epochs <= 0 or budget is not None and budget < 0:
        raise ValueError(
            "max_epochs must be positive and the budget must not be negative."
        )
    size = col("source_size")
    weight = col("weight")
    is_eligible = (size > 0) & (weight > 0) & (weight < float("inf"))
    if budget is None:
        budget = sources.agg(F.sum(size)).first()[0] or 0

    level, prev_capped_size = 0.0, -1
    while True:
        is_capped = level * weight >= max_epochs * size
        sums = F.sum(when(is_capped, size)), F.sum(when(~is_capped, weight))
        capped_size, uncapped_weight = (
            value or 0 for value in sources.filter(is_eligible).agg(*sums).first()
        )
        if not uncapped_weight or capped_size <= prev_capped_size:
            epochs = when(is_capped, float(max_epochs)).otherwise(level * weight / size)
            return sources.withColumn(
                "epochs", when(is_eligible, epochs).otherwise(0.0)
            )
        level = (budget - max_epochs * capped_size) / uncapped_weight
        prev_capped_size = capped_size


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the distinct sources, sorted by code point with nulls last."""
    order_by = [col("source").asc_nulls_last()]
    numbered = with_row_number(
        slice_by_range(docs.select("source").distinct(), [], order_by),
        [],
        order_by,
        "place",
    )
    weight = lit([float(weight) for weight in cycle])[(col("place") - 1) % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def _with_sampling_cutoffs(sources: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add `last_draw`, the inclusive hash cutoff for each source's partial epoch.

    To avoid sorting an entire source, cumulative sums over hash ranges locate the range that contains the cutoff,
    and only that range is sorted.
    """

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")

    range_bits = get_shuffle_partitions(doc_sizes).bit_length() + 2
    bucketed = doc_sizes.withColumn("range", shiftright("draw", 63 - range_bits))
    partial_targets = sources.select(
        "source", (col("epochs") % 1 * col("source_size")).alias("wanted")
    )
    cutoff_ranges = (
        bucketed.groupBy("source", "range")
        .agg(F.sum("size").alias("size"))
        .join(partial_targets, "source")
        .withColumn("wanted", col("wanted") - sum_preceding_words("range"))
        .filter((col("wanted") > 0) & (col("wanted") <= col("size")))
    )
    cutoffs = (
        bucketed.join(cutoff_ranges.drop("size"), ["source", "range"])
        .groupBy("source", "wanted", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "taken",
            when(
                sum_preceding_words("draw") + col("size") / 2 < col("wanted"),
                col("draw"),
            ),
        )
        .groupBy("source")
        .agg(coalesce(F.max("taken"), F.min("draw") - 1).alias("last_draw"))
    )
    return sources.join(cutoffs, "source", "left")

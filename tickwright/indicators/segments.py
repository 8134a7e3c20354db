"""Compute recursive indicators on series too long for one task, with results identical to a sequential pass.

A series is split into segments, and each segment's initial state must equal its predecessor's final state. All
segments first run in parallel with empty state. Those whose initial state changed are then recomputed until the
states converge to an exact fixed point. Because moving averages decay and stops reset on reversal, this takes two
passes unless a series is flat for an entire segment; each such segment adds one pass over that segment only.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, floor, sequence
from pyspark.sql.types import ArrayType, DoubleType

from tickwright.indicators.prices import Prices
from tickwright.indicators.series import extended_schema, with_results
from tickwright.operators.rows import create_local_dataframe
from tickwright.operators.slices import with_row_number, slice_by_time
from tickwright.workspace import materialize, scratch_tables

SERIES_ROW, SEGMENT = "series_row", "segment"

Formulas = Callable[[Prices], Mapping[str, np.ndarray]]


def split_into_segments(
    df: DataFrame, keys: Sequence[str], order: str, segment_rows: int
) -> DataFrame:
    """Add zero-based `SERIES_ROW` and `SEGMENT` columns and materialize the result. `order` must be a time column."""
    row_index = col(SERIES_ROW) - 1
    with scratch_tables(df.sparkSession) as stage:
        numbered = with_row_number(
            slice_by_time(stage(df), "1d", order), keys, [order], SERIES_ROW
        )
        return materialize(
            numbered.withColumns(
                {SERIES_ROW: row_index, SEGMENT: floor(row_index / segment_rows)}
            )
        )


def with_lookback_rows(
    segments: DataFrame, segment_rows: int, lookback_rows: int
) -> DataFrame:
    """Copy the preceding `lookback_rows` rows into each segment, flagged with `is_history`."""
    last_segment = floor((col(SERIES_ROW) + lookback_rows) / segment_rows)
    replicated = segments.withColumn(SEGMENT, explode(sequence(SEGMENT, last_segment)))
    return replicated.withColumn(
        "is_history", col(SERIES_ROW) < col(SEGMENT) * segment_rows
    )


def compute_initial_states(
    segments: DataFrame,
    keys: Sequence[str],
    input_cols: Sequence[str],
    formulas: Formulas,
) -> DataFrame:
    """Compute the initial `state` of every segment after a series' first. `input_cols` are passed to `Prices`."""
    segment_keys = [*keys, SEGMENT]
    non_final_segments = (
        segments.filter(col(SEGMENT) > 0)
        .select(*keys, (col(SEGMENT) - 1).alias(SEGMENT))
        .distinct()
    )
    schema = extended_schema(
        segments.select(*segment_keys), ["state"], ArrayType(ArrayType(DoubleType()))
    )

    def compute_final_state(segment: pa.Table, initial_state: pa.Table) -> pa.Table:
        prices, _ = _evaluate_formulas(
            segment.sort_by(SERIES_ROW), initial_state, input_cols, formulas
        )
        state = pa.array([prices.closing], pa.list_(pa.list_(pa.float64())))
        return segment.select(segment_keys)[:1].append_column("state", state)

    initial_states = create_local_dataframe(segments.sparkSession, schema)
    pending = non_final_segments
    while not pending.isEmpty():
        cogroup_inputs = (
            segments.select(*segment_keys, SERIES_ROW, *set(input_cols)),
            initial_states,
        )
        grouped_rows, grouped_states = (
            df.join(pending, segment_keys, "left_semi").groupBy(*segment_keys)
            for df in cogroup_inputs
        )
        propagated_states = (
            grouped_rows.cogroup(grouped_states)
            .applyInArrow(compute_final_state, schema)
            .withColumn(SEGMENT, col(SEGMENT) + 1)
        )
        joined = propagated_states.join(
            initial_states.withColumnRenamed("state", "before"), segment_keys, "full"
        )
        is_new = col("state").isNotNull() & ~col("state").eqNullSafe(col("before"))
        merged = materialize(
            joined.select(
                *segment_keys,
                coalesce("state", "before").alias("state"),
                is_new.alias("is_new")
            )
        )
        initial_states, pending = merged.drop("is_new"), non_final_segments.join(
            merged.filter("is_new"), segment_keys, "left_semi"
        )
    return initial_states


def add_segment_columns(
    segments: DataFrame,
    initial_states: DataFrame,
    keys: Sequence[str],
    input_cols: Sequence[str],
    formulas: Formulas,
    output_cols: Sequence[str],
) -> DataFrame:
    """Add `output_cols` by evaluating the formulas per segment, seeded with states from `compute_initial_states`."""

    def append_outputs(segment: pa.Table, initial_state: pa.Table) -> pa.Table:
        segment = segment.sort_by(SERIES_ROW)
        return with_results(
            segment,
            _evaluate_formulas(segment, initial_state, input_cols, formulas)[1],
            output_cols,
        )

    cogrouped = segments.groupBy(*keys, SEGMENT).cogroup(
        initial_states.groupBy(*keys, SEGMENT)
    )
    return cogrouped.applyInArrow(
        append_outputs, extended_schema(segments, output_cols)
    )


def _evaluate_formulas(
    segment: pa.Table,
    initial_state: pa.Table,
    input_cols: Sequence[str],
    formulas: Formulas,
) -> tuple[Prices, Mapping]:
    state = initial_state["state"][0].as_py() if len(initial_state) else ()
    prices = Prices(
        *(segment[name].to_numpy() for name in (SERIES_ROW, *input_cols)), opening=state
    )
    with np.errstate(all="ignore"):
        return prices, formulas(prices)

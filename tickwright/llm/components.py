"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from tickwright.operators.skew import aggregate_for_skew_join
from tickwright.workspace import materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `root`, the smallest node in its component. Root nodes themselves are omitted.

    `edges` must have two columns of the same orderable type. The number of iterations is logarithmic in component
    size. Neighbours of high-degree nodes are partially aggregated to their minimum rather than collected in one task.
    """
    oriented = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    star_edges = oriented.filter(col("node") != col("root"))
    with scratch_tables(edges.sparkSession) as persist:
        while True:
            star_edges = persist(_small_star(_large_star(star_edges)))
            if star_edges.filter("moved").isEmpty():
                return materialize(star_edges.drop("moved"))


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return aggregate_for_skew_join(edges, ["node"], F.min("root")).toDF(
        join_key, "least"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = edges.join(_min_neighbours(edges, "root"), "root", "left")
    return joined.select(
        "node",
        coalesce("least", "root").alias("root"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    is_moved = col("root") != col("least")
    return (
        edges.join(_min_neighbours(edges, "node"), "node")
        .groupBy(
            when(is_moved, col("root")).otherwise(col("node")).alias("node"),
            col("least").alias("root"),
        )
        .agg(bool_or(col("moved") | is_moved).alias("moved"))
    )

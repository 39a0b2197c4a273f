"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step relinks
edges to smaller nodes without adding any; a chain of n nodes converges in about log n steps.
"""

from collections.abc import Callable
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from eventmart.operators.skew import join_lookup
from eventmart.sources.scratch import MaterializationSlot

# A graph with at most this many edges is not worth shuffling. It runs the same steps in a single
# task, with several steps per job.
EDGES_PER_TASK = 100_000
_STEPS_PER_JOB = 4

_MinNeighbourFn = Callable[[DataFrame, str], DataFrame]


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``edges`` has two columns, the endpoints of an undirected edge.
    """
    endpoint_cols = edges.columns
    slot = MaterializationSlot()
    # ``rested`` counts the steps since an edge last changed. After one step of each kind with no
    # changes, the graph has converged: every component is a star centred on its smallest node.
    metric_exprs = {"edges": count("*"), "rested": F.min("rested")}
    edges, metrics = slot.store_measured(
        edges.select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        )
        .filter(col("high") != col("low"))
        .distinct()
        .withColumn("rested", lit(0)),
        **metric_exprs,
    )
    steps = cycle([_large_star, _small_star])
    while metrics["edges"] and metrics["rested"] < 2:
        if metrics["edges"] > edges_per_task:
            edges = next(steps)(edges, _min_neighbour_by_join)
        else:
            edges = edges.coalesce(1)
            for step in islice(steps, _STEPS_PER_JOB):
                edges = step(edges, _min_neighbour_by_window)
        edges, metrics = slot.store_measured(edges, **metric_exprs)
    return edges.select("high", "low").toDF("node", "root")


def _large_star(edges: DataFrame, with_smallest: _MinNeighbourFn) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    changed = col("smallest").isNotNull()
    return _relink_edges(
        with_smallest(edges, "low"), col("high"), coalesce("smallest", "low"), changed
    )


def _small_star(edges: DataFrame, with_smallest: _MinNeighbourFn) -> DataFrame:
    """Link each node's smaller neighbours to the smallest of them."""
    changed = col("low") != col("smallest")
    high = when(changed, col("low")).otherwise(col("high"))
    return _relink_edges(with_smallest(edges, "high"), high, col("smallest"), changed)


def _relink_edges(
    edges: DataFrame, high: Column, low: Column, changed: Column
) -> DataFrame:
    unchanged_steps = when(changed, 0).otherwise(col("rested") + 1)
    return (
        edges.select(
            high.alias("high"), low.alias("low"), unchanged_steps.alias("rested")
        )
        .groupBy("high", "low")
        .agg(F.min("rested").alias("rested"))
    )


def _min_neighbour_by_join(edges: DataFrame, end: str) -> DataFrame:
    """Add ``smallest``, the minimum among the smaller neighbours of each edge's ``end`` node.

    High-degree nodes are salted to avoid join skew.
    """
    min_neighbour_df = edges.groupBy("high").agg(F.min("low")).toDF(end, "smallest")
    other_end = "high" if end == "low" else "low"
    return join_lookup(edges, min_neighbour_df, end, spread_by=other_end, how="left")


def _min_neighbour_by_window(edges: DataFrame, end: str) -> DataFrame:
    """Like :func:`_min_neighbour_by_join`, but scan the edges once so that steps can be chained."""
    # Emit each edge twice: one copy supplies ``low`` as a candidate for its ``high`` node, and the
    # other (``asks``) looks up the minimum candidate for its ``end`` node.
    node = when(col("asks"), col(end)).otherwise(col("high"))
    candidate = when(~col("asks"), col("low"))
    return (
        edges.withColumn("asks", explode(lit([False, True])))
        .withColumn("smallest", F.min(candidate).over(Window.partitionBy(node)))
        .filter("asks")
    )

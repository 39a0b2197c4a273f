"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, zeroifnull

from eventmart.operators.skew import HotKeys, get_shuffle_partitions
from eventmart.sources.scratch import MaterializationSlot, materialize_with_metrics

# Small graphs use fewer partitions than the session's shuffle partition count.
_EDGES_PER_PARTITION = 100_000


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s ``score`` with a fixed number of iterations from uniform scores.

    ``edges`` has one row per ``source`` and ``target``, with a positive ``weight``. Every node must
    appear as a target; a row with a null source adds a node without adding an edge. A dangling node
    (one without outgoing edges) distributes its score evenly across all nodes.

    All joins are sort-merge joins. Without the hints, Spark would collect and broadcast the scores
    of all nodes in every iteration.
    """
    nodes_df, graph_counts = materialize_with_metrics(
        edges.groupBy(col("target").alias("node")).count(),
        nodes=greatest(count("*"), lit(1)),
        edges=zeroifnull(F.sum("count")),
    )
    links_df = edges.filter(col("source").isNotNull()).withColumnRenamed(
        "source", "node"
    )
    hot_keys = HotKeys(links_df, "node")
    transitions_df = _normalize_edge_weights(
        links_df, hot_keys, graph_counts["edges"]
    ).persist()

    # A score is a base common to all nodes plus the node's incoming contributions. Scores sum to 1,
    # so the base is derived from the contribution total, a metric collected during the write.
    contribs_df = nodes_df.select("node", lit(0.0).alias("received"))
    base_score = 1 / graph_counts["nodes"]
    slot = MaterializationSlot()
    try:
        for _ in range(iterations):
            contribution = (
                damping * col("share") * (base_score + zeroifnull("received"))
            )
            contribs_df, metrics = slot.store_measured(
                transitions_df.join(
                    hot_keys.repeat(contribs_df).hint("merge"),
                    hot_keys.join_keys,
                    "left",
                )
                .groupBy(col("target").alias("node"))
                .agg(F.sum(contribution).alias("received")),
                total=zeroifnull(F.sum("received")),
            )
            base_score = (1 - metrics["total"]) / graph_counts["nodes"]
    finally:
        transitions_df.unpersist()
    score = base_score + zeroifnull("received")
    return nodes_df.join(contribs_df.hint("merge"), "node", "left").select(
        "node", score.alias("score")
    )


def _normalize_edge_weights(
    links_df: DataFrame, hot_keys: HotKeys, num_edges: int
) -> DataFrame:
    """Compute each edge's ``share`` of its source's total outgoing weight.

    The result is partitioned and sorted by the join keys so that no iteration shuffles the edges.
    """
    out_weights_df = links_df.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    num_partitions = min(
        num_edges // _EDGES_PER_PARTITION + 1,
        get_shuffle_partitions(links_df.sparkSession),
    )
    return (
        hot_keys.salt(links_df, spread_by="target")
        .join(hot_keys.repeat(out_weights_df).hint("merge"), hot_keys.join_keys)
        .select(
            *hot_keys.join_keys,
            "target",
            (col("weight") / col("outgoing")).alias("share"),
        )
        .repartition(num_partitions, *hot_keys.join_keys)
        .sortWithinPartitions(*hot_keys.join_keys)
    )

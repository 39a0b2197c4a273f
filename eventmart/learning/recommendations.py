"""Item-to-item recommendations based on the items that visitors view consecutively.

The model ranks each item's neighbours by the number of visitors who moved between the two in either
direction. Using only consecutive transitions keeps the cost linear, even for very long histories.

A visitor's own items are also ranked, most visited first. The r-th neighbour of their k-th item has
*distance* k * r, and the r-th most popular item has a fixed multiple of r. The unseen items with
the lowest distance are recommended. The popularity baseline gives an upper bound on that distance,
so pruning neighbours beyond it is exact, and n items need about n log n candidates.

Candidates are shuffled in *blocks*: arrays of ``items`` with consecutive ranks from ``start``, each
at a distance of ``step`` times its rank. Blocks are exploded into rows only for long histories.
"""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bitwise_not,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
)

from eventmart.analytics.items import select_valid_interactions, build_item_transitions
from eventmart.learning.stored import JsonSerializable
from eventmart.operators.merge import top_n_per_key
from eventmart.operators.ordered import add_row_numbers
from eventmart.operators.skew import HotKeys, join_lookup
from eventmart.sources.scratch import materialize
from eventmart.sources.warehouse import Snapshot, Warehouse
from eventmart.tables import Table

log = logging.getLogger(__name__)

ITEM_NEIGHBOURS = Table(
    "models.ranked_neighbours",
    {"item": "bigint", "rank": "bigint", "itemid": "bigint", "visitors": "bigint"},
)
ITEM_POPULARITY = Table(
    "models.ranked_items", {"itemid": "bigint", "rank": "bigint", "visitors": "bigint"}
)

DEFAULT_TOP_K = 10

# Popular items are weighted like the neighbours of the item at this rank in a visitor's history.
_POPULARITY_RANK_WEIGHT = 4
# Rankings are split into blocks of this size, so array length does not grow with history size.
_RANKS_PER_ROW = 1024
# Histories up to this size have few enough candidates to sort in a single array.
_SHORT_HISTORY = 1024


@dataclass(frozen=True)
class HitRates(JsonSerializable):
    """Hit rates over the visitors who later interacted with a known item they had not seen."""

    judged: int
    model: float | None
    popularity: float | None


def build_visitor_histories(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks to one row per visitor and item, with ``visits`` and ``last_visit``."""
    return materialize(
        select_valid_interactions(clicks)
        .groupBy("visitorid", "itemid")
        .agg(count("*").alias("visits"), F.max("timestamp").alias("last_visit"))
    )


def train(warehouse: Warehouse, clicks: DataFrame, history: DataFrame) -> None:
    """Compute and publish the item neighbour and popularity rankings.

    ``history`` is the output of :func:`build_visitor_histories` for ``clicks``.
    """
    item_counts = materialize(
        history.groupBy("itemid").agg(count("*").alias("visitors"))
    )
    with warehouse.publishing() as draft:
        draft.replace(
            ITEM_NEIGHBOURS,
            _rank_items(_count_item_transitions(clicks), ["item"], "rank", "visitors"),
        )
        draft.replace(ITEM_POPULARITY, _rank_items(item_counts, [], "rank", "visitors"))


def recommend_popular(
    model: Snapshot, history: DataFrame, length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each visitor's most popular unseen items, with their ``place`` and ``distance``.

    For a visitor who has seen n items, these are within the top n + ``length`` ranks. Stopping
    there is exact and keeps the candidate count close to the row count of the history.
    """
    history_sizes = _get_history_sizes(history)
    depths = history_sizes.select(
        "visitorid",
        lit(_POPULARITY_RANK_WEIGHT).alias("step"),
        (col("size") + length).alias("depth"),
    )
    blocks = _get_candidate_blocks(depths, model.read(ITEM_POPULARITY), [])
    return _top_k_unseen(blocks, history, history_sizes, length)


def recommend(
    model: Snapshot, history: DataFrame, popular: DataFrame, length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each visitor's nearest unseen items, ranked by ``place``.

    ``popular`` is the output of :func:`recommend_popular`.
    """
    max_distances = materialize(
        popular.groupBy("visitorid").agg(F.max("distance").alias("reach"))
    )
    ranked_history = _rank_items(
        history, ["visitorid"], "own_place", "visits", "last_visit"
    )
    depths = ranked_history.join(max_distances, "visitorid").select(
        "visitorid",
        col("own_place").alias("step"),
        col("itemid").alias("item"),
        floor(col("reach") / col("own_place")).alias("depth"),
    )
    neighbour_blocks = _get_candidate_blocks(
        materialize(depths), model.read(ITEM_NEIGHBOURS), ["item"]
    )
    blocks = neighbour_blocks.unionByName(
        _to_singleton_blocks(popular, col("distance"))
    )
    return _top_k_unseen(blocks, history, _get_history_sizes(history), length)


def evaluate(
    model: Snapshot,
    history: DataFrame,
    recommendations: DataFrame,
    popular: DataFrame,
    test_clicks: DataFrame,
) -> HitRates:
    """Compute and log the hit rates of ``recommendations`` and ``popular`` on ``test_clicks``."""
    join_keys = ["visitorid", "itemid"]
    hit_columns = ("in_model", "in_popular")
    interactions = materialize(
        select_valid_interactions(test_clicks).select(*join_keys).distinct()
    )
    known_items = model.read(ITEM_POPULARITY).select("itemid")
    metrics = (
        join_lookup(
            interactions, known_items, "itemid", spread_by="visitorid", how="left_semi"
        )
        .join(history, join_keys, "left_anti")
        .join(
            recommendations.select(*join_keys, col("place").alias("in_model")),
            join_keys,
            "left",
        )
        .join(
            popular.select(*join_keys, col("place").alias("in_popular")),
            join_keys,
            "left",
        )
        .groupBy("visitorid")
        .agg(*(F.min(name).alias(name) for name in hit_columns))
        .join(recommendations.filter(col("place") == 1), "visitorid", "left_semi")
        .agg(count("*"), *(try_divide(count(name), count("*")) for name in hit_columns))
    )
    hit_rates = HitRates(*metrics.first())
    log.info("hit rates of the recommendations: %s", asdict(hit_rates))
    return hit_rates


def _count_item_transitions(clicks: DataFrame) -> DataFrame:
    """Count distinct visitors who moved between ``item`` and ``itemid`` in either direction."""
    endpoints = ("itemid", "came_from")
    forward_edge = struct(col("low").alias("item"), col("high").alias("itemid"))
    reverse_edge = struct(col("high").alias("item"), col("low").alias("itemid"))
    return materialize(
        build_item_transitions(clicks)
        .filter(col("itemid") != col("came_from"))
        .groupBy(least(*endpoints).alias("low"), greatest(*endpoints).alias("high"))
        .agg(count_distinct("visitorid").alias("visitors"))
        .select(inline(array(forward_edge, reverse_edge)), "visitors")
    )


def _rank_items(
    rows: DataFrame, keys: list[str], name: str, *order_by_desc: str
) -> DataFrame:
    """Rank items per key by integer columns in descending order, breaking ties by lowest id."""
    sort_keys = {f"_reversed_{column}": bitwise_not(column) for column in order_by_desc}
    ranked = add_row_numbers(
        rows.withColumns(sort_keys), keys, [*sort_keys, "itemid"], name
    )
    return ranked.drop(*sort_keys)


def _get_history_sizes(history: DataFrame) -> DataFrame:
    """Return the number of items in each visitor's history as ``size``."""
    return materialize(history.groupBy("visitorid").agg(count("*").alias("size")))


def _get_candidate_blocks(
    depths: DataFrame, ranking: DataFrame, keys: list[str]
) -> DataFrame:
    """For each row of ``depths``, return the blocks covering ranks 1 to ``depth`` for its key."""
    join_keys = [*keys, "start"]
    block_start = col("rank") - (col("rank") - 1) % _RANKS_PER_ROW
    sorted_items = sort_array(collect_list(struct("rank", "itemid")))["itemid"]
    blocks = ranking.groupBy(*keys, block_start.alias("start")).agg(
        sorted_items.alias("items")
    )
    block_starts = explode(sequence(lit(1), "depth", lit(_RANKS_PER_ROW)))
    required_blocks = depths.filter(col("depth") > 0).withColumn("start", block_starts)
    hot_keys = HotKeys(required_blocks, join_keys[0])
    slice_length = least(col("depth") - col("start") + 1, lit(_RANKS_PER_ROW)).cast(
        "int"
    )
    return (
        hot_keys.salt(required_blocks, spread_by="visitorid")
        .join(hot_keys.repeat(blocks), [*hot_keys.join_keys, *join_keys[1:]])
        .select(
            "visitorid",
            "step",
            "start",
            F.slice("items", 1, slice_length).alias("items"),
        )
    )


def _to_singleton_blocks(rows: DataFrame, distance: Column) -> DataFrame:
    """Convert each row to a single-item block at the given distance."""
    items = array("itemid").alias("items")
    return rows.select(
        "visitorid", distance.alias("step"), lit(1).alias("start"), items
    )


def _top_k_unseen(
    blocks: DataFrame, history: DataFrame, history_sizes: DataFrame, length: int
) -> DataFrame:
    """Return each visitor's nearest candidates. Seen items get distance 0 and are filtered out."""
    blocks = blocks.unionByName(_to_singleton_blocks(history, lit(0)))
    heavy_visitors = materialize(
        history_sizes.filter(col("size") > _SHORT_HISTORY).select("visitorid")
    )
    light_top_k = _top_k_with_arrays(
        blocks.join(heavy_visitors, "visitorid", "left_anti"), length
    )
    heavy_top_k = _top_k_with_rows(
        blocks.join(heavy_visitors, "visitorid", "left_semi"), length
    )
    return materialize(light_top_k.unionByName(heavy_top_k))


def _top_k_with_arrays(blocks: DataFrame, length: int) -> DataFrame:
    """Collect each visitor's blocks in one shuffle and select the top k with array functions."""

    def expand_block(block: Column) -> Column:
        return transform(
            block["items"],
            lambda item, index: struct(
                (block["step"] * (block["start"] + index)).alias("distance"),
                item.alias("itemid"),
            ),
        )

    collected_blocks = collect_list(struct("step", "start", "items"))
    candidates = col("ways")
    seen_items = F.filter(candidates, lambda candidate: candidate["distance"] == 0)[
        "itemid"
    ]
    # array_except deduplicates, keeping the first occurrence of each item and preserving order.
    top_items = F.slice(array_except(candidates["itemid"], seen_items), 1, length)
    best_candidate = element_at(
        candidates, array_position(candidates["itemid"], col("itemid")).cast("int")
    )
    return (
        blocks.groupBy("visitorid")
        .agg(
            sort_array(flatten(transform(collected_blocks, expand_block))).alias("ways")
        )
        .select("visitorid", "ways", posexplode(top_items).alias("at", "itemid"))
        .select(
            "visitorid",
            (col("at") + 1).alias("place"),
            "itemid",
            best_candidate["distance"].alias("distance"),
        )
    )


def _top_k_with_rows(blocks: DataFrame, length: int) -> DataFrame:
    """Like :func:`_top_k_with_arrays`, but distribute a visitor's candidates across all tasks."""
    candidates = (
        blocks.select(
            "visitorid", "step", "start", posexplode("items").alias("at", "itemid")
        )
        .groupBy("visitorid", "itemid")
        .agg(F.min(col("step") * (col("start") + col("at"))).alias("distance"))
        .filter(col("distance") > 0)
    )
    return top_n_per_key(
        candidates, ["visitorid"], ["distance", "itemid"], length, "place"
    )

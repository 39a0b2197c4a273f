"""Test shuffles and broadcasts in the item jobs by inspecting the plans they materialize."""

import random

import pytest

from eventmart.analytics import items
from eventmart.learning import recommendations
from eventmart.sources.dataset import TABLE_SCHEMAS
from eventmart.sources.scratch import MaterializationSlot
from tests.rows import create_df, collect_rows, settings
from tests.test_scaling import plan_of


def make_clicks_df(spark, visits):
    rows = [
        (pos, 1, pos, visitor, None, item, None)
        for pos, (visitor, item) in enumerate(visits)
    ]
    return create_df(spark, TABLE_SCHEMAS["clickstream"], rows)


def spy_on_materialize(monkeypatch, inspect_fn):
    """Return a list that records ``inspect_fn(rows)`` for each subsequent materialization."""
    recorded = []
    original_store = MaterializationSlot.store

    def store_spy(slot, rows, *partition_by):
        recorded.append(inspect_fn(rows))
        return original_store(slot, rows, *partition_by)

    monkeypatch.setattr(MaterializationSlot, "store", store_spy)
    return recorded


def test_pagerank_scores_are_never_broadcast(spark, monkeypatch):
    plans = spy_on_materialize(monkeypatch, plan_of)
    ranked_df = items.compute_item_pagerank(
        make_clicks_df(spark, [(1, step % 4) for step in range(5)])
    )
    assert len(plans) > 20
    assert not any("BroadcastExchange" in plan for plan in [*plans, plan_of(ranked_df)])
    assert collect_rows(ranked_df) == [
        (item, pytest.approx(0.25), 1) for item in range(4)
    ]


def largest_shuffle(rows):
    """Execute ``rows`` and return the maximum number of records written by a single shuffle."""

    def max_shuffle_records(node):
        children = node.children()
        metric = node.metrics().get("shuffleRecordsWritten")
        node_records = metric.get().value() if metric.isDefined() else 0
        return max(
            [
                node_records,
                *(
                    max_shuffle_records(children.apply(i))
                    for i in range(children.size())
                ),
            ]
        )

    rows.collect()
    return max_shuffle_records(rows._jdf.queryExecution().executedPlan())


def train_on_visits(warehouse, visits):
    clicks_df = make_clicks_df(warehouse.spark, visits)
    history_df = recommendations.build_visitor_histories(clicks_df)
    recommendations.train(warehouse, clicks_df, history_df)
    return warehouse.snapshot(), history_df


def collect_recommendations(model, history_df):
    popular_df = recommendations.recommend_popular(model, history_df)
    return collect_rows(recommendations.recommend(model, history_df, popular_df))


def test_candidates_are_not_shuffled_as_individual_rows(spark, warehouse, monkeypatch):
    rng = random.Random(0)
    visits = [
        (visitor, item) for visitor in range(200) for item in rng.sample(range(200), 20)
    ]
    model, history_df = train_on_visits(warehouse, visits)
    shuffle_sizes = spy_on_materialize(monkeypatch, largest_shuffle)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, spark_conf):
        assert len(collect_recommendations(model, history_df)) == 2_000
    assert len(visits) <= max(shuffle_sizes) <= 3 * len(visits)


def test_recommendations_are_independent_of_candidate_chunking(warehouse, monkeypatch):
    rng = random.Random(1)
    visits = [
        (size, item) for size in range(1, 25) for item in rng.sample(range(30), size)
    ]
    model, history_df = train_on_visits(warehouse, visits)
    baseline = collect_recommendations(model, history_df)
    monkeypatch.setattr(recommendations, "_RANKS_PER_ROW", 3)
    monkeypatch.setattr(recommendations, "_SHORT_HISTORY", 12)
    assert collect_recommendations(model, history_df) == baseline

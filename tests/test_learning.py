"""Test the models against simple baselines on held-out data and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from eventmart.functions.times import to_epoch_ms
from eventmart.learning import abnormal, queries, recommendations, returns, segments
from eventmart.sources.dataset import TABLE_SCHEMAS
from tests import awkward_data
from tests.comparison import run_sql, fetch_sql_rows
from tests.rows import create_df, collect_rows, collect_values

RETURN_CUTOFF = "TIMESTAMP '2023-12-27'"
ITEM_CUTOFF = to_epoch_ms(datetime(2024, 1, 18))


def write_filtered_dataset(data_dir, target: Path, table, condition):
    """Write a dataset with only the rows of ``table`` in ``data_dir`` that match ``condition``."""
    rows = fetch_sql_rows(data_dir, f"SELECT * FROM {table} WHERE {condition}")
    return awkward_data.write(target, {table: rows})


def area_under_roc(labels, scores):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return rank_sum / (positives * (len(labels) - positives))


def within_cluster_sum_of_squares(clusters):
    return sum(((points - points.mean(axis=0)) ** 2).sum() for points in clusters)


def test_segments_converge_and_are_tighter_than_equal_size_buckets(spark, shop_data):
    users = (
        queries.segment_users(spark, shop_data)
        .toPandas()
        .sort_values(["events", "user_id"])
    )
    points = np.log1p(users[list(segments.FEATURES)].to_numpy())
    labels = users.segment.to_numpy()
    assert set(labels) == set(range(5))
    clusters = [points[labels == segment] for segment in range(5)]
    distances = [
        ((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters
    ]
    assert np.mean(np.argmin(distances, axis=0) == labels) >= 0.95
    assert within_cluster_sum_of_squares(clusters) <= within_cluster_sum_of_squares(
        np.array_split(points, 5)
    )


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
def test_every_user_has_activity_counts_and_a_segment(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts_sql = """
        SELECT user_id, count(*) AS events, count(DISTINCT event_ts::DATE) AS active_days,
               count(*) FILTER (event_type = 'purchase') AS purchases
        FROM fact_events GROUP BY ALL ORDER BY ALL"""
    result = collect_rows(queries.segment_users(spark, data_dir))
    assert [row[:4] for row in result] == fetch_sql_rows(data_dir, counts_sql)
    assert {row[4] for row in result} <= set(range(5))


def test_saved_segmentation_model_assigns_new_users(spark, tmp_path):
    columns = dict.fromkeys(segments.FEATURES, "bigint")
    train_df = create_df(spark, columns, [(1, 1, 0), (1, 1, 0), (900, 60, 40)])
    segments.train(train_df).save(spark, str(tmp_path / "segments.json"))
    model = segments.SegmentationModel.load(spark, str(tmp_path / "segments.json"))
    new_users_df = model.assign(create_df(spark, columns, [(2, 1, 0), (700, 50, 9)]))
    assert collect_rows(new_users_df, "events", "segment") == [(2, 0), (700, 1)]


def test_return_scores_match_or_beat_recency_baseline_and_are_calibrated(
    spark, shop_data
):
    ground_truth_sql = f"""
        SELECT user_id, max(event_ts) FILTER (event_ts < {RETURN_CUTOFF}) AS last_seen,
               bool_or(event_ts >= {RETURN_CUTOFF} AND event_ts < {RETURN_CUTOFF} + INTERVAL 14 DAY)
                   AS came_back
        FROM fact_events GROUP BY user_id HAVING last_seen IS NOT NULL"""
    scored_df = queries.predict_user_return(spark, shop_data)
    users = scored_df.toPandas().merge(
        run_sql(shop_data, ground_truth_sql).to_pandas(), how="outer"
    )
    assert (users.returned == users.came_back).all()
    assert (users.held_out == (users.user_id % 5 == 0)).all()

    held_out = users[users.held_out]
    auc = area_under_roc(held_out.returned, held_out.score)
    assert auc >= area_under_roc(held_out.returned, held_out.last_seen) - 0.02
    assert held_out.score.mean() == pytest.approx(held_out.returned.mean(), abs=0.1)
    assert returns.evaluate(scored_df).area_under_roc == pytest.approx(auc)


def test_post_cutoff_events_of_held_out_users_do_not_leak_into_scores(
    spark, odd_data, tmp_path
):
    condition = f"event_ts < {RETURN_CUTOFF} OR user_id % 5 <> 0"
    censored_dir = write_filtered_dataset(odd_data, tmp_path, "fact_events", condition)
    scores = dict(
        collect_rows(queries.predict_user_return(spark, odd_data), "user_id", "score")
    )
    censored_scores = dict(
        collect_rows(
            queries.predict_user_return(spark, censored_dir), "user_id", "score"
        )
    )
    assert censored_scores == pytest.approx(scores, abs=1e-9)
    assert all(0 <= score <= 1 for score in scores.values())


@pytest.mark.parametrize(
    ("returned", "held_out", "score"),
    [(False, False, 0), (True, False, 1), (True, True, 0.5)],
)
def test_return_model_handles_single_class_or_empty_training_set(
    spark, returned, held_out, score
):
    features_df = create_df(
        spark, dict.fromkeys(returns.FEATURES, "bigint"), [range(6), range(1, 7)]
    )
    users_df = features_df.selectExpr(
        "*", f"{returned} AS returned", f"{held_out} AS held_out"
    )
    scored_df = returns.train(users_df).predict(users_df)
    assert collect_values(scored_df, "score") == [score, score]
    assert returns.evaluate(scored_df).area_under_roc is None


def get_items_by_visitor(data_dir, comparison_op):
    items_sql = f"""
        SELECT visitorid, list(DISTINCT itemid) AS items FROM clickstream
        WHERE visitorid NOTNULL AND itemid NOTNULL AND "timestamp" {comparison_op} {ITEM_CUTOFF}
        GROUP BY ALL"""
    return {
        row["visitorid"]: set(row["items"])
        for row in run_sql(data_dir, items_sql).to_pylist()
    }


def get_validated_recommendations(spark, data_dir):
    """Return recommendations by visitor, asserting each list is full and has only unseen items."""
    seen = get_items_by_visitor(data_dir, "<")
    catalogue = set().union(*seen.values())
    recs = defaultdict(list)
    for visitor, rank, item in collect_rows(queries.recommend_items(spark, data_dir)):
        recs[visitor].append(item)
        assert rank == len(recs[visitor])
    assert recs.keys() <= seen.keys()
    for visitor, items in seen.items():
        assert set(recs[visitor]) <= catalogue - items
        assert (
            len(set(recs[visitor]))
            == len(recs[visitor])
            == min(10, len(catalogue - items))
        )
    return recs


def test_recommendations_beat_popularity_baseline(spark, shop_data):
    recs = get_validated_recommendations(spark, shop_data)
    seen = get_items_by_visitor(shop_data, "<")
    visitor_counts = pd.Series(
        [item for items in seen.values() for item in items]
    ).value_counts()
    ranking = sorted(
        visitor_counts.index, key=lambda item: (-visitor_counts[item], item)
    )
    model_hits = popular_hits = 0
    for visitor, future_items in get_items_by_visitor(shop_data, ">=").items():
        if visitor in seen:
            model_hits += bool(future_items.intersection(recs[visitor]))
            popular = [item for item in ranking if item not in seen[visitor]][:10]
            popular_hits += bool(future_items.intersection(popular))
    assert model_hits > popular_hits > 0


def test_post_cutoff_clicks_do_not_leak_into_recommendations(spark, odd_data, tmp_path):
    censored_dir = write_filtered_dataset(
        odd_data, tmp_path, "clickstream", f'"timestamp" < {ITEM_CUTOFF}'
    )
    assert get_validated_recommendations(
        spark, censored_dir
    ) == get_validated_recommendations(spark, odd_data)


def test_recommends_remaining_items_when_visitor_has_seen_nearly_all(spark, warehouse):
    visits = [(1, item) for item in range(3000)] + [
        (2, item) for item in range(2997, 3003)
    ]
    rows = [
        (pos, 1, pos, visitor, None, item, None)
        for pos, (visitor, item) in enumerate(visits)
    ]
    clicks_df = create_df(spark, TABLE_SCHEMAS["clickstream"], rows)
    history_df = recommendations.build_visitor_histories(clicks_df)
    recommendations.train(warehouse, clicks_df, history_df)
    model = warehouse.snapshot()
    popular_df = recommendations.recommend_popular(model, history_df)
    recs_df = recommendations.recommend(model, history_df, popular_df)
    assert collect_values(recs_df.where("visitorid = 1"), "itemid") == [
        3000,
        3001,
        3002,
    ]

    holdout_rows = [
        (0, 2, 0, visitor, None, item, None)
        for visitor, item in [(1, 3002), (2, 900), (3, 1)]
    ]
    holdout_df = create_df(spark, TABLE_SCHEMAS["clickstream"], holdout_rows)
    hit_rates = recommendations.evaluate(
        model, history_df, recs_df, popular_df, holdout_df
    )
    assert hit_rates == recommendations.HitRates(judged=2, model=0.5, popularity=0.5)


def test_flags_crawlers_and_shared_ids_but_not_loyal_customers(spark):
    rng = random.Random(0)
    minute_ms = 60_000
    day_ms = 86_400_000
    crawler_id, shared_id, loyal_id = -1, -2, -3

    def make_session(visitor, start_ms):
        timestamps = (
            start_ms + rng.randrange(20 * minute_ms) for _ in range(rng.randint(1, 12))
        )
        return [(ts, visitor, rng.randrange(60)) for ts in timestamps]

    visits = [(300 * step, crawler_id, step) for step in range(900)]
    for day in range(90):
        visits += make_session(loyal_id, day * day_ms + rng.randrange(day_ms))
    for _ in range(900):
        visits += make_session(rng.randrange(400), rng.randrange(90 * day_ms))
        visits += make_session(shared_id, rng.randrange(30 * day_ms))
    rows = [
        (pos, 1, ts, visitor, None, item, None)
        for pos, (ts, visitor, item) in enumerate(visits)
    ]

    rates_df = abnormal.compute_visitor_rates(
        create_df(spark, TABLE_SCHEMAS["clickstream"], rows)
    )
    flagged_df = abnormal.score(rates_df, abnormal.train(rates_df)).where(
        "verdict <> 'ordinary'"
    )
    assert collect_rows(flagged_df, "visitorid", "verdict") == [
        (shared_id, "shared_id"),
        (crawler_id, "crawler"),
    ]


def test_all_visitors_get_a_verdict_and_those_with_timestamps_a_finite_score(
    spark, any_data
):
    has_timestamp_sql = """
        SELECT visitorid, count("timestamp") > 0 AS is_timed FROM clickstream
        WHERE visitorid NOTNULL GROUP BY ALL ORDER BY ALL"""
    scored_df = queries.score_abnormal_visitors(spark, any_data)
    rows = collect_rows(scored_df, "visitorid", "verdict", "score")
    assert [
        (visitor, verdict != "unknown") for visitor, verdict, _ in rows
    ] == fetch_sql_rows(any_data, has_timestamp_sql)
    assert np.isfinite(
        [score for _, verdict, score in rows if verdict != "unknown"]
    ).all()


def test_verdict_report_counts_every_event(spark, tmp_path):
    clicks = [(0, 1, " View"), (5, 1, "view"), (None, 2, "view"), (0, None, "NA")]
    rows = [(pos, 1, *click, None, None) for pos, click in enumerate(clicks)]
    data_dir = awkward_data.write(tmp_path, {"clickstream": rows})
    assert collect_rows(queries.event_types_by_verdict(spark, data_dir)) == [
        (None, None, 1, 0),
        ("view", "ordinary", 2, 1),
        ("view", "unknown", 1, 1),
    ]


def test_saved_model_is_applied_without_retraining(spark, odd_data, tmp_path):
    segments.SegmentationModel([[0.0] * 3]).save(spark, str(tmp_path / "segments.json"))
    users_df = queries.segment_users(spark, odd_data, models=str(tmp_path))
    assert set(collect_values(users_df, "segment")) == {0}


def test_recommendations_match_brute_force_nearest_neighbours(spark, warehouse):
    rng = random.Random(0)
    visits = [(rng.randrange(60), int(rng.paretovariate(0.5)) % 80) for _ in range(900)]
    rows = [
        (pos, 1, pos, visitor, None, item, None)
        for pos, (visitor, item) in enumerate(visits)
    ]
    clicks_df = create_df(spark, TABLE_SCHEMAS["clickstream"], rows)
    history_df = recommendations.build_visitor_histories(clicks_df)
    recommendations.train(warehouse, clicks_df, history_df)
    model = warehouse.snapshot()
    recs_df = recommendations.recommend(
        model, history_df, recommendations.recommend_popular(model, history_df)
    )

    edges = collect_rows(
        model.read(recommendations.ITEM_NEIGHBOURS), "item", "rank", "itemid"
    )
    popularity = collect_rows(
        model.read(recommendations.ITEM_POPULARITY), "itemid", "rank"
    )
    expected, transitions = [], set()
    for visitor in range(60):
        path = [item for visitor_id, item in visits if visitor_id == visitor]
        transitions |= {*pairwise(path), *pairwise(reversed(path))}
        seen = [item for item, _ in Counter(reversed(path)).most_common()]
        candidates = [(4 * rank, item) for item, rank in popularity]
        candidates += [
            ((seen.index(src) + 1) * rank, dst)
            for src, rank, dst in edges
            if src in seen
        ]
        nearest = list(
            dict.fromkeys(item for _, item in sorted(candidates) if item not in seen)
        )
        expected += [
            (visitor, rank, item) for rank, item in enumerate(nearest[:10], start=1)
        ]
    assert {(src, dst) for src, _, dst in edges} == {
        (src, dst) for src, dst in transitions if src != dst
    }
    assert collect_rows(recs_df, "visitorid", "place", "itemid") == expected


@pytest.mark.parametrize(
    "query", [queries.predict_user_return, queries.recommend_items]
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).isEmpty()

"""Tests for the models, evaluated on held-out clicks."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptrail.models import propensity, segments
from shoptrail.models.forecast import forecast_day
from shoptrail.models.recommendations import recommend
from shoptrail.operators.baskets import Baskets
from shoptrail.plans import models
from shoptrail.plans.models import FORECAST_DAY, TRAINING_CUTOFF
from shoptrail.sources.dataset import Dataset
from tests.support.results import assert_same_records, run_sql
from tests.support.rows import CLICK_SCHEMA, DAY, HOUR, make_click, frame


def test_propensity_ranks_buyers_above_non_buyers(spark, medium_shop):
    scored = models.purchase_propensity(spark, medium_shop).toPandas()
    outcomes = scored.drop(columns="score").to_dict("records")
    assert_same_records(outcomes, run_sql(models.PURCHASE_OUTCOMES_SQL, medium_shop))

    n_pos = scored.bought.sum()
    n_neg = (~scored.bought).sum()
    u_statistic = scored.score.rank()[scored.bought].sum() - n_pos * (n_pos + 1) / 2
    assert min(n_pos, n_neg) >= 50
    assert u_statistic / (n_pos * n_neg) >= 0.7
    assert scored.score.between(0, 1).all()
    assert 1 / 3 <= scored.score.mean() / scored.bought.mean() <= 3


def test_propensity_ignores_clicks_after_training_cutoff(spark, awkward_shop, place):
    def train_and_score(clicks, model_name):
        propensity.train(clicks, TRAINING_CUTOFF, place(model_name))
        scored = propensity.score(clicks, TRAINING_CUTOFF, place(model_name))
        return dict(scored.select("visitor", "score").collect())

    clicks = Dataset(spark, awkward_shop).clicks()
    history = clicks.where(col("adjusted_timestamp") < TRAINING_CUTOFF)
    assert train_and_score(clicks, "all") == pytest.approx(
        train_and_score(history, "history"), abs=1e-9
    )


def split_products_by_visitor(data_dir):
    """Return each visitor's products from the training period and those first seen after it."""
    seen = defaultdict(set)
    held_out = defaultdict(set)
    for row in run_sql(models.PRODUCT_INTERACTIONS_SQL, data_dir):
        (seen if row["in_history"] else held_out)[row["visitor"]].add(row["product"])
    return seen, held_out


def collect_recommendations(spark, data_dir):
    recs = defaultdict(list)
    for row in (
        models.product_recommendations(spark, data_dir).orderBy("place").collect()
    ):
        recs[row.visitor].append(row)
    return recs


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium_shop):
    seen, held_out = split_products_by_visitor(medium_shop)
    visitor_counts = Counter(
        product for products in seen.values() for product in products
    )
    popular = sorted(
        visitor_counts, key=lambda product: (-visitor_counts[product], product)
    )
    recs = collect_recommendations(spark, medium_shop)

    visitors = seen.keys() & held_out.keys()
    hits = sum(any(row.product in held_out[v] for row in recs[v]) for v in visitors)
    unseen = {
        v: [product for product in popular if product not in seen[v]] for v in visitors
    }
    baseline_hits = sum(not held_out[v].isdisjoint(unseen[v][:10]) for v in visitors)
    assert len(visitors) >= 200
    assert hits >= 1.1 * baseline_hits


def test_each_visitor_gets_top_ten_or_all_unseen_products(spark, awkward_shop):
    seen, _ = split_products_by_visitor(awkward_shop)
    catalogue = set().union(*seen.values())
    recs = collect_recommendations(spark, awkward_shop)
    assert recs.keys() <= seen.keys()
    for visitor, seen_products in seen.items():
        rows, unseen = recs[visitor], catalogue - seen_products
        assert [row.place for row in rows] == list(range(1, min(10, len(unseen)) + 1))
        assert len({row.product for row in rows} & unseen) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


@pytest.mark.parametrize("tile_cells", [10**6, 300], ids=["one tile", "many tiles"])
def test_scores_count_every_co_occurrence(spark, tile_cells):
    seen = np.random.default_rng(3).random((50, 60)) < 0.2
    clicks = [
        make_click(visitor=str(v), product=str(p)) for v, p in zip(*seen.nonzero())
    ]
    co_occurrences = seen.T.astype(float) @ seen
    expected = np.where(
        seen, -1, seen @ (co_occurrences / (seen.sum(axis=0)[:, None] + 5))
    )

    actual = recommend(
        frame(spark, CLICK_SCHEMA, clicks), tile_cells=tile_cells
    ).collect()
    assert len(actual) == 500
    for row in actual:
        visitor_scores = expected[int(row.visitor)]
        assert row.score == pytest.approx(visitor_scores[int(row.product)])
        assert row.score == pytest.approx(np.sort(visitor_scores)[-row.place])


@pytest.mark.parametrize("visitor_count", [2000, 8000])
def test_visitor_group_size_stays_bounded_as_visitor_count_grows(spark, visitor_count):
    visitors = [f"v{n:04d}" for n in range(visitor_count)]
    clicks = (
        make_click(visitor=v, product=product) for v in visitors for product in "ab"
    )
    partitions = (
        Baskets(frame(spark, CLICK_SCHEMA, clicks), block_items=1)
        .crowds(8000)
        .rdd.glom()
        .collect()
    )
    groups = [row.crowd for (row,) in partitions]
    assert max(map(len, groups)) <= 200
    members = sorted(
        (member.visitor, len(member.items)) for group in groups for member in group
    )
    assert members == [(v, 2) for v in visitors]


def test_segments_are_compact_and_most_visitors_match_nearest_centroid(
    spark, medium_shop
):
    visitors = models.visitor_segments(spark, medium_shop).toPandas()
    features = visitors.drop(columns="segment").to_dict("records")
    assert_same_records(features, run_sql(models.VISITOR_FEATURES_SQL, medium_shop))
    points = np.log1p(visitors[list(segments.FEATURE_COLUMNS)].to_numpy())
    labels = visitors.segment.to_numpy()
    assert set(labels) == set(range(5))

    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_saved_centroids_assign_segments_to_new_visitors(spark, place):
    def make_features(**view_counts):
        clicks = [
            make_click(visitor=v)
            for v, count in view_counts.items()
            for _ in range(count)
        ]
        return segments.build_segment_features(frame(spark, CLICK_SCHEMA, clicks))

    segments.train(make_features(casual=1, keen=100), place("model"))
    assigned = segments.assign_segments(
        make_features(casual=1, keen=100, new=80), place("model")
    )
    segment_by_visitor = dict(assigned.select("visitor", "segment").collect())
    assert (
        segment_by_visitor["new"]
        == segment_by_visitor["keen"]
        != segment_by_visitor["casual"]
    )


def test_forecast_beats_zero_and_previous_day_baselines(spark, medium_shop):
    hourly_rows = run_sql(models.HOURLY_VIEWS_SQL, medium_shop)
    views = Counter(
        {(row["product"], row["timestamp_hour"]): row["views"] for row in hourly_rows}
    )
    products = {row["product"] for row in run_sql("FROM product_list", medium_shop)}
    result = models.hourly_views_forecast(spark, medium_shop).toPandas()
    keys = list(zip(result["product"], result.timestamp_hour))
    hours = range(FORECAST_DAY, FORECAST_DAY + DAY, HOUR)
    assert sorted(keys) == [
        (product, hour) for product in sorted(products) for hour in hours
    ]

    actual = result.actual_views
    forecast = result.forecast_views
    previous_day = np.array([views[product, hour - DAY] for product, hour in keys])
    baseline_error = min((actual**2).sum(), ((actual - previous_day) ** 2).sum())
    assert list(actual) == [views[key] for key in keys]
    assert (forecast >= 0).all()
    assert ((actual - forecast) ** 2).sum() <= 0.9 * baseline_error
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.35)


def test_forecast_ignores_target_day_and_outlier_timestamps(spark):
    history = [("mug", FORECAST_DAY - days * DAY + HOUR, 10) for days in range(1, 8)]
    noise = [("mug", FORECAST_DAY + 5 * HOUR, 10_000), ("mug", 0, 10_000)]
    schema = "product string, timestamp_hour bigint, page_view_count bigint"
    products = spark.createDataFrame([("mug",), ("never viewed",)], "product string")
    forecast = forecast_day(
        spark.createDataFrame(history + noise, schema), products, FORECAST_DAY
    )
    nonzero_forecasts = {
        (row[0], row[1]): row[2] for row in forecast.collect() if row[2] > 1e-9
    }
    assert nonzero_forecasts == {("mug", FORECAST_DAY + HOUR): pytest.approx(10)}

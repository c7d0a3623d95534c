"""Model plans that train on clicks up to a cutoff, holding out later clicks for evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.functions.times import DAY_MS
from shoptrail.models import propensity, segments
from shoptrail.models.forecast import forecast_day
from shoptrail.models.recommendations import recommend
from shoptrail.operators.metrics import with_hour
from shoptrail.operators.products import hourly_views
from shoptrail.plans.sql_parts import ACTION_COUNTS_EXPR, HOUR_EXPR
from shoptrail.schemas import PRODUCT_HOUR_KEYS
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.workspace import Materialized, Workspace

# 2024-03-11 and 2024-03-14, at midnight UTC.
TRAINING_CUTOFF = 1_710_115_200_000
FORECAST_DAY = 1_710_374_400_000

PURCHASE_OUTCOMES_SQL = f"""
SELECT visitor, count(*) FILTER (adjusted_timestamp < {TRAINING_CUTOFF}) AS past_clicks,
    count(*) FILTER (action = 'purchase' AND adjusted_timestamp
        BETWEEN {TRAINING_CUTOFF} AND {TRAINING_CUTOFF + 4 * DAY_MS - 1}) > 0 AS bought
FROM click_events WHERE visitor IS NOT NULL GROUP BY visitor HAVING past_clicks > 0"""


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Return each visitor's purchase probability and outcome for the four days from the cutoff."""
    clicks = Dataset(spark, data_dir).clicks()
    model_path = Workspace(spark, "propensity").path("model")
    propensity.train(clicks, cutoff, model_path)
    return propensity.score(clicks, cutoff, model_path)


PRODUCT_INTERACTIONS_SQL = f"""
SELECT visitor, product, min(adjusted_timestamp) < {TRAINING_CUTOFF} AS in_history
FROM click_events WHERE visitor IS NOT NULL AND product IN (SELECT product FROM product_list)
GROUP BY ALL"""


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Write and return each visitor's top ten recommendations among unseen catalog products."""
    dataset = Dataset(spark, data_dir)
    training_clicks = dataset.clicks().filter(col("adjusted_timestamp") < cutoff)
    recommendations = recommend(
        training_clicks.join(dataset.products(), "product", "left_semi")
    )
    path = Workspace(spark, "recommendations").path("recommendations")
    recommendations.write.parquet(path)
    return spark.read.schema(recommendations.schema).parquet(path)


VISITOR_FEATURES_SQL = f"""
SELECT visitor, {ACTION_COUNTS_EXPR}, count(DISTINCT product) AS product_count
FROM click_events WHERE visitor IS NOT NULL GROUP BY visitor"""


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into five segments by page view, add-to-cart and purchase activity."""
    features = Materialized(
        segments.build_segment_features(Dataset(spark, data_dir).clicks())
    ).frame
    model_path = Workspace(spark, "segments").path("centres.json")
    segments.train(features, model_path)
    return segments.assign_segments(features, model_path)


HOURLY_VIEWS_SQL = f"""
SELECT product, {HOUR_EXPR}, count(*) AS views
FROM click_events WHERE action = 'page_view' GROUP BY ALL"""


def hourly_views_forecast(
    spark: SparkSession, data_dir: str, day_start: int = FORECAST_DAY
) -> DataFrame:
    """Return one day's forecast and actual page views per catalog product and hour."""
    dataset = Dataset(spark, data_dir)
    catalog_views = hourly_views(with_hour(dataset.clicks())).join(
        dataset.products(), "product"
    )
    views = Materialized(catalog_views).frame
    day_views = views.filter(
        col("timestamp_hour").between(day_start, day_start + DAY_MS - 1)
    )
    actuals = day_views.withColumnRenamed("page_view_count", "actual_views")
    return (
        forecast_day(views, dataset.products(), day_start)
        .join(actuals, list(PRODUCT_HOUR_KEYS), "left")
        .fillna(0, ["actual_views"])
    )

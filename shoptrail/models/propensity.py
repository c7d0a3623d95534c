"""Purchase propensity model: logistic regression on each visitor's recent behaviour."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log1p,
    when,
)

from shoptrail.functions.actions import ACTIONS, PURCHASE, action_is
from shoptrail.functions.times import DAY_MS
from shoptrail.sources.workspace import Materialized

HORIZON_MS = 4 * DAY_MS

_HALF_LIFE_DAYS = 4
_HABIT_DAYS = 6
_FEATURES = (*(f"recent_{action}" for action in ACTIONS), "active_days", "recency")


def build_visitor_features(
    clicks: DataFrame, cutoff: int, horizon_ms: int = HORIZON_MS
) -> DataFrame:
    """Build features from clicks before ``cutoff`` and a ``bought`` label from the horizon after.

    Click weights decay exponentially, so features are comparable across history lengths.
    """
    event_time = col("adjusted_timestamp")
    is_before_cutoff = event_time < cutoff
    age_days = when(is_before_cutoff, (cutoff - event_time.cast("double")) / DAY_MS)
    weight = coalesce(F.pow(0.5, age_days / _HALF_LIFE_DAYS), lit(0.0))
    day_bit = when(
        age_days < _HABIT_DAYS, F.pow(2, floor(age_days)).cast("int")
    ).otherwise(0)
    recent_action_aggs = (
        log1p(F.sum(when(action_is(action), weight).otherwise(0))).alias(
            f"recent_{action}"
        )
        for action in ACTIONS
    )
    return (
        clicks.filter(col("visitor").isNotNull() & (event_time < cutoff + horizon_ms))
        .groupBy("visitor")
        .agg(
            count_if(is_before_cutoff).alias("past_clicks"),
            *recent_action_aggs,
            log1p(bit_count(bit_or(day_bit))).alias("active_days"),
            F.max(weight).alias("recency"),
            (count_if(~is_before_cutoff & action_is(PURCHASE)) > 0).alias("bought"),
        )
        .filter(col("past_clicks") > 0)
    )


def _with_feature_vector(features: DataFrame) -> DataFrame:
    return features.withColumn("features", array_to_vector(array(*_FEATURES)))


def train(
    clicks: DataFrame, cutoff: int, model_path: str, horizon_ms: int = HORIZON_MS
) -> None:
    """Fit a model using only clicks before ``cutoff`` and save it to a new folder.

    Training features are built one horizon before ``cutoff``, so their labels are already known.
    """
    features = build_visitor_features(clicks, cutoff - horizon_ms, horizon_ms)
    examples = features.select(*_FEATURES, col("bought").cast("bigint").alias("label"))
    # Add-one smoothing: a synthetic inactive non-buyer and active buyer keep the fit well defined
    # when the history is empty or has no buyers.
    smoothing_rows = clicks.sparkSession.range(2, numPartitions=1).select(
        ["id"] * len(examples.columns)
    )
    with Materialized(examples.union(smoothing_rows)) as training_set:
        regression = LogisticRegression(
            family="binomial", regParam=1 / training_set.rows, tol=1e-5
        )
        regression.fit(_with_feature_vector(training_set.frame)).save(model_path)


def score(
    clicks: DataFrame, cutoff: int, model_path: str, horizon_ms: int = HORIZON_MS
) -> DataFrame:
    """Return each known visitor's purchase probability and actual outcome within the horizon."""
    features = _with_feature_vector(build_visitor_features(clicks, cutoff, horizon_ms))
    predictions = LogisticRegressionModel.load(model_path).transform(features)
    probability = vector_to_array(col("probability"))[1]
    return predictions.select(
        "visitor", "past_clicks", probability.alias("score"), "bought"
    )

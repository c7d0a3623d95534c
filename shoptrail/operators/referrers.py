"""Referrer traffic, audience overlap and purchase attribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from shoptrail.functions.actions import PURCHASE, action_count_aggs, action_is
from shoptrail.functions.times import (
    DAY_MS,
    MINUTE_MS,
    truncate_to_day,
    gap_exceeds,
    time_slot_index,
)
from shoptrail.operators.kernels import (
    CONVERSION_PROBABILITY_SCHEMA,
    absorption_chances,
)
from shoptrail.operators.metrics import exact_visitor_count
from shoptrail.operators.skew import (
    mark_hot_keys,
    assign_row_numbers,
    with_preceding_aggregates,
    with_group_total,
)
from shoptrail.schemas import INTERNAL_REFERRER
from shoptrail.sources.workspace import Materialized

ATTRIBUTION_WINDOW_MS = 7 * DAY_MS

# Non-referrer Markov chain states. A conversion sorts after any touch with the same timestamp.
_START_STATE = 0
_CONVERSION_STATE = 2**63 - 1

# 65,536 nominal entries give a standard error of 0.4% of the union size.
_THETA_LG_NOM_ENTRIES = 16


def traffic_by_referrer(clicks: DataFrame) -> DataFrame:
    """Compute clicks, actions, exact unique visitors and daily click share per referrer and day."""
    traffic = clicks.groupBy("referrer", truncate_to_day()).agg(
        count("*").alias("click_count"), *action_count_aggs(), exact_visitor_count()
    )
    click_share = (col("click_count") / col("day_clicks")).alias("click_share")
    with_daily_totals = with_group_total(
        traffic, ["timestamp_day"], "click_count", "day_clicks"
    )
    return with_daily_totals.select(*traffic.columns, click_share)


def _hot_key_minute_bucket(time: Column) -> Column:
    return when(col("is_hot"), time_slot_index(time, MINUTE_MS))


def last_touch_purchases(
    clicks: DataFrame, window_ms: int = ATTRIBUTION_WINDOW_MS
) -> DataFrame:
    """Count purchases per product and external referrer using last-touch attribution.

    The referrer is null if the visitor is null or has no external touch within ``window_ms``.
    Timestamp ties are broken by choosing the smallest referrer.
    """
    referrer = col("referrer")
    touch = col("touch")
    time = col("time")
    is_touch = col("visitor").isNotNull() & ~referrer.isin("", INTERNAL_REFERRER)
    events = (
        mark_hot_keys(clicks.filter(is_touch | action_is(PURCHASE)), "visitor")
        .groupBy(
            "visitor",
            "is_hot",
            col("adjusted_timestamp").alias("time"),
            when(is_touch, referrer).alias("touch"),
            when(action_is(PURCHASE), col("product")).alias("product"),
        )
        .agg(*action_count_aggs([PURCHASE]))
    )
    # Invert the timestamp bits so that min picks the latest touch, then the smallest referrer.
    touch_sort_key = when(
        touch.isNotNull(), struct(bitwise_not(time).alias("inverted_time"), touch)
    )
    with_previous_touch = with_preceding_aggregates(
        events,
        keys=["visitor"],
        chunk=_hot_key_minute_bucket(time),
        order=[time, touch.asc_nulls_last()],
        aggregate=F.min,
        earlier_touch=touch_sort_key,
    )
    last_touch = least("earlier_touch", touch_sort_key)
    is_expired = gap_exceeds(bitwise_not(last_touch["inverted_time"]), time, window_ms)
    return (
        with_previous_touch.filter(col("purchase_count") > 0)
        .groupBy("product", when(~is_expired, last_touch["touch"]).alias("referrer"))
        .agg(F.sum("purchase_count").alias("purchase_count"))
    )


def _index_external_referrers(known_referrers: DataFrame) -> Materialized:
    """Assign each distinct known external referrer a ``number`` in code point order."""
    external_referrers = known_referrers.select("referrer").filter(
        col("referrer") != INTERNAL_REFERRER
    )
    return assign_row_numbers(external_referrers.distinct(), "referrer")


def estimate_audience_overlaps(
    clicks: DataFrame, known_referrers: DataFrame
) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of known external referrers.

    Clicks are aggregated into one theta sketch per referrer; only those sketches are compared.
    """
    referrer_index = _index_external_referrers(known_referrers)
    audiences = Materialized(
        clicks.filter(col("visitor").isNotNull())
        .join(referrer_index.lookup, "referrer")
        .groupBy("number", "referrer")
        .agg(
            theta_sketch_agg(xxhash64("visitor"), _THETA_LG_NOM_ENTRIES).alias(
                "audience"
            )
        )
    )
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", _THETA_LG_NOM_ENTRIES)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience_a", "audience_b")
    )
    return (
        audiences.frame.filter("number > 1")
        .toDF("number_b", "referrer_b", "audience_b")
        .withColumn("number_a", explode(expr("sequence(1, number_b - 1)")))
        .join(audiences.lookup.toDF("number_a", "referrer_a", "audience_a"), "number_a")
        .withColumn("either_visitors", union_size)
        .withColumn("shared_visitors", least(intersection_size, "either_visitors"))
        .select("referrer_a", "referrer_b", "either_visitors", "shared_visitors")
    )


def _build_journey_transitions(
    clicks: DataFrame, referrer_index: Materialized
) -> DataFrame:
    """Return each visitor's transitions (``from_state`` to ``state``) up to their first purchase.

    A referrer's state is its number in ``referrer_index``. Non-converting journeys have no
    explicit terminal state.
    """
    state = col("state")
    time = col("adjusted_timestamp")
    states = explode(
        array("number", when(action_is(PURCHASE), _CONVERSION_STATE))
    ).alias("state")
    touches = clicks.filter(isnotnull("visitor")).join(
        referrer_index.lookup, "referrer", "left"
    )
    with_hot_flag = mark_hot_keys(
        touches.filter(isnotnull("number") | action_is(PURCHASE)), "visitor"
    )
    events = with_hot_flag.select("visitor", "is_hot", time, states)

    # The running max of this key is the latest touch until the first purchase, and a purchase after.
    state_sort_key = struct(
        (state == _CONVERSION_STATE).alias("has_bought"), time, state
    )
    with_previous_state = with_preceding_aggregates(
        events.filter(state.isNotNull()).distinct(),
        keys=["visitor"],
        chunk=_hot_key_minute_bucket(time),
        order=[time, state],
        aggregate=F.max,
        earlier=state_sort_key,
    )
    from_state = coalesce(col("earlier.state"), lit(_START_STATE))
    is_in_journey = (from_state != _CONVERSION_STATE) & (
        (from_state != _START_STATE) | (state != _CONVERSION_STATE)
    )
    return with_previous_state.filter(is_in_journey).select(
        "visitor", from_state.alias("from_state"), state
    )


def compute_removal_effects(clicks: DataFrame, known_referrers: DataFrame) -> DataFrame:
    """Compute the conversion probability with and without each external referrer.

    Spark aggregates all journeys into Markov chain transition counts. The matrix has one row and
    column per referrer seen in a journey, regardless of click volume, and is inverted once.
    """
    referrer_index = _index_external_referrers(known_referrers)
    counts = Materialized(
        _build_journey_transitions(clicks, referrer_index)
        .groupingSets([("from_state", "state"), ("state",)], "from_state", "state")
        .agg(
            count("*").alias("steps"), count_distinct("visitor").alias("journey_count")
        )
    ).frame
    transition_counts = counts.dropna().withColumn(
        "state", nullif("state", lit(_CONVERSION_STATE))
    )
    return (
        transition_counts.groupBy()
        .applyInArrow(absorption_chances, CONVERSION_PROBABILITY_SCHEMA)
        .join(counts.filter(isnull("from_state")), "state")
        .join(referrer_index.lookup.withColumnRenamed("number", "state"), "state")
        .select("referrer", "journey_count", "conversion", "conversion_without")
    )

"""Edge case tests for column expressions."""

from shoptrail.functions import times
from shoptrail.functions.actions import views_per_purchase
from shoptrail.operators.metrics import count_actions_and_visitors, with_hour
from tests.support.results import assert_rows
from tests.support.rows import CLICK_SCHEMA, HOUR, NOON, make_click, frame

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def test_truncate_to_hour_rounds_toward_zero(spark):
    expected = [
        (0, 0),
        (-1, 0),
        (HOUR - 1, 0),
        (HOUR, HOUR),
        (-HOUR - 1, -HOUR),
        (HIGHEST, HIGHEST // HOUR * HOUR),
        (LOWEST, -(-LOWEST // HOUR * HOUR)),
    ]
    input_df = spark.createDataFrame([timestamp for timestamp, _ in expected], "bigint")
    assert_rows(input_df.select("value", times.truncate_to_hour("value")), expected)


def test_time_slots_have_equal_width_on_both_sides_of_zero(spark):
    slots_df = spark.range(-25, 25).select("id", times.time_slot_index("id", 10))
    assert_rows(
        slots_df, [(timestamp, timestamp // 10) for timestamp in range(-25, 25)]
    )


def test_gap_exceeds_is_strict_and_handles_overflow(spark):
    expected = [(0, 10, False), (0, 11, True), (None, 0, True), (LOWEST, HIGHEST, True)]
    input_df = spark.createDataFrame(
        [row[:2] for row in expected], "earlier bigint, later bigint"
    )
    assert_rows(
        input_df.select("*", times.gap_exceeds("earlier", "later", 10)), expected
    )


def test_views_per_purchase_uses_integer_division(spark):
    expected = [(7, 2, 3), (7, 0, 0), (0, 3, 0), (HIGHEST, 1, HIGHEST)]
    schema = "page_view_count bigint, purchase_count bigint"
    input_df = spark.createDataFrame([row[:2] for row in expected], schema)
    assert_rows(input_df.select("*", views_per_purchase()), expected)


def test_unknown_actions_and_null_visitors_produce_row_with_zero_counts(spark):
    clicks = [
        make_click(action="Purchase", visitor=None, product=None),
        make_click(action=None, visitor=None, product=None),
        *[make_click(action="purchase", visitor="", product="")] * 2,
    ]
    metrics_df = count_actions_and_visitors(
        with_hour(frame(spark, CLICK_SCHEMA, clicks))
    )
    assert_rows(metrics_df, [(None, NOON, 0, 0, 0, 0), ("", NOON, 2, 0, 0, 1)])

"""DuckDB SQL fragments shared by the plans' reference queries."""

HOUR_EXPR = "adjusted_timestamp // 3600000 * 3600000 AS timestamp_hour"
DAY_EXPR = "adjusted_timestamp // 86400000 * 86400000 AS timestamp_day"

ACTION_COUNTS_EXPR = """
    count(*) FILTER (action = 'purchase') AS purchase_count,
    count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
    count(*) FILTER (action = 'page_view') AS page_view_count"""
UNIQUE_VISITORS_EXPR = "count(DISTINCT visitor) AS unique_visitors"

# Defines ``messages`` (all messages, parsed), ``clicks`` and ``clock`` (one row: latest arrival).
MESSAGE_CLICKS_CTE = f"""
texts AS (SELECT *, try(decode(msg_value)) AS body_text FROM topic_messages),
bodies AS (SELECT *, CASE WHEN json_valid(body_text) THEN body_text END AS body FROM texts),
messages AS (
    SELECT *, epoch_us(msg_timestamp) // 1000 AS arrival,
        CASE WHEN json_type(body, '$.adjustedTimestamp') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.adjustedTimestamp' AS BIGINT) END AS adjusted_timestamp
    FROM bodies
),
clicks AS (
    SELECT topic, kafka_partition, msg_offset, arrival, adjusted_timestamp, {HOUR_EXPR},
        body ->> '$.referrer' AS referrer, body ->> '$.action' AS action,
        body ->> '$.prevPage' AS prev_page, body ->> '$.visitor' AS visitor,
        body ->> '$.page' AS page, body ->> '$.product' AS product
    FROM messages WHERE adjusted_timestamp IS NOT NULL
),
clock AS (SELECT max(arrival) AS newest FROM messages)"""

# Adds ``timely``: clicks whose event time is within two hours of their arrival time.
ON_TIME_CLICKS_CTE = f"""{MESSAGE_CLICKS_CTE},
timely AS (FROM clicks WHERE adjusted_timestamp BETWEEN arrival - 7200000 AND arrival + 7200000)"""

POSITIONS_CTE = """
positions AS (
    SELECT topic, kafka_partition, max(until_offset::BIGINT) AS next_offset
    FROM activity_archive GROUP BY ALL
)"""

# Adds ``unarchived``: clicks at or after the archive's next offset for their partition.
UNARCHIVED_CLICKS_CTE = f"""{MESSAGE_CLICKS_CTE}, {POSITIONS_CTE},
unarchived AS (
    SELECT clicks.* FROM clicks LEFT JOIN positions USING (topic, kafka_partition)
    WHERE next_offset IS NULL OR msg_offset >= next_offset
)"""


def build_sessionize_sql(source: str, keys: str, time_col: str, gap_ms: int) -> str:
    """Build a query adding ``run_no``, a per-key session index split on gaps over ``gap_ms``."""
    return f"""
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {keys} ORDER BY {time_col}) AS run_no
    FROM (
        SELECT *, {time_col}::HUGEINT - lag({time_col}) OVER (PARTITION BY {keys} ORDER BY {time_col})
            > {gap_ms} AS opens
        FROM {source}
    )"""


# Adds ``life_clicks``: clicks numbered by their key's state lifetime, based on arrival time.
LIFETIME_CLICKS_CTE = f"""{MESSAGE_CLICKS_CTE},
life_clicks AS ({build_sessionize_sql("clicks", "product, timestamp_hour", "arrival", 7200000)})"""

_KNOWN_VISITOR_CLICKS = "click_events WHERE visitor IS NOT NULL"
SESSION_CLICKS_CTE = f"""
visit_clicks AS ({build_sessionize_sql(_KNOWN_VISITOR_CLICKS, "visitor", "adjusted_timestamp", 1800000)})"""

"""Column groups and table schemas shared across layers. Bigint times are epoch milliseconds."""

CLICK_TEXT_FIELDS = ("referrer", "action", "prev_page", "visitor", "page", "product")
CLICK_FIELDS = ("adjusted_timestamp", *CLICK_TEXT_FIELDS)

PRODUCT_HOUR_KEYS = ("product", "timestamp_hour")
TOPIC_PARTITION_KEYS = ("topic", "kafka_partition")
POSITION_KEYS = (*TOPIC_PARTITION_KEYS, "msg_offset")
OFFSET_RANGE_KEYS = (*TOPIC_PARTITION_KEYS, "from_offset", "until_offset")
ARCHIVE_PARTITION_KEYS = (*TOPIC_PARTITION_KEYS, "timestamp_hour")

# Name of the SQL view that exposes clicks in both the batch and speed layers.
CLICKS_VIEW = "activity"

# Referrer value for clicks that came from another page of the shop.
INTERNAL_REFERRER = "Internal"

CLICK_SCHEMA = (
    "adjusted_timestamp bigint, referrer string, action string, prev_page string, "
    "visitor string, page string, product string"
)
SENT_CLICK_SCHEMA = f"file_no bigint, {CLICK_SCHEMA}"
LOG_LINE_SCHEMA = "log_no bigint, line_no bigint, line_text string"
POSITION_SCHEMA = "topic string, kafka_partition bigint, msg_offset bigint"
MESSAGE_SCHEMA = (
    f"{POSITION_SCHEMA}, msg_key binary, msg_value binary, "
    "msg_timestamp timestamp_ltz, timestamp_type int"
)
OFFSET_RANGE_SCHEMA = (
    "topic string, kafka_partition bigint, from_offset string, until_offset string"
)
ARCHIVE_SCHEMA = (
    "timestamp_hour bigint, referrer string, action string, prev_page string, page string, "
    f"visitor string, product string, {OFFSET_RANGE_SCHEMA}"
)
NEXT_OFFSET_SCHEMA = "topic string, kafka_partition bigint, next_offset bigint"

PRODUCT_HOUR_SCHEMA = "product string, timestamp_hour bigint"
COUNTS_SCHEMA = (
    "purchase_count bigint, add_to_cart_count bigint, page_view_count bigint"
)
HOURLY_COUNTS_SCHEMA = f"{PRODUCT_HOUR_SCHEMA}, {COUNTS_SCHEMA}"

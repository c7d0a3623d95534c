"""A small edge-case dataset. All data, including the malformed messages, is synthetic.

Timestamps fall on or next to hour, gap and window boundaries. The data includes duplicate rows,
null or empty values in any text field, and key skew: one visitor and one product each account
for a third of the rows.
"""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from shoptrail.schemas import CLICK_FIELDS
from tests.support import rows
from tests.support.rows import DAY, HOUR, MINUTE, NOON, SECOND

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [None, "", " ", "null", 'a\t"b"\\\nc', "～", "\U0001f600"]
PRODUCTS = [f"Brand {n % 3},Item {n}" for n in range(14)] + [
    ",",
    "no brand",
    *EDGE_CASE_STRINGS,
]
VISITORS = [f"Visitor-{n}" for n in range(60)] + ["visitor-1", *EDGE_CASE_STRINGS]
PAGES = [f"Page-{n}" for n in range(6)] + EDGE_CASE_STRINGS
REFERRERS = [
    "search",
    "mail",
    "Mail",
    "internal",
    *["Internal"] * 6,
    *EDGE_CASE_STRINGS,
]
ACTIONS = [
    *["page_view"] * 6,
    *["add_to_cart"] * 3,
    "purchase",
    "purchase",
    "Purchase",
    "",
    None,
]
OUTLIER_TIMESTAMPS = [0, -1, -HOUR, -DAY - 1, 2**31 * SECOND, 2**63 - 1, -(2**63)]
PARTITIONS = [("shop", 0), ("shop", 1), ("a/b=c %20*}", 0), ("007", 2**40)]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"junk",
    b"\xff\xfe",
    b"{}",
    b"[1]",
    b'{"adjustedTimestamp": 1',
    b'{"adjustedTimestamp": "1"}',
    b'{"adjustedTimestamp": 1.5}',
    b'{"adjustedTimestamp": 1} {}',
]


def _add_jitter(rng, timestamp):
    return timestamp + rng.choice([-1, 0, 0, 0, 1])


def _generate_click(rng, timestamp):
    return rows.make_click(
        rng.choice(OUTLIER_TIMESTAMPS) if rng.random() < 0.02 else timestamp,
        rng.choice(ACTIONS),
        file_no=rng.randrange(-2, 9),
        referrer=rng.choice(REFERRERS),
        prev_page=rng.choice(PAGES),
        page=rng.choice(PAGES),
        visitor=VISITORS[0] if rng.random() < 1 / 3 else rng.choice(VISITORS),
        product=PRODUCTS[0] if rng.random() < 1 / 3 else rng.choice(PRODUCTS),
    )


def _generate_clicks(rng):
    first_day = NOON - 12 * HOUR - 15 * DAY
    timestamps = (
        _add_jitter(
            rng, first_day + rng.randrange(14) * DAY + rng.randrange(5) * 30 * MINUTE
        )
        for _ in range(1200)
    )
    clicks = [_generate_click(rng, timestamp) for timestamp in timestamps]
    crawler_clicks = [
        {**_generate_click(rng, first_day + n * SECOND), "visitor": "crawler"}
        for n in range(150)
    ]
    return clicks + crawler_clicks + rng.choices(clicks, k=60)


def _generate_messages(rng):
    slots = [0, 1, 2, 6, 7, 11, 16, 17, 18, 22]
    arrival_times = sorted(
        _add_jitter(rng, NOON + rng.choice(slots) * 30 * MINUTE) for _ in range(600)
    )
    values = []
    for offset, arrival_time in enumerate(arrival_times):
        delay = rng.choice([0, 0, 0, 30 * MINUTE, HOUR, 2 * HOUR, -2 * HOUR, 5 * HOUR])
        new_click = _generate_click(rng, _add_jitter(rng, arrival_time - delay))
        candidates = [
            new_click,
            rng.choice(MALFORMED_PAYLOADS),
            rng.choice(values or [new_click]),
        ]
        values += rng.choices(candidates, weights=[90, 5, 5])
        topic, partition = rng.choice(PARTITIONS)
        yield rows.make_message(
            values[-1], offset, arrival_time + rng.choice([0, 0.7]), partition, topic
        )


def _generate_archive_rows(rng):
    for _ in range(60):
        topic, partition = rng.choice([*PARTITIONS[1:], ("retired", 0)])
        start_offset = rng.randrange(0, 120, 4)
        offsets = (start_offset, start_offset + rng.choice([1, 4, 4, 8, 20]))
        hour = rng.choice(
            [-HOUR, 0, *(NOON + n * HOUR for n in (-25, -24, -9, -7, -6, 0, 3))]
        )
        for _ in range(rng.randrange(1, 12)):
            row = rows.archived(hour, offsets, partition, topic) | _generate_click(
                rng, hour
            )
            yield from [row] * rng.choice([1, 1, 1, 2])


def _generate_log_lines(rng):
    for line_no in range(200):
        fields = _generate_click(rng, NOON + line_no * MINUTE)
        line = "\t".join(
            "null" if fields[n] is None else str(fields[n]) for n in CLICK_FIELDS
        )
        malformed_lines = [
            "",
            line[:20],
            f"{line}\t",
            f"+{line}",
            line.replace("\t", "\n\t", 1),
        ]
        text = rng.choice(malformed_lines) if rng.random() < 0.2 else line
        yield {"log_no": line_no % 3 - 1, "line_no": line_no, "line_text": text}


def _make_lookup_table(column, values):
    non_null_values = [value for value in values if value is not None]
    return pa.table({"line_no": range(len(non_null_values)), column: non_null_values})


def write_edge_case_dataset(folder, seed=0):
    """Write each table in the dataset to ``folder`` as a Parquet file."""
    rng = Random(seed)
    tables = {
        "click_events": pa.Table.from_pylist(_generate_clicks(rng), rows.CLICK_SCHEMA),
        "topic_messages": pa.Table.from_pylist(
            list(_generate_messages(rng)), rows.MESSAGES
        ),
        "activity_archive": pa.Table.from_pylist(
            list(_generate_archive_rows(rng)), rows.ARCHIVE_ROW_SCHEMA
        ),
        "weblog_lines": pa.Table.from_pylist(
            list(_generate_log_lines(rng)), rows.LOG_LINE_SCHEMA
        ),
        "product_list": _make_lookup_table(
            "product", [*PRODUCTS[:2], *PRODUCTS[3:], "never clicked", ""]
        ),
        "referrer_list": _make_lookup_table(
            "referrer", [*REFERRERS[1:], "never used", "mail"]
        ),
    }
    tables["retained_messages"] = tables["topic_messages"]
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")

"""Import and export clicks as tab-separated text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.functions.lines import STATUS_LOADED, format_line
from shoptrail.functions.times import int_div
from shoptrail.operators.ingest import parse_log_lines
from shoptrail.schemas import CLICK_SCHEMA
from shoptrail.sources.tables import Table

_LINE_SCHEMA = "log_no bigint, line_no bigint"
_LOGS_PER_PARTITION = 10_000


def export_lines(clicks: DataFrame, path: str) -> DataFrame:
    """Write clicks to a new directory as UTF-8 TSV and return them in a ``line`` column."""
    lines = clicks.select(format_line().alias("line"))
    lines.write.text(path, lineSep="\n")
    return lines


class LogBackfill:
    """Backfills clicks from text logs into an hourly table and quarantines invalid lines."""

    def __init__(self, spark: SparkSession, activity_path: str, quarantine_path: str):
        activity_schema = f"{_LINE_SCHEMA}, {CLICK_SCHEMA}, timestamp_hour bigint"
        quarantine_schema = (
            f"{_LINE_SCHEMA}, line_text string, status string, log_group bigint"
        )
        self.activity = Table(spark, activity_path, activity_schema, ["timestamp_hour"])
        self.quarantine = Table(
            spark, quarantine_path, quarantine_schema, ["log_group"]
        )

    def load(self, log_lines: DataFrame) -> None:
        """Validate and store lines. Each row records its log position, so loads are idempotent."""
        parsed_df = parse_log_lines(log_lines)
        is_valid = col("status") == STATUS_LOADED
        self.activity.append_missing(parsed_df.filter(is_valid), match_on=["log_no"])
        self.quarantine.append_missing(
            parsed_df.filter(~is_valid).withColumn(
                "log_group", int_div("log_no", _LOGS_PER_PARTITION)
            ),
            match_on=["log_no"],
        )

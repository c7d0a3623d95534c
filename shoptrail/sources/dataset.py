"""Readers for a shop dataset: a directory with one unpartitioned ``<name>.parquet`` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schemas import (
    ARCHIVE_SCHEMA,
    LOG_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    SENT_CLICK_SCHEMA,
)


@dataclass(frozen=True)
class Dataset:
    """Table readers for one dataset. Explicit schemas avoid a Spark job for schema inference."""

    spark: SparkSession
    folder: str

    def clicks(self) -> DataFrame:
        """Return typed producer-side click events, with their source file number."""
        return self._read("click_events", SENT_CLICK_SCHEMA)

    def messages(self) -> DataFrame:
        """Return raw messages as stored by the broker."""
        return self._read("topic_messages", MESSAGE_SCHEMA)

    def retained_messages(self) -> DataFrame:
        """Older records that the broker still holds, most of them archived already."""
        return self._read("retained_messages", MESSAGE_SCHEMA)

    def archive_rows(self) -> DataFrame:
        """Return the rows archived by previous runs of the speed layer."""
        return self._read("activity_archive", ARCHIVE_SCHEMA)

    def log_lines(self) -> DataFrame:
        """Return the numbered lines of the tab-separated click logs."""
        return self._read("weblog_lines", LOG_LINE_SCHEMA)

    def products(self) -> DataFrame:
        """Return the distinct products in the shop's catalog."""
        return self._read("product_list", "product string").distinct()

    def referrers(self) -> DataFrame:
        """Return the distinct known referrers."""
        return self._read("referrer_list", "referrer string").distinct()

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

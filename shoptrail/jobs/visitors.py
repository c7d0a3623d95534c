"""Jobs that persist visitor profiles and detected crawlers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.operators.visitors import (
    count_human_actions,
    find_crawlers,
    merge_profiles,
    build_profiles,
)
from shoptrail.schemas import COUNTS_SCHEMA
from shoptrail.sources import files
from shoptrail.sources.rewrites import DeleteCallback
from shoptrail.sources.tables import Table
from shoptrail.sources.workspace import Materialized

LOADS_PER_COMPACTION = 32

_PROFILE_SCHEMA = (
    f"visitor string, first_seen bigint, last_seen bigint, click_count bigint, {COUNTS_SCHEMA}, "
    "last_product string, last_product_time bigint, load_no bigint"
)
# Load number reserved for the partition that contains all compacted loads.
_COMPACTED_LOAD_ID = -1


class VisitorProfiles:
    """One persisted profile per visitor, updated incrementally without rereading old clicks.

    Each load writes partial profiles for its own visitors to a ``load_no`` partition, and these are
    merged on read. Once ``loads_per_fold`` loads accumulate, all partitions are compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        loads_per_fold: int = LOADS_PER_COMPACTION,
        discard: DeleteCallback | None = None,
    ):
        self._table = Table(spark, path, _PROFILE_SCHEMA, ["load_no"], discard)
        self._loads_per_fold = loads_per_fold

    def merge_load(self, clicks: DataFrame, load_no: int) -> None:
        """Merge a load of clicks. Loads may arrive in any order; duplicate numbers are skipped."""
        if load_no < 0:
            raise ValueError("loads are numbered from 0")
        self._table.recover()
        if load_no not in self._unfolded() and not self._was_folded(load_no):
            self._table.replace_partitions(
                build_profiles(clicks).withColumn("load_no", lit(load_no))
            )
        if len(self._unfolded()) >= self._loads_per_fold:
            self.fold()

    def fold(self) -> None:
        """Compact the table to one row per visitor to make reads cheaper."""
        self._table.recover()
        for load_no in self._unfolded():
            if not self._was_folded(load_no):
                files.write_text(self._table.spark, self._receipt(load_no), "")
        existing_df = self._table.read(with_files=True)
        self._table.rewrite(
            existing_df,
            merge_profiles(existing_df).withColumn("load_no", lit(_COMPACTED_LOAD_ID)),
        )

    def read(self) -> DataFrame:
        """Return the current profile for each visitor."""
        existing_df = self._table.read()
        merged_df = merge_profiles(existing_df) if self._unfolded() else existing_df
        return merged_df.drop("last_product_time", "load_no")

    def _unfolded(self) -> list[int]:
        return [
            load_no
            for load_no in self._table.partitions()
            if load_no != _COMPACTED_LOAD_ID
        ]

    def _receipt(self, load_no: int) -> str:
        return f"{self._table.path}/_folded/{load_no}"

    def _was_folded(self, load_no: int) -> bool:
        return files.exists(self._table.spark, self._receipt(load_no))


def count_without_crawlers(clicks: DataFrame, crawlers_path: str) -> DataFrame:
    """Write detected crawlers to a new table and return hourly counts excluding their clicks."""
    crawlers = Materialized(find_crawlers(clicks))
    crawlers.frame.write.parquet(crawlers_path)
    return count_human_actions(clicks, crawlers.lookup)

"""Apply visitor erasure requests to the archive and its derived tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.metrics import count_actions, count_rows
from shoptrail.operators.reach import visitor_sketches
from shoptrail.schemas import ARCHIVE_PARTITION_KEYS, PRODUCT_HOUR_KEYS
from shoptrail.sources.archive import Archive
from shoptrail.sources.tables import Table
from shoptrail.sources.workspace import Materialized


def erase_visitors(
    requests: DataFrame, archive: Archive, counts: Table, sketches: Table
) -> DataFrame:
    """Delete the rows for each ``visitor`` in ``requests`` from the archive and its hourly tables.

    Sketches do not support deletion, so the affected hours of ``counts`` and ``sketches`` are
    recomputed from the remaining rows. They are rewritten before the archive so that a retry finds
    the same hours. Unaffected partitions are left untouched. The erased rows' offset ranges are
    saved so that neither a restart nor a backfill re-ingests them.

    Erasure is complete only once the replaced files are deleted, so give all three tables a
    ``discard`` callback that deletes them. Returns the ``rows_erased`` count per product and hour.
    """
    for table in (archive, counts, sketches):
        table.recover()
    with Materialized(requests.select("visitor").dropna().distinct()) as visitors:

        def filter_requested(df: DataFrame) -> DataFrame:
            return df.join(visitors.lookup, "visitor", "left_semi")

        def exclude_requested(df: DataFrame) -> DataFrame:
            return df.join(visitors.lookup, "visitor", "left_anti")

        group_keys = [*ARCHIVE_PARTITION_KEYS, "product"]
        erased = Materialized(
            count_rows(filter_requested(archive.read()), group_keys, "rows_erased")
        )
        if erased.rows:
            retained_df = exclude_requested(archive.read_near(erased.frame))
            for table, aggregate in (
                (counts, count_actions),
                (sketches, visitor_sketches),
            ):
                table.rewrite(
                    table.read_near(erased.frame, with_files=True),
                    aggregate(retained_df),
                )
            affected_df = archive.read_folders(erased)
            archive.save_ranges(filter_requested(affected_df))
            archive.rewrite(affected_df, exclude_requested(affected_df))
    return erased.frame.groupBy(*PRODUCT_HOUR_KEYS).agg(
        F.sum("rows_erased").alias("rows_erased")
    )

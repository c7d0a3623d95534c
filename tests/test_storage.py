"""Tests for workspaces, materialized DataFrames and stored tables."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql.functions import array, lit

from shoptrail.functions.actions import sum_aggs
from shoptrail.operators.merges import accumulate, upsert
from shoptrail.settings import default_settings
from shoptrail.sources.tables import Table
from shoptrail.sources.workspace import (
    BROADCAST_LIMIT_SETTING,
    SHARED_FOLDER_SETTING,
    Materialized,
    Workspace,
    scratch_scope,
    get_shared_folder,
)
from tests.support.results import assert_rows
from tests.support.storage import crash_while_swapping, data_files

SCHEMA = "name string, amount bigint, hour bigint"


@pytest.fixture
def table(spark, place):
    return Table(spark, place("table"), SCHEMA, ["hour"])


@pytest.fixture
def given(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA).coalesce(1)


def test_workspace_is_created_in_shared_folder_and_removed_on_exit(spark):
    with Workspace(spark, "test") as workspace:
        folder = Path(workspace.root.removeprefix("file:"))
        assert folder.is_relative_to(spark.conf.get(SHARED_FOLDER_SETTING))
        assert folder.exists()
    assert not folder.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "local-cluster[2,1,1024]", "spark://host:7077"]
)
def test_missing_shared_folder_raises_on_cluster(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(session)


def test_shared_folder_defaults_to_warehouse_dir(spark):
    with patch("shoptrail.sources.workspace._configured_folder", return_value=None):
        assert get_shared_folder(spark) == spark.conf.get("spark.sql.warehouse.dir")


def test_scratch_scope_cleans_up_only_data_materialized_inside_it(spark, tmp_path):
    with patch(
        "shoptrail.sources.workspace._configured_folder", return_value=str(tmp_path)
    ):
        unscoped = Materialized(spark.range(3))
        for _ in range(2):
            with scratch_scope():
                assert Materialized(unscoped.frame).frame.count() == 3
    assert len(list(tmp_path.glob("*/scratch-*"))) == 1


def test_workspace_remove_rejects_paths_not_under_root(spark, tmp_path):
    workspace = Workspace(spark, "test")
    for invalid_path in (str(tmp_path), workspace.root, workspace.path("../other")):
        with pytest.raises(ValueError):
            workspace.remove(invalid_path)
    assert tmp_path.exists()


def test_session_config_overrides_default_settings(spark):
    with default_settings(spark, {"spark.sql.shuffle.partitions": "1", "made.up": "1"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("made.up") == "1"
    assert spark.conf.get("made.up", None) is None


def test_broadcast_limit_applies_to_uncompressed_size(spark):
    compressible = Materialized(
        spark.range(1000).select(array(lit("x" * 1000)).alias("texts"))
    )
    assert compressible.rows == 1000
    assert compressible.is_small
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: "1000000"}):
        assert not compressible.is_small


def test_unwritten_table_reads_as_empty_with_declared_schema(table):
    assert table.read().dtypes == [
        ("name", "string"),
        ("amount", "bigint"),
        ("hour", "bigint"),
    ]
    assert Materialized(table.read()).rows == 0


def test_read_from_prunes_earlier_partitions_from_file_listing(table, given):
    hours = [-400, -5, 0, 4, 9, 37, 38, 39, 40, 99, 100, 2**63 - 1]
    table.append(given(*(("a", 1, hour) for hour in hours)))
    assert_rows(table.read_from(-5).select("hour"), [(hour,) for hour in hours[1:]])
    for min_hour in (0, 5, 38, 99, 101):
        partitions = [
            file.split("/")[-2] for file in table.read_from(min_hour).inputFiles()
        ]
        assert sorted(partitions) == sorted(
            f"hour={hour}" for hour in hours if hour >= min_hour
        )


def test_append_missing_completes_partial_write(table, given):
    rows = [("a", 1, 0)] * 3 + [(None, None, 0), ("b", 1, -1)]
    table.append(given(rows[0], rows[3], ("other", 1, 0)))
    table.append_missing(given(*rows), match_on=["hour"])
    assert_rows(table.read(), [*rows, ("other", 1, 0)])


def test_read_near_filters_by_join_for_many_partitions(spark, table, given):
    table.append(given(("near", 1, 4999), ("far", 1, 5000)))
    assert_rows(table.read_near(spark.range(5000).toDF("hour")), [("near", 1, 4999)])


def test_upsert_matches_null_keys_and_leaves_other_partitions_unchanged(table, given):
    table.append(given((None, 1, 0), ("", 1, 0), ("a", 1, 1)))
    other_partition_files = data_files(f"{table.path}/hour=1")
    table.merge(
        given((None, 5, 0), ("b", 5, 0)), partial(upsert, keys=["name", "hour"])
    )
    assert_rows(table.read(), [(None, 5, 0), ("", 1, 0), ("b", 5, 0), ("a", 1, 1)])
    assert data_files(f"{table.path}/hour=1") == other_partition_files


def test_merge_can_be_retried_after_crash_during_partition_swap(table, given):
    table.append(given(("a", 1, 0), ("b", 1, 0), ("a", 1, 1)))
    changes = given(("a", 2, 0), ("a", 2, 1))
    merge_fn = partial(upsert, keys=["name", "hour"])
    with crash_while_swapping(f"{table.path}/hour=0"):
        table.merge(changes, merge_fn)
    table.merge(changes, merge_fn)
    assert_rows(table.read(), [("a", 2, 0), ("b", 1, 0), ("a", 2, 1)])


def test_accumulate_skips_rows_with_change_already_applied(spark, given):
    existing = spark.createDataFrame(
        [(None, 10, 0, 2), ("a", 10, 0, 1)], f"{SCHEMA}, change_no int"
    )
    changes = given((None, 1, 0), ("a", 1, 0), ("b", 1, 0))
    merged = accumulate(
        existing, changes, ["name", "hour"], sum_aggs(["amount"]), change_no=2
    )
    assert_rows(merged, [(None, 0, 10, 2), ("a", 0, 11, 2), ("b", 0, 1, 2)])

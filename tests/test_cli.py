"""Tests for the CLI, from publishing clicks to expiring hourly partitions."""

import subprocess
import sys
from pathlib import Path
from unittest.mock import patch

import pytest

from shoptrail.cli import main
from shoptrail.sources.archive import Archive
from shoptrail.sources.topics import KafkaTopic
from tests.support.rows import CLICK_SCHEMA, NOON, SECOND, make_click, frame

COUNT_ACTIVITY_SQL = "SELECT count(*) AS clicks FROM activity"


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that passes keyword arguments as options and returns stdout."""

    def run_command(*args, **options):
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        main([*args, *flags])
        return capsys.readouterr().out

    return run_command


def run_cli_in_subprocess(*args):
    command = [sys.executable, "-m", "shoptrail", *args]
    return subprocess.check_output(
        command, cwd=Path(__file__).parents[1], text=True, timeout=300
    )


def extract_table_lines(stdout):
    return [
        line.replace(" ", "") for line in stdout.splitlines() if line.startswith("|")
    ]


def test_speed_batch_and_maintenance_commands_end_to_end(spark, run, place):
    clicks = [make_click(), make_click(action="purchase"), make_click(1)]
    frame(spark, CLICK_SCHEMA, clicks).write.parquet(place("clicks"))
    archive_path = place("archive")
    checkpoint_path = place("checkpoint")
    for _ in range(2):
        run("publish", clicks=place("clicks"), topic="shop", destination=place("topic"))
        run(
            "speed-layer",
            "--once",
            source=place("topic"),
            start_at="earliest",
            archive=archive_path,
            checkpoint=checkpoint_path,
        )

    sql = "SELECT sum(page_view_count) AS views FROM ActivityByProduct"
    query_output = run_cli_in_subprocess(
        "query", f"--checkpoint={checkpoint_path}", f"--sql={sql}"
    )
    assert extract_table_lines(query_output) == ["|views|", "|4|"]
    stdout = run(
        "batch-layer", archive=archive_path, output=place("batch"), as_of=NOON // SECOND
    )
    assert extract_table_lines(stdout)[1::2] == [
        f"|mug|{NOON}|1|",
        f"|mug|{NOON}|2|0|2|",
    ]

    count_output = run(
        "query-archive",
        archive=archive_path,
        as_of=NOON // SECOND,
        sql=COUNT_ACTIVITY_SQL,
    )
    assert extract_table_lines(count_output) == ["|clicks|", "|4|"]

    assert run("compact", archive=archive_path).endswith("compacted 2 folders\n")
    assert run("repair", archive=archive_path) == ""
    assert (
        run("refill", archive=archive_path, source=place("topic"))
        == "recovered 0 clicks\n"
    )
    stdout = run(
        "expire", archive=archive_path, summary=place("summary"), before_hour=NOON
    )
    expired_files = Path(stdout.split()[-1]).glob("old/*/*/timestamp_hour=0/part-*")
    assert Archive(spark, archive_path).read().count() == 4
    assert any(expired_files), "deleting is left to the archive's owner"

    table_paths = {
        "archive": archive_path,
        "counts": place("batch"),
        "sketches": place("sketches"),
    }
    assert (
        run("erase", requests=place("clicks"), **table_paths).count("you may delete")
        == 3
    )
    assert Archive(spark, archive_path).read().count() == 0


def test_exports_and_backfills_text_logs(spark, run, place, small_shop):
    run("export", clicks=f"{small_shop}/click_events.parquet", output=place("text"))
    assert any(Path(place("text")).glob("part-*.txt"))

    lines_path = f"{small_shop}/weblog_lines.parquet"
    run("backfill", lines=lines_path, output=place("loaded"), quarantine=place("bad"))
    written_count = sum(
        spark.read.parquet(place(name)).count() for name in ("loaded", "bad")
    )
    assert written_count == spark.read.parquet(lines_path).count()


def test_plan_command_prints_or_writes_result(spark, run, place, small_shop):
    table_lines = extract_table_lines(
        run("plan", "archive.resume_offsets", data=small_shop)
    )
    run("plan", "archive.resume_offsets", data=small_shop, output=place("result"))
    assert table_lines[0] == "|topic|kafka_partition|next_offset|"
    assert spark.read.parquet(place("result")).count() == len(table_lines) - 1


def test_passes_topics_and_consumer_options_to_kafka_source(spark, run, place):
    # Dummy credentials for this test.
    jaas_config = "made.up.Module required user=made-up;"
    options = {"kafka.sasl.jaas.config": jaas_config, "maxOffsetsPerTrigger": "500"}
    with patch("shoptrail.cli.start_speed_layer") as mock_start:
        flags = (f"--option={name}={value}" for name, value in options.items())
        paths = {"archive": place("archive"), "checkpoint": place("checkpoint")}
        run(
            "speed-layer",
            *flags,
            source="kafka://one:9092,two:9092",
            topic="shop",
            **paths,
        )
    topic = mock_start.call_args.args[0]
    assert topic == KafkaTopic(spark, "one:9092,two:9092", ["shop"], "latest", options)

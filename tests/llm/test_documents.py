"""Tests for functionality shared by all operators: row keys and running plans from the CLI."""

from shoptrail.llm.__main__ import main
from shoptrail.llm.documents import row_key
from shoptrail.llm.plans import read_table


def test_row_keys_do_not_collide_in_large_corpus_with_null_ids(spark):
    docs = spark.range(500_000).selectExpr(
        "NULL AS doc_id", "concat('text ', id) AS text"
    )
    assert docs.select(*row_key()).distinct().count() == 500_000


def test_cli_writes_plan_output(spark, small_shop, place):
    main(["license_scan", f"--data={small_shop}", f"--output={place('result')}"])
    assert (
        spark.read.parquet(place("result")).count()
        == read_table(spark, small_shop).count()
    )

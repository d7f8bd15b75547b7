"""Odd input gives rows, not failures: strange page titles, huge numbers, broken declarations, loose JSON.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest

from bankwright.functions import keys, wikihtml
from bankwright.functions import papersearch as S
from bankwright.operators import extract, ingest
from bankwright.operators.common import ranked
from bankwright.streaming.jobs import file_stream


def test_marked_section_before_the_container():
    page = '<![x[ y ]]><![CDATA[z]]><div class="mw-parser-output"><h2>Problem</h2><p>Text.</p></div>'
    assert wikihtml.read_page(page)["has_content"]


def test_huge_numbers(spark):
    image = "struct<src:string,alt:string,cls:string,width:string,height:string>"
    rows = spark.createDataFrame([([("latex.png", "", "", "9" * 20, "200")],)], f"images array<{image}>")
    assert rows.select(extract.has_diagram()).first()[0] is True
    urls = spark.createDataFrame([(f"https://wiki.example.org/index.php/2020_AMC_8_Problems/Problem_{'9' * 30}",)], "url string")
    assert urls.select(keys.url_problem_number("url")).first()[0] is None


def test_good_copy_survives_a_broken_later_one(spark):
    day = dt.datetime(2024, 1, 1)
    fields = "run_key string, url string, page_id long, fetched_at timestamp, has_content boolean, problem_text string, parse_error string, solution_text string"
    rows = [("r", "u", 1, day, True, "good", None, None), ("r", "u", 2, day + dt.timedelta(1), False, "", None, "x"), ("r", "v", 3, day, False, "", "parse_failed", "")]
    got = ingest.archived_extraction(spark.createDataFrame(rows, fields)).collect()
    assert {(r.url, r.page_id, r.archived_copies) for r in got} == {("u", 1, 2), ("v", 3, 1)}


def test_positions_are_dense_whatever_ranges_are_sampled(spark):
    """Large enough that range boundaries come from a partial sample, with no exchange shared."""
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(600_000).selectExpr("hash(id) % 1000 AS a", "id", "repeat('x', 20) AS payload")
        got = ranked(rows, [("a", False), ("id", True)])
        total = got.selectExpr("count(DISTINCT position)", "min(position)", "max(position)", "sum(length(payload))").first()
        assert tuple(total) == (600_000, 1, 600_000, 12_000_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_noise_in_weights_leaves_the_tie_rule():
    status, picks, _ = S.choose([0.21000000000000002, 0.21], [2.0, 2.0], ["b", "a"], [0, 1], [0, 0], 1, 9.0, [0], [99])
    assert (status, picks) == ("assembled", [1])


@pytest.mark.parametrize("parts", [0, 5])
def test_stream_of_a_file_or_a_folder(spark, odd_dir, scratch_dir, parts):
    table = spark.read.parquet(f"{odd_dir}/problem_tags.parquet")
    folder = odd_dir
    if parts:
        folder = scratch_dir
        table.repartition(parts).write.parquet(f"{folder}/problem_tags.parquet")
    stream = file_stream(spark, folder, "problem_tags.parquet", table.schema)
    query = stream.writeStream.format("memory").queryName(f"tags_{parts}").option("checkpointLocation", f"{scratch_dir}/state")
    query.trigger(availableNow=True).start().awaitTermination()
    assert spark.table(f"tags_{parts}").count() == table.count()

"""Physical plans: filters reach the scan, Python runs once per parse, lookups are broadcast."""

import re

import pytest

from landledger.plans import crawl, inputs as I, pages, records


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def base(data_dir):
    return str(data_dir / "sf0.01")


def test_status_filter_and_columns_reach_the_listing_scan(spark, base):
    text = plan(I.typed_listings(spark, base, cols=("page_id", "fetched_at"), where="status = 200"))
    scan = next(line for line in text.split("\n") if "FileScan parquet" in line and "listing_pages" in line)
    assert "EqualTo(status,200)" in scan
    assert "ReadSchema: struct<page_id:bigint,fetched_at:timestamp_ntz,status:int,html:string>" in scan


def test_one_python_step_per_parse_and_none_in_cleaning(spark, base):
    text = plan(pages.to_typed_records(spark, base))
    assert text.count("MapInArrow") == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_searches_use_no_python(spark, base):
    for df in (records.search_records(spark, base), records.search_many(spark, base)):
        text = plan(df)
        assert not re.search(r"MapInArrow|BatchEvalPython|ArrowEvalPython", text)


def test_dictionary_lookups_are_broadcast(spark, base):
    text = plan(records.filter_use(spark, base))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    text = plan(records.search_many(spark, base))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_numbering_windows_only_the_partition_counts(spark, base):
    text = plan(records.sort_by_date(spark, base))
    windows = [line for line in text.split("\n") if re.search(r"\bWindow \[", line)]
    # The only window runs over the small (partition, count) table, never over the records.
    assert windows and all("_n#" in line and "_pid#" in line for line in windows)


def test_flagship_keeps_one_row_per_link(spark, base):
    df = crawl.flagship_search(spark, base)
    assert df.count() == df.select("link").distinct().count()
    ranks = sorted(r["rank"] for r in df.select("rank").collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_date_search_on_records_by_year_reads_only_those_years(spark, base):
    from landledger.operators import filters

    table = crawl.write_records_by_year(spark, base)
    path = table.inputFiles()[0].rsplit("/sign_year=", 1)[0]
    stored = spark.read.parquet(path)
    hits = filters.filter_date(stored, "2019-01-01", "2019-12-31")
    scan = next(line for line in plan(hits).split("\n") if "FileScan parquet" in line)
    assert "PartitionFilters: [isnotnull(sign_year" in scan and "2019" in scan
    assert hits.count() == filters.filter_date(stored.drop("sign_year"), "2019-01-01", "2019-12-31").count()


def test_broadcast_guard_checks_rows_and_bytes(spark):
    from landledger.workspace import broadcast_if_small

    df = spark.range(100).selectExpr("id", "repeat('x', 1000) as pad")
    hinted = lambda d: "BroadcastHashJoin" in plan(spark.range(10).join(d, "id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert hinted(broadcast_if_small(df))
        assert not hinted(broadcast_if_small(df, max_rows=50))
        assert not hinted(broadcast_if_small(df, max_bytes=50_000))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_matches_are_numbered_where_they_are_found(spark, base):
    lines = plan(records.number_results(spark, base)).split("\n")
    depth = lambda line: len(re.match(r"[ :+-]*", line).group())
    joins = [i for i, line in enumerate(lines) if "BroadcastHashJoin" in line and "q__key" in line]
    for i in joins:
        above, at = [], depth(lines[i])
        for line in reversed(lines[:i]):
            if re.match(r"[ :]*\+?:?- ?\S", line) and depth(line) < at:
                above.append(line)
                at = depth(line)
        assert any(re.search(r"\bWindow \[", line) for line in above)
        assert not any("Exchange" in line for line in above)
    assert joins

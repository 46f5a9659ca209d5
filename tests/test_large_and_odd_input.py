"""Numbering at size, resumable jobs, page markup in odd forms and supply reports, against plain Python."""

import datetime
import gc
from collections import defaultdict
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from landledger.functions import html as H
from landledger.operators import extract, matching, ranking
from landledger.plans import inputs as I, supply
from landledger.sources import searches


def test_numbering_keeps_every_row_of_a_large_table(spark):
    rows = spark.range(200_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 50)).alias("g"),
        F.xxhash64("id").alias("v"), F.concat(F.lit("payload "), F.col("id").cast("string")).alias("extra"))
    got = ranking.number_rows(rows, ["g"], [F.col("v").asc()], partitions=16).toPandas()
    want = rows.toPandas().sort_values(["g", "v"])
    want["rank"] = want.groupby("g").cumcount() + 1
    assert len(got) == 200_000
    pd.testing.assert_frame_equal(got.sort_values(["g", "v"]).reset_index(drop=True)[["g", "v", "extra", "rank"]],
                                  want.reset_index(drop=True)[["g", "v", "extra", "rank"]])


def test_attributes_with_stray_quotes_and_query_strings():
    root = H.parse("<a title=it's href=\"d?id=1&region=2&copy;&amp;x\">text</a><b title=\"5\"路\">more</b>")
    a, b = [el for el in root.iter() if el.tag in "ab"]
    assert (a.attrs["title"], a.attrs["href"], a.direct_texts()) == ("it's", "d?id=1&region=2©&x", ["text"])
    assert (b.attrs["title"], b.direct_texts()) == ("5", ["more"])


def test_comment_separates_texts():
    td = next(el for el in H.parse("<td>one<!-- x -->two&nbsp;three</td>").iter() if el.tag == "td")
    assert td.direct_texts() == ["one", "two\xa0three"]


def test_record_table_with_escaped_id():
    layout = extract.DetailLayout()
    name = f"{layout.prefix}_{layout.record_table}"
    for written in (name, name.replace("_", "&lowbar;"), name.replace("_", "&#95;")):
        assert extract.read_detail_page(f'<table id="{written}"></table>', layout)["has_table"]
    assert not extract.read_detail_page("<p>a&nbsp;b</p>", layout)["has_table"]


def test_text_searches_meet_records_by_character_pairs(spark):
    records = spark.createDataFrame(
        [("u1", "江北路江北", "A12"), ("u2", "北江", "A21"), ("u3", None, "XA1"), ("u4", "路", None)],
        "url string, location string, idnumber string").withColumns({
            "district": F.lit(None).cast("string"), "use": F.lit(None).cast("string"), "supply": F.lit(None).cast("string"),
            "area": F.lit(1).cast("decimal(18,6)"), "date4sign": F.lit(None).cast("date")})
    asked = {"s1": ("江北", None), "s2": (None, "A1"), "s3": ("路", None), "s4": ("江北", "A12")}
    plans = spark.createDataFrame([(k, *v) for k, v in asked.items()], "search_id string, location string, idnumber string")
    plans = plans.withColumns({c: F.lit(None).cast(t) for c, t in {
        "sort": "string", "date_from": "date", "date_to": "date", "district": "string", "use": "string", "supply": "string",
        "area_op": "string", "area_value": "decimal(18,6)", "district_members": "array<string>",
        "use_members": "array<string>", "supply_members": "array<string>"}.items()})
    got = sorted((r.search_id, r.url) for r in matching.search_many(records, plans).collect())
    assert got == [("s1", "u1"), ("s2", "u1"), ("s2", "u3"), ("s3", "u1"), ("s3", "u4"), ("s4", "u1")]


def test_late_construction_and_supply_totals_against_records(spark, data_dir):
    base = str(data_dir / "sf0.001")
    records = supply._records(spark, base).collect()
    placeholder = datetime.date(1900, 1, 1)
    want = set()
    for r in records:
        for stage in ("commencement", "completion"):
            plan, real = (None if d == placeholder else d for d in (r[f"time4{stage}_plan"], r[f"time4{stage}_reality"]))
            days = plan and ((real or r.fetched_at.date()) - plan).days
            if days and days >= 1:
                want.add((r.url, stage, days))
    assert {(r.url, r.stage, r.days_late) for r in supply.late_construction(spark, base).collect()} == want
    report = supply.land_supply_report(spark, base).collect()
    counts = defaultdict(int)
    for r in report:
        counts[r.level] += r.n_parcels
    assert dict(counts) == {level: len(records) for level in range(4)}
    units = sorted(float(r.price) / float(r.area) for r in records if r.price and r.area and r.price > 0 and r.area > 0)
    middle = (units[(len(units) - 1) // 2] + units[len(units) // 2]) / 2
    assert abs(next(r.unit_price for r in report if r.level == 0) - middle) < 1e-9 * middle


def test_export_reads_back_as_cleaned(spark, data_dir, scratch):
    base = str(data_dir / "sf0.001")
    a = supply.export_detail_records(spark, base, target=str(scratch / "gbk")).toPandas()
    b = supply.export_detail_records(spark, base, target=str(scratch / "utf8"), encoding="UTF-8").toPandas()
    assert len(a) == len(supply._records(spark, base).collect()) == a.url.nunique()
    assert sorted(map(str, a.to_dict("records"))) == sorted(map(str, b.to_dict("records")))


def test_split_searches_fit_and_cover(spark, data_dir, scratch):
    base, target = str(data_dir / "sf0.1"), str(scratch / "searches")
    parts = supply.split_large_searches(spark, base, page_size=1, max_pages=5, target=target).toPandas()
    # The parts load as saved searches, with their dates and the conditions of the search they come from.
    conditions = ["district", "use", "supply", "idnumber", "location", "area_op", "area_value", "sort"]
    whole = {r.search_id: r for r in searches.read_searches(spark.read.parquet(f"{base}/searches.parquet")).collect()}
    loaded = {unquote(r.search_id).split("search_id=")[1].split("/")[0]: r
              for r in searches.read_searches(searches.read_search_files(spark, target)).collect()}
    assert len(loaded) == len(parts)
    for p in parts.astype(object).where(parts.notna(), None).itertuples():
        found = loaded[f"{p.search_id}-{p.part}"]
        assert (found.date_from, found.date_to) == (p.date_from, p.date_to)
        assert all(found[c] == whole[p.search_id][c] for c in conditions)
    assert (parts.part > 1).any()
    for _, p in parts.sort_values(["search_id", "part"]).groupby("search_id"):
        assert list(p.part) == list(range(1, len(p) + 1))
        for end, start in zip(p.date_to[:-1], p.date_from[1:]):
            assert end + datetime.timedelta(days=1) == start
    assert ((parts.n_matches <= 5) == parts.fits).all()


def test_pages_are_parsed_a_few_at_a_time():
    schema = pa.schema([("id", pa.int64()), ("parsed", pa.int64())])
    batch = pa.RecordBatch.from_pydict({"id": list(range(1000)), "html": ["x" * i for i in range(1000)]})
    read = []
    parts = extract._parse_batches([batch], lambda html, _: read.append(html) or len(html), None, "html", schema)
    first = next(parts)
    assert first.num_rows == len(read) == extract.PAGES_AT_ONCE
    rows = pa.Table.from_batches([first, *parts]).to_pydict()
    assert rows == {"id": list(range(1000)), "parsed": list(range(1000))}


def test_a_page_tree_is_freed_without_the_garbage_collector():
    gc.collect()
    gc.disable()
    try:
        assert H.parse("<table><tr><td>a<td>b</table>").children
        assert not any(isinstance(o, H.Element) for o in gc.get_objects())
    finally:
        gc.enable()

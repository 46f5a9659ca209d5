"""Records as of a time, located districts and followed links, each against plain Python loops."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from landledger.functions.typing import stripped
from landledger.operators import asof, places, refetch
from landledger.plans import crawl, inputs as I, pages, parcels


def _versions(spark, base):
    rows = I.typed_records(I.parsed_details(spark, base)).select("url", "fetched_at", "fetch_id", "price", "holder").collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r.fetched_at, r.fetch_id)):
        out.setdefault(r.url, []).append(r)
    return out


def test_latest_until_equals_a_loop(spark):
    rng = random.Random(6)
    day = lambda: dt.datetime(2024, 3, 1) + dt.timedelta(hours=6 * rng.randint(0, 60))
    versions = [(rng.choice("abc"), day(), i) for i in range(40)] + [(None, day(), 99), ("a", None, 98)]
    asked = [(rng.choice("abcd"), day()) for _ in range(120)] + [(None, day())]
    found = asof.latest_until(spark.createDataFrame(asked, "key string, at timestamp_ntz"),
                              spark.createDataFrame(versions, "key string, at timestamp_ntz, version long"))
    want = {}
    for key, at in asked:
        before = [(v, i) for k, v, i in versions if key and k == key and v and v <= at]
        if before:
            want[key, at] = max(before)[1]
    rows = found.collect()
    assert {(r.key, r["at"]): r.version for r in rows} == want and len(rows) == len(want)


def test_listing_records_as_of_equals_a_loop(spark, data_dir):
    for name in ("sf0.01", "odd"):
        base = str(data_dir / name)
        versions = _versions(spark, base)
        found = parcels.listing_records_as_of(spark, base).collect()
        assert len(found) == I.typed_listings(spark, base).where("link is not null").count() > 0
        assert any(r.fetch_id is None for r in found) and any(r.fetch_id is not None for r in found)
        for r in found:
            held = [v for v in versions.get(r.link, []) if v.fetched_at <= r.listed_at]
            assert (r.fetch_id, r.fetched_at, r.price, r.holder) == (
                (held[-1].fetch_id, held[-1].fetched_at, held[-1].price, held[-1].holder) if held else (None,) * 4)


def test_follow_links_equals_a_lookup(spark, data_dir):
    base = str(data_dir / "sf0.01")
    versions = _versions(spark, base)
    rows = I.typed_listings(spark, base).where("link is not null").select("page_id", "row_pos", "link").collect()
    assert any(len(versions.get(r.link, [])) > 1 for r in rows)
    want = sorted((r.page_id, r.row_pos, versions[r.link][-1].fetch_id, versions[r.link][-1].price) for r in rows if r.link in versions)
    found = sorted((r.page_id, r.row_pos, r.fetch_id, r.price) for r in crawl.follow_links(spark, base).collect())
    assert [f[:3] for f in found] == [w[:3] for w in want] and [f[3] for f in found] == [w[3] for w in want]


def test_longest_district_name_decides(spark):
    # Made-up places: two cities share the name of a district.
    districts = spark.createDataFrame([("1001", "云市", "1001", "云市"), ("100101", "东区", "1001", "云市"), ("100102", "东区新城", "1001", "云市"),
                                       ("1002", "海市", "1002", "海市"), ("100201", "东区", "1002", "海市"), ("100202", "湖畔", "1002", "海市")],
                                      "district_code string, district_name string, city_code string, city_name string")
    rows = [("湖畔", "云市", "100202", "1002", "district"), (" 海市东区 ", None, "100201", "1002", "district"),
            ("东区", "云市东区大道", "100101", "1001", "location"), ("东区", "东区大道", None, None, None),
            (None, "在湖畔与云市之间", "100202", "1002", "location"), ("?", "过东区新城到湖畔", "100102", "1001", "location"),
            ("东区", "海市某地", "1002", "1002", "location"), (None, None, None, None, None), ("", "", None, None, None)]
    found = places.locate_districts(spark.createDataFrame([(i, *r[:2]) for i, r in enumerate(rows)], "i int, district string, location string"), districts)
    assert [tuple(r)[1:] for r in sorted(found.collect())] == rows
    empty = places.locate_districts(found.select("district", "location"), districts.limit(0)).collect()
    assert len(empty) == len(rows) and all(r.found_in is None for r in empty)


def test_located_districts_equal_a_naive_search(spark, data_dir):
    base = str(data_dir / "sf0.01")
    names = {}
    for d in spark.read.parquet(f"{base}/districts.parquet").collect():
        for name in {d.district_name, d.city_name + d.district_name}:
            names.setdefault(name, set()).add(d.district_code)
    names = {name: min(found) for name, found in names.items() if len(found) == 1 and name}
    rows = parcels.locate_districts(spark, base).withColumn("plain", stripped("district")).collect()
    assert {r.found_in for r in rows} >= {"district", "location"}
    for r in rows:
        met = [(-len(n), r.location.index(n), n) for n in names if n in (r.location or "")]
        assert r.district_code == (names[r.plain] if r.plain in names else names[min(met)[2]] if met else None)


@pytest.mark.parametrize("budget", [None, 3.0, 400.0])
def test_refetch_plan_is_the_best_one(spark, budget):
    rng = random.Random(4)
    seen = {f"u{i}": [(rng.choice([0.0, 0.01, 0.3, 2.5]), rng.random() < 0.4) for _ in range(rng.randint(0, 6))] for i in range(30)}
    rows = [(url, t, c) for url, found in seen.items() for t, c in [(None, None), *found]]
    plan = {r.url: r for r in refetch.plan_refetches(spark.createDataFrame(rows, "url string, years double, changed boolean"), budget).collect()}
    assert plan.keys() == seen.keys() and sum(r.visits for r in plan.values()) == pytest.approx(budget or 30)
    worth = []
    for url, r in plan.items():
        intervals = [(t, c) for t, c in seen[url] if t] + [(1, True), (1, False)]
        likelihood = lambda rate: sum(math.log(-math.expm1(-rate * t)) if c else -rate * t for t, c in intervals)
        assert r.n_changes == sum(c for _, c in intervals) - 1
        assert all(likelihood(r.rate) >= likelihood(r.rate * f) for f in (0.5, 0.999, 1.001, 2))
        current = lambda v: v / r.rate * -math.expm1(-r.rate / v) if v else 0
        step = 1e-4 * max(r.visits, 0.01)
        worth.append((r.visits, (current(r.visits + step) - current(max(0, r.visits - step))) / (step + min(step, r.visits))))
    # One more visit is worth the same wherever there are any, and no more elsewhere.
    level = np.median([w for v, w in worth if v > 0])
    assert all(w == pytest.approx(level, rel=1e-2) if v > 0 else w <= level * 1.01 for v, w in worth)


def test_refetch_plan_of_stored_pages(spark, data_dir):
    base = str(data_dir / "sf0.01")
    plan = {r.url: r for r in parcels.plan_refetches(spark, base).collect()}
    assert plan.keys() == _versions(spark, base).keys() and sum(r.visits for r in plan.values()) == pytest.approx(len(plan))
    changed = pages.detail_revisions(spark, base).select("url", "fetch_id").distinct().groupBy("url").count().collect()
    assert {r.url: r["count"] for r in changed} == {url: r.n_changes for url, r in plan.items() if r.n_changes}

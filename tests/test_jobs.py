"""Whole jobs over the small table folders, checked against brute-force or round-trip statements."""

import gzip
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from landledger.operators import filters, latest
from landledger.plans import crawl, inputs as I, pages, records
from landledger.sources import pages as P
from landledger.workspace import shared_dir
from tests.compare import spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_dir):
    return str(data_dir / request.param)


def test_search_many_equals_single_searches(spark, base):
    got = spark_rows(records.search_many(spark, base).select("search_id", "url"))[1]
    current = I.current_feed(spark, base)
    want = Counter()
    for s in I.typed_searches(spark, base).where(~F.col("empty")).collect():
        hits = filters.search_records(
            current, I.district_scope(spark, base), I.category_scope(spark, base),
            start=s.date_from, end=s.date_to, district=s.district, use=s.use, supply=s.supply,
            idnumber=s.idnumber, location=s.location, area_op=s.area_op, area_value=s.area_value)
        want.update((s.search_id, r.url) for r in hits.select("url").collect())
    assert got == want


def test_numbering_partitions_results_into_pages(spark, base):
    numbered = records.number_results(spark, base).collect()
    by_search = {}
    for r in numbered:
        by_search.setdefault(r.search_id, []).append(r)
    for rows in by_search.values():
        serials = sorted(r.serial_number for r in rows)
        assert serials == list(range(1, len(rows) + 1))
        assert all(r.page_no == (r.serial_number - 1) // 30 + 1 for r in rows)


def test_sort_ranks_are_a_permutation(spark, base):
    ranked = records.sort_by_date(spark, base).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(ranked) + 1))
    ordered = sorted(ranked, key=lambda r: r["rank"])
    dates = [r.date4sign for r in ordered if r.date4sign is not None]
    assert dates == sorted(dates, reverse=True)
    assert all(r.date4sign is None for r in ordered[len(dates):])


def test_archive_rerun_adds_nothing(spark, base, scratch):
    path = str(scratch / "archive")
    table = pages.read_pages(spark, base)
    first = P.archive_pages(table, path).count()
    second = P.archive_pages(table, path).count()
    assert first == second == table.count()


def test_ingest_is_idempotent_and_one_per_url(spark, base, scratch):
    target = str(scratch / "ingest")
    crawl.ingest_detail_pages(spark, base, target=target)
    again = crawl.ingest_detail_pages(spark, base, target=target)
    assert again.count() == again.select("url").distinct().count()
    want = latest.latest_records(I.typed_records(I.parsed_details(spark, base)))
    assert spark_rows(again.select(*want.columns))[1] == spark_rows(want)[1]
    rejects = spark.read.parquet(target + "/rejects")
    assert rejects.count() == rejects.select("fetch_id").distinct().count()


def test_recrawl_and_coverage_agree(spark, base):
    queue = {r.link: r.reason for r in crawl.recrawl_list(spark, base).collect()}
    details = {r.link for r in crawl.crawl_listing_details(spark, base).select("link").collect()}
    links = {r.link for r in I.raw_listings(spark, base).where("link != ''").select("link").distinct().collect()}
    assert set(queue) | details == links
    assert not set(queue) & details


def test_detail_revisions_equal_a_brute_force_diff(spark, base):
    from landledger.operators import clean, extract
    from landledger.schemas import DETAIL_FIELDS

    got = Counter(tuple(r) for r in pages.detail_revisions(spark, base).collect())
    parsed = I.parsed_details(spark, base, cols=("fetch_id", "url", "fetched_at"))
    raw = clean.fill_missing(extract.detail_slots(parsed, keep=("fetch_id", "url", "fetched_at"))).collect()
    by_url = {}
    for r in raw:
        by_url.setdefault(r.url, []).append(r)
    want = Counter()
    for url, fetches in by_url.items():
        fetches.sort(key=lambda r: (r.fetched_at, r.fetch_id))
        for prev, cur in zip(fetches, fetches[1:]):
            for f in DETAIL_FIELDS:
                if prev[f] != cur[f]:
                    want[(cur.fetch_id, f, url, prev.fetch_id, prev[f], cur[f])] += 1
    assert got == want


def test_hot_parcels_match_a_python_count(spark, base):
    from landledger.plans import reports

    got = reports.hot_parcels(spark, base, top=5).orderBy("rank").collect()
    rows = I.raw_listings(spark, base, cols=("page_id", "search_id"), where="status = 200").where("link != ''")
    rows = rows.select("link", "page_id", "search_id").collect()
    counts = Counter(r.link for r in rows)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert [(r.link, r.n_listing_rows, r["rank"]) for r in got] == [(k, n, i + 1) for i, (k, n) in enumerate(ranked)]
    top = got[0]
    assert top.n_pages == len({r.page_id for r in rows if r.link == top.link})
    assert top.n_searches == len({r.search_id for r in rows if r.link == top.link and r.search_id is not None})
    assert abs(top.share - top.n_listing_rows / len(rows)) < 1e-6


def test_coverage_counts_every_listing_row(spark, base):
    from landledger.plans import reports

    cov = reports.listing_record_coverage(spark, base).collect()
    rows = I.typed_listings(spark, base, cols=("page_id",), where="status = 200")
    assert sum(r.n_rows for r in cov) == rows.count()
    linked = rows.join(I.current_records(I.parsed_details(spark, base)).select("url"), rows.link == F.col("url"))
    assert sum(r.n_linked for r in cov) == linked.count()
    mism = crawl.listing_detail_mismatches(spark, base).select("page_id", "row_pos").distinct().collect()
    status = {r.page_id for r in I.load(spark, base, "listing_pages").where("status = 200").select("page_id").collect()}
    assert sum(r.n_mismatched for r in cov) == sum(1 for r in mism if r.page_id in status)


@pytest.mark.parametrize("cap", [1, 2, 5])
def test_small_caps_keep_the_leading_ranks(spark, base, cap):
    full = {(r.search_id, r.url): r.serial_number for r in records.number_results(spark, base, page_size=3).collect()}
    capped = {(r.search_id, r.url): r.serial_number
              for r in records.cap_results(spark, base, page_size=3, max_pages=cap).collect()}
    assert capped == {k: v for k, v in full.items() if v <= 3 * cap}


def test_each_search_has_one_compressed_feed(spark, base):
    rows = Counter(r.search_id for r in records.answer_saved_searches(spark, base).collect())
    newest = max(Path(shared_dir(spark).removeprefix("file:")).glob("landledger/answer_saved_searches/*/results"), key=lambda p: p.stat().st_mtime)
    feeds_of = {f.name.removeprefix("search_id="): list(f.glob("part-*")) for f in newest.glob("search_id=*")}
    assert set(feeds_of) == set(rows) and rows
    for search, files in feeds_of.items():
        assert len(files) == 1 and len(gzip.decompress(files[0].read_bytes()).splitlines()) == rows[search]


def test_result_changes_match_a_python_diff(spark, base):
    from landledger.plans import reports

    got = Counter(tuple(r) for r in reports.search_result_changes(spark, base).collect())
    pages = I.load(spark, base, "listing_pages").where(
        "status = 200 and search_id is not null and page_no is not null").select(
        "search_id", "page_no", "page_id", "fetched_at").collect()
    by_page = {}
    for p in pages:
        by_page.setdefault((p.search_id, p.page_no), []).append(p)
    current, older = set(), set()
    for fetches in by_page.values():
        if len(fetches) > 1:
            latest_id = max(fetches, key=lambda p: (p.fetched_at, p.page_id)).page_id
            current.add(latest_id)
            older.update(p.page_id for p in fetches if p.page_id != latest_id)
    rows = I.raw_listings(spark, base, cols=("page_id", "search_id")).where("link != ''").select(
        "page_id", "search_id", "link").collect()
    now = {(r.search_id, r.link) for r in rows if r.page_id in current}
    before = {(r.search_id, r.link) for r in rows if r.page_id in older}
    want = Counter([(s, l, "entered") for s, l in now - before] + [(s, l, "left") for s, l in before - now])
    assert got == want


def test_result_changes_on_built_pages(spark, scratch):
    """Pages made up for the test: re-fetches that gain, lose and move links."""
    import datetime as dt

    from landledger.plans import reports

    def page(*links):
        rows = "".join(
            f'<tr onmouseover="x"><td class="gridTdNumber">{i}</td><td class="queryCellBordy">甲区</td>'
            f'<td class="queryCellBordy"><a href="d?id={k}">{k}</a></td><td class="queryCellBordy">1</td>'
            f'<td class="queryCellBordy">工业用地</td><td class="queryCellBordy">划拨</td>'
            f'<td class="queryCellBordy">2019-1-1</td></tr>'
            for i, k in enumerate(links, start=1))
        return f'<table id="TAB_contentTable">{rows}</table>'

    t = lambda d: dt.datetime(2024, 1, d)
    rows = [
        (1, "u", "s1", 1, t(1), 200, page("A", "B")),
        (2, "u", "s1", 1, t(5), 200, page("B", "C")),
        (3, "u", "s1", 2, t(1), 200, page("D", "F")),
        (4, "u", "s1", 2, t(6), 200, page("D", "A")),
        (5, "u", "s1", 3, t(1), 200, page("E")),
        (6, "u", "s2", 1, t(1), 200, page("G")),
        (7, "u", "s2", 1, t(2), 500, "error"),
        (8, "u", None, None, t(3), 200, page("H")),
    ]
    schema = "page_id long, url string, search_id string, page_no int, fetched_at timestamp_ntz, status int, html string"
    spark.createDataFrame(rows, schema).write.parquet(str(scratch / "listing_pages.parquet"))
    got = {tuple(r) for r in reports.search_result_changes(spark, str(scratch)).collect()}
    base = "http://portal.example/d?id="
    assert got == {("s1", base + "C", "entered"), ("s1", base + "F", "left")}


@pytest.mark.parametrize("page_no, page_size", [(1, 1), (2, 7), (40, 30), (1000, 30)])
def test_any_page_matches_the_full_order(spark, base, page_no, page_size):
    full = {r.url: r["rank"] for r in records.sort_by_date(spark, base).collect()}
    got = {r.url: r["rank"] for r in records.get_page(spark, base, page_no=page_no, page_size=page_size).collect()}
    lo, hi = (page_no - 1) * page_size, page_no * page_size
    assert got == {u: k for u, k in full.items() if lo < k <= hi}


def test_search_listings_come_from_the_newest_fetches(spark, base):
    from pyspark.sql import Window

    got = crawl.crawl_search_listings(spark, base)
    pages = I.load(spark, base, "listing_pages").where("status = 200 and page_no is not null")
    pages = pages.join(I.load(spark, base, "searches").select("search_id"), "search_id", "left_semi")
    w = Window.partitionBy("search_id", "page_no").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    newest = pages.withColumn("n", F.row_number().over(w)).where("n = 1").select("page_id", "search_id", "page_no")
    typed = I.typed_listings(spark, base)
    want = typed.join(newest, "page_id").select(*got.columns)
    assert spark_rows(got)[1] == spark_rows(want)[1]


def test_results_do_not_depend_on_partition_count_or_adaptive_execution(spark, data_dir):
    base = str(data_dir / "sf0.01")
    jobs = [records.sort_by_date, records.cap_results, crawl.flagship_search, pages.detail_revisions]
    before = [spark_rows(job(spark, base))[1] for job in jobs]
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        after = [spark_rows(job(spark, base))[1] for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert after == before


def test_rejected_pages_daily_matches_a_python_count(spark, base):
    from urllib.parse import urlsplit

    from landledger.operators import extract

    flags = extract.detail_flags(I.parsed_details(spark, base, cols=("fetch_id", "url", "fetched_at", "status")),
                                 keep=("fetch_id", "url", "fetched_at", "status")).where("not has_table").collect()
    groups = {}
    for r in flags:
        host = urlsplit(r.url).hostname if "://" in r.url else None
        groups.setdefault((r.fetched_at.date(), host, r.status), []).append(r.url)
    want = {k: (len(v), len(set(v))) for k, v in groups.items()}
    got = {(r.fetch_date, r.host, r.status): (r.n_rejected, r.n_urls) for r in pages.rejected_pages_daily(spark, base).collect()}
    assert got == want


def test_assign_search_ids_matches_a_python_lookup(spark, base):
    from landledger.operators import extract

    fields = ["date_from", "date_to", "district", "use", "supply", "idnumber", "location", "area_op", "area_value",
              "sort"]
    blank = lambda v: None if v == "" else v
    state = extract.search_state(I.parsed_listings(spark, base, where="search_id is null")).collect()
    searches = [s for s in I.typed_searches(spark, base).collect() if not s.empty]
    want = {}
    for p in state:
        key = tuple(blank(p[f]) for f in fields)
        hits = [s.search_id for s in searches if tuple(blank(s[f]) for f in fields) == key]
        want[p.page_id] = (hits[0] if len(hits) == 1 else None, len(hits))
    got = {r.page_id: (r.search_id, r.n_candidates) for r in crawl.assign_search_ids(spark, base).collect()}
    assert got == want


def test_coverage_report_matches_python_counts(spark, base):
    from landledger.operators import extract

    manifest = crawl.page_manifest(spark, base).collect()
    links = I.raw_listings(spark, base, cols=("page_id", "search_id"), where="status = 200 and search_id is not null")
    links = {(r.search_id, r.link) for r in links.where("link != ''").select("search_id", "link").collect()}
    flags = extract.detail_flags(I.parsed_details(spark, base, cols=("fetch_id", "url"))).collect()
    attempts = Counter(r.url for r in flags)
    covered = {r.url for r in flags if r.has_table}
    want = {}
    for m in manifest:
        exp, got_pages = want.get(m.search_id, (0, 0))[:2]
        want[m.search_id] = (exp + 1, got_pages + int(m.fetched))
    for sid in list(want):
        mine = {link for s, link in links if s == sid}
        with_record = sum(1 for link in mine if link in covered)
        rejected = sum(1 for link in mine if link not in covered and attempts[link] > 0)
        not_fetched = sum(1 for link in mine if attempts[link] == 0)
        want[sid] = want[sid] + (len(mine), with_record, rejected, not_fetched)
    got = {r.search_id: (r.expected_pages, r.fetched_pages, r.n_links, r.with_record, r.rejected, r.not_fetched)
           for r in crawl.crawl_coverage_report(spark, base).collect()}
    assert got == want


def test_dedupe_listing_links_matches_python(spark, base):
    rows = I.typed_listings(spark, base, cols=("page_id", "fetched_at"), where="status = 200").where(
        "link is not null").collect()
    by_link = {}
    for r in rows:
        by_link.setdefault(r.link, []).append(r)
    want = {}
    for link, rs in by_link.items():
        best = max(rs, key=lambda r: (r.fetched_at, r.page_id, -r.row_pos))
        want[link] = (best.page_id, best.row_pos, len(rs))
    got = {r.link: (r.page_id, r.row_pos, r.n_rows) for r in pages.dedupe_listing_links(spark, base).collect()}
    assert got == want


def test_mismatches_match_python(spark, base):
    rows = I.typed_listings(spark, base).where("link is not null").collect()
    recs = {r.url: r for r in I.current_records(I.parsed_details(spark, base)).collect()}
    want = set()
    for r in rows:
        rec = recs.get(r.link)
        if rec is None:
            continue
        for field, mine, theirs in (("area", r.area, rec.area), ("use", r.use, rec.use),
                                    ("supply", r.supply, rec.supply), ("date", r.date, rec.date4sign)):
            if mine is not None and (theirs is None or mine != theirs):
                want.add((r.page_id, r.row_pos, field))
    got = {(r.page_id, r.row_pos, r.field) for r in crawl.listing_detail_mismatches(spark, base).collect()}
    assert got == want


def test_merge_picks_the_latest_candidate(spark, base):
    feed = I.typed_feed(spark, base).select("url", "exported_at", "feed_file").collect()
    page = I.current_records(I.parsed_details(spark, base)).select("url", "fetched_at").collect()
    best = {}
    for r in feed:
        cand = ((r.exported_at, 0, r.feed_file), "feed")
        best[r.url] = max(best.get(r.url, cand), cand)
    for r in page:
        cand = ((r.fetched_at, 1, ""), "page")
        best[r.url] = max(best.get(r.url, cand), cand)
    want = {u: (origin, key[0]) for u, (key, origin) in best.items()}
    got = {r.url: (r.origin, r.as_of) for r in crawl.merge_feed_into_records(spark, base).collect()}
    assert got == want

"""Loading searches, dictionaries and feed folders from files.

The documents and dictionaries written here are made up for the tests.
"""

import json

from landledger.operators import extract
from landledger.sources import codes, searches


def test_search_documents(spark, scratch):
    (scratch / "a.json").write_text(json.dumps(
        {"date": "2031-2-3~2031-11-30", "district": "7788▓~云泽市", "SortByTime": True}, ensure_ascii=False))
    (scratch / "b.json").write_text("{}")
    docs = searches.read_search_files(spark, str(scratch))
    typed = {r.search_id.rsplit("/", 1)[-1]: r for r in searches.read_searches(docs).collect()}
    a, b = typed["a.json"], typed["b.json"]
    assert (str(a.date_from), str(a.date_to), a.district, a.district_code, a.sort) == (
        "2031-02-03", "2031-11-30", "云泽市", "7788", "time")
    assert b.empty is True and b.sort == "date"


def test_code_file_keeps_order_duplicates_and_parents(spark, scratch):
    # Entry order and a name given twice, as dictionary files have them.
    (scratch / "use.json").write_text(
        '{"花圃类": "51", "玫瑰花圃": "517", "水塘类": "52", "杂项": "misc", "花圃类": "misc2"}')
    rows = codes.read_code_file(spark, str(scratch / "use.json"), "use").orderBy("ordinal").collect()
    assert [(r.ordinal, r.name, r.code, r.parent_code) for r in rows] == [
        (1, "花圃类", "51", None), (2, "玫瑰花圃", "517", "51"), (3, "水塘类", "52", None),
        (4, "杂项", "misc", None), (5, "花圃类", "misc2", None)]
    resolved = {r.name: (r.code, r.n_entries) for r in codes.read_codes(spark.createDataFrame(rows)).collect()}
    assert resolved["花圃类"] == ("misc2", 2)


def test_form_values_with_defaults(spark):
    page = '<input id="a" value="1"><input id="b">'
    parsed = extract.parse_listing_pages(spark.createDataFrame([(1, page)], "page_id long, html string"))
    row = extract.form_values(parsed, ["a", "b", "c"], {"c": "z", "a": "ignored"}).collect()[0]
    assert (row.a, row.b, row.c) == ("1", "", "z")

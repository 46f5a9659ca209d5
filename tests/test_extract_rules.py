"""Extraction and cleaning rules on small hand-written pages.

The pages below are made up for these tests; they follow the portal's
layout (grid classes, slot ids, payment rows) but hold no real record.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landledger.operators import clean, extract
from landledger.schemas import DETAIL_PREFIX as P

LISTING = """<table id="TAB_contentTable"><tbody>
<tr><td>heading row</td></tr>
<tr onmouseover="x"><td class="gridTdNumber">1.</td><td class="queryCellBordy">甲区</td>
  <td class="queryCellBordy"><a href="d?id=1&amp;t=2"><span title="东路一号地块">东路...</span></a></td>
  <td class="queryCellBordy">1.250000</td><td class="queryCellBordy">工业用地</td>
  <td class="queryCellBordy">挂牌出让</td><td class="queryCellBordy">2018-12-5</td></tr>
<tr onmouseover="x"><td class="gridTdNumber">2</td><td class="queryCellBordy">乙区</td>
  <td class="queryCellBordy"><a href="d?id=2">西路</a></td>
  <td class="queryCellBordy"></td><td class="queryCellBordy">街巷用地</td>
  <td class="queryCellBordy">划拨</td><td class="queryCellBordy">2018-12-6</td></tr>
<tr onmouseover="x"><td class="gridTdNumber">3<td class="queryCellBordy">丙区
  <td class="queryCellBordy">无链接<td class="queryCellBordy">2<br/>5<td class="queryCellBordy">商业用地
  <td class="queryCellBordy">拍卖出让<td class="queryCellBordy">2019/1/2
<tr onmouseover="x"><td class="gridTdNumber">4</td><td class="queryCellBordy">丁区</td>
  <td class="queryCellBordy"><a href="d?id=4" title="">空标题</a></td><td class="queryCellBordy">&nbsp;3&nbsp;</td>
  <td class="queryCellBordy">住宅用地</td><td class="queryCellBordy">协议出让</td><td class="queryCellBordy">2019-2-30</td></tr>
</tbody></table><div>共245页</div>
<form><input id="TAB_QueryConditionItem270" type="checkbox" checked="checked" value="k">
<input id="TAB_queryDateItem_270_1" value="2018-12-1"><input id="TAB_queryDateItem_270_2" value="2019-1-1">
<input id="TAB_QueryConditionItem256" type="checkbox" value="d"><input id="TAB_queryTblEnumItem_256" value="广州市">
<input id="TAB_QueryConditionItem284" type="checkbox" checked>
<select id="TAB_queryOpItem_284"><option value="=">=</option><option value="&gt;=" selected>&gt;=</option></select>
<input id="TAB_queryNumberItem_284" value="2.5"><input id="TAB_QuerySort1" type="checkbox" checked="checked">
<input id="TAB_queryDateItem_270_1" value="ignored, repeated id"></form>"""

DETAIL = f"""<table id="{P}_f1"><tr>
  <td><span id="{P}_f1_r2_c2_ctrl">1.250000</span></td>
  <td><span id="{P}_f1_r2_c4_ctrl">0.000000</span></td>
  <td><span id="{P}_f1_r21_c4_ctrl">1900-01-01</span></td>
  <td><span id="{P}_f1_r10_c4_ctrl">&nbsp;</span></td>
  <td><span id="{P}_f1_r14_c2_ctrl">甲区</span></td>
  <td><span id="{P}_f1_r14_c4_ctrl">2018-12-5</span></td>
  <td><span id="{P}_f1_r19_c2_ctrl">50年</span></td></tr></table>
<span id="{P}_f2_r1_c2_ctrl">1.5</span>
<table>
<tr><td>header row without kvalue</td></tr>
<tr kvalue="a"><td><span>1</span></td><td><span>2019-01-10</span></td><td><span>60</span></td><td><span>首期</span></td></tr>
<tr kvalue="b"><td><span>2</span></td><td><span>2019-07-10</span></td><td><span>40</span></td><td><span></span></td></tr>
</table>"""

REJECTED = "<html><body><p>verification page</p></body></html>"


@pytest.fixture()
def listing_rows(spark):
    pages = spark.createDataFrame([(1, LISTING)], "page_id long, html string")
    return {r.row_pos: r for r in extract.extract_listings(pages).collect()}


def test_listing_rows_follow_the_grid(listing_rows):
    assert sorted(listing_rows) == [1, 2, 3, 4]
    r1 = listing_rows[1]
    assert (r1.serial_number, r1.location, r1.link) == ("1.", "东路一号地块", "http://portal.example/d?id=1&t=2")
    assert (r1.district, r1.area, r1.use, r1.supply, r1.date, r1.cells_ok) == (
        "甲区", "1.250000", "工业用地", "挂牌出让", "2018-12-5", True)


def test_four_cell_texts_blank_all_five(listing_rows):
    r2 = listing_rows[2]
    assert (r2.district, r2.area, r2.use, r2.supply, r2.date, r2.cells_ok) == ("", "", "", "", "", False)
    assert (r2.location, r2.link) == ("西路", "http://portal.example/d?id=2")


def test_unclosed_cells_and_split_cell(listing_rows):
    r3 = listing_rows[3]
    # Seven texts: the <br/> splits one cell and no anchor holds the location.
    assert r3.cells_ok is False and r3.location == "" and r3.link == ""


def test_empty_title_still_wins_and_nbsp_is_decoded(listing_rows):
    r4 = listing_rows[4]
    assert r4.location == ""
    assert r4.area == " 3 " and r4.cells_ok is True


def test_typed_listings(spark, listing_rows):
    pages = spark.createDataFrame([(1, LISTING)], "page_id long, html string")
    typed = {r.row_pos: r for r in clean.to_typed_listings(extract.extract_listings(pages)).collect()}
    assert typed[1].serial_number == 1 and typed[1].area == Decimal("1.250000")
    assert str(typed[1].date) == "2018-12-05"
    assert typed[2].area is None and typed[2].district is None
    assert typed[4].area == Decimal("3") and typed[4].date is None
    assert typed[4].location is None


def test_page_count_marker(spark):
    pages = spark.createDataFrame(
        [(1, LISTING), (2, "no marker"), (3, "共页 then 共7页"), (4, "共0页"), (5, "")], "page_id long, html string")
    got = dict(pages.select("page_id", extract.extract_page_count(pages)).collect())
    assert got == {1: 245, 2: 1, 3: 1, 4: 0, 5: 1}


def test_form_fields_and_search_state(spark):
    pages = spark.createDataFrame([(1, LISTING)], "page_id long, html string")
    parsed = extract.parse_listing_pages(pages)
    fields = {r.field_id: (r.value, r.checked) for r in extract.form_fields(parsed).collect()}
    assert fields["TAB_queryDateItem_270_1"] == ("2018-12-1", False)
    assert fields["TAB_QueryConditionItem284"] == ("", True)
    state = extract.search_state(parsed).collect()[0]
    assert (str(state.date_from), str(state.date_to)) == ("2018-12-01", "2019-01-01")
    assert state.district is None
    assert (state.area_op, state.area_value, state.sort) == (">=", Decimal("2.5"), "time")


@pytest.fixture()
def parsed_details(spark):
    pages = spark.createDataFrame(
        [(1, "http://portal.example/a", DETAIL), (2, "http://portal.example/b", REJECTED)],
        "fetch_id long, url string, html string")
    return extract.parse_detail_pages(pages)


def test_record_table_decides(parsed_details):
    flags = {r.fetch_id: (r.has_table, r.reason) for r in extract.detail_flags(parsed_details).collect()}
    assert flags == {1: (True, None), 2: (False, "no_record_table")}


def test_detail_cleaning_default_and_compat(parsed_details):
    raw = extract.detail_slots(parsed_details)
    row = raw.collect()[0]
    assert row.area == "1.250000" and row.plot_ratio_minimum == "1.5" and row.header is None
    default = clean.clean_details(parsed_details).collect()[0]
    assert default.source == "新增建设用地"
    assert default.time4handover_plan == ""
    assert default.time4completion_reality == " "
    assert default.approvedby == "甲区人民政府"
    assert [(e.term, list(e.fields)) for e in default.paid_plan] == [
        ("1", ["2019-01-10", "60", "首期"]), ("2", ["2019-07-10", "40"])]
    compat = clean.clean_details(parsed_details, compat=True).collect()[0]
    assert compat.source == "新增建设用地(来自存量库)"
    assert compat.time4handover_plan == "1900-01-01"
    assert [(e.term, list(e.fields)) for e in compat.paid_plan] == [("2", ["2019-07-10", "40"])]


def test_typed_record(parsed_details):
    rec = clean.to_typed_records(parsed_details.withColumn("fetched_at", F.current_timestamp())).collect()
    assert len(rec) == 1
    r = rec[0]
    assert r.area == Decimal("1.250000") and r.duration is None
    assert r.time4handover_plan is None and r.time4completion_reality is None
    assert str(r.date4sign) == "2018-12-05"
    assert [(e.term, str(e.due_date), e.amount, e.note) for e in r.paid_plan] == [
        ("1", "2019-01-10", Decimal("60"), "首期"), ("2", "2019-07-10", Decimal("40"), None)]


def test_source_rules(spark):
    df = spark.createDataFrame(
        [(1, None, "1"), (2, "1.5", "1.5"), (3, "", ""), (4, " 0.00 ", "2"), (5, "0.000050", "2")],
        "fetch_id long, source string, area string")
    got = dict(clean.classify_source(df).select("fetch_id", "source").collect())
    assert got == {1: "", 2: "现有建设用地", 3: "现有建设用地", 4: "新增建设用地", 5: "新增建设用地(来自存量库)"}


def test_authority_rules(spark):
    df = spark.createDataFrame([(1, "甲区"), (2, "甲区人民政府办公室"), (3, ""), (4, " "), (5, None)],
                               "fetch_id long, approvedby string")
    got = dict(clean.complete_authority(df).collect())
    assert got == {1: "甲区人民政府", 2: "甲区人民政府办公室", 3: "", 4: " 人民政府", 5: ""}


def test_payment_folding_keeps_last_of_a_repeated_term(spark):
    df = spark.createDataFrame(
        [(1, [["1", "a"], [], ["2", "b"], ["1", "c", "d"]]), (2, []), (3, [["1", "x"], []])],
        "fetch_id long, payments array<array<string>>")
    folded = {r.fetch_id: r.p for r in df.select("fetch_id", clean.nested_payments(F.col("payments")).alias("p")).collect()}
    assert [(e.term, list(e.fields)) for e in folded[1]] == [("2", ["b"]), ("1", ["c", "d"])]
    assert folded[2] == []
    compat = {r.fetch_id: r.p for r in
              df.select("fetch_id", clean.nested_payments(F.col("payments"), compat=True).alias("p")).collect()}
    assert compat[2] is None and compat[3] is None
    assert [(e.term, list(e.fields)) for e in compat[1]] == [("1", ["c", "d"])]


@pytest.mark.parametrize("page", [LISTING, DETAIL, REJECTED, "<p>a &amp; b<p>c<script>if (a<b) {}</script>d", "", "<td>x"])
def test_fast_tokenizer_builds_the_same_tree(page):
    from landledger.functions import html as H

    def shape(node):
        if isinstance(node, str):
            return node
        return (node.tag, sorted(node.attrs.items()), [shape(c) for c in node.children])

    def merged(node):
        # The standard tokenizer may split one text run into pieces; a tree holds one text node.
        if isinstance(node, str):
            return node
        kids = []
        for c in node[2]:
            c = merged(c)
            if isinstance(c, str) and kids and isinstance(kids[-1], str):
                kids[-1] += c
            else:
                kids.append(c)
        return (node[0], node[1], kids)

    assert shape(H.parse(page)) == merged(shape(H.parse_stdlib(page)))


def test_saved_page_files_are_read_and_extracted(spark, scratch):
    from landledger.sources.pages import read_page_files

    (scratch / "a.html").write_bytes(DETAIL.encode("gbk"))
    (scratch / "b.html").write_bytes(REJECTED.encode("gbk") + b"\xff")
    pages = read_page_files(spark, str(scratch))
    assert pages.count() == 2
    parsed = extract.parse_detail_pages(pages.select(F.col("id").alias("fetch_id"), "url", "html"))
    flags = sorted((r.url.endswith("a.html"), r.has_table) for r in extract.detail_flags(parsed).collect())
    assert flags == [(False, False), (True, True)]
    assert extract.detail_slots(parsed).collect()[0].approvedby == "甲区"


def test_record_table_id_spelt_with_a_character_reference(spark):
    # A made-up page whose table id ends in "&#49;" (the digit 1).
    page = f'<table id="{P}_f&#49;"><tr><td><span id="{P}_f1_r2_c2_ctrl">2.5</span></td></tr></table>'
    parsed = extract.parse_detail_pages(spark.createDataFrame([(1, "u", page)], "fetch_id long, url string, html string"))
    assert [r.has_table for r in extract.detail_flags(parsed).collect()] == [True]
    assert extract.detail_slots(parsed).collect()[0].area == "2.5"

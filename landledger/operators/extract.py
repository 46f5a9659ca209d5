"""HTML corpus → tables.

Each page is read once in an Arrow batch on an executor (``mapInArrow``). The
Python side only collects texts and attribute values into arrays; everything
after that - choosing the first anchor text, unpacking cells, defaults and
typing - is Spark expressions. Filters and column pruning do not pass through
``mapInArrow``, so callers select and filter the page table first.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from landledger.functions import html as H
from landledger.functions.typing import empty_to_null, stripped, to_decimal
from landledger.schemas import DETAIL_PREFIX, DETAIL_SLOTS, LISTING_CELLS
from landledger.workspace import ship_code, spread

DEFAULT_BASE = "http://portal.example/"
# Pages whose parsed form Python holds at a time.
PAGES_AT_ONCE = 64


@dataclass(frozen=True)
class ListingLayout:
    """Where the result rows sit on a listing page; the defaults are the portal's grid.

    ``table_id=None`` takes rows anywhere in the page, ``row_attr=None`` takes
    every ``row_tag`` element, and ``cell_tag=None`` looks for the anchor
    directly under the row, so the same extractor reads other link lists
    (``FOREIGN_LINK_LIST`` reads ``li > a`` menus, for instance).
    """

    table_id: str | None = "TAB_contentTable"
    row_tag: str = "tr"
    row_attr: str | None = "onmouseover"
    cell_tag: str | None = "td"
    anchor_tag: str = "a"
    serial_class: str = "gridTdNumber"
    cell_class: str = "queryCellBordy"


# Any list item with a link directly inside it, anywhere on a page.
FOREIGN_LINK_LIST = ListingLayout(table_id=None, row_tag="li", row_attr=None, cell_tag=None)


@dataclass(frozen=True)
class DetailLayout:
    """Element ids and rows of a parcel detail page."""

    prefix: str = DETAIL_PREFIX
    record_table: str = "f1"
    slots: tuple = field(default_factory=lambda: tuple(DETAIL_SLOTS))
    payment_attr: str = "kvalue"


LISTING_ROW = T.StructType([
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("serial", T.StringType()),
    T.StructField("has_anchor", T.BooleanType()),
    T.StructField("href", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("anchor_text", T.StringType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])
FORM_INPUT = T.StructType([
    T.StructField("field_id", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("checked", T.BooleanType()),
])
FORM_SELECT = T.StructType([
    T.StructField("field_id", T.StringType()),
    T.StructField("value", T.StringType()),
])
LISTING_PARSE = T.StructType([
    T.StructField("rows", T.ArrayType(LISTING_ROW)),
    T.StructField("inputs", T.ArrayType(FORM_INPUT)),
    T.StructField("selects", T.ArrayType(FORM_SELECT)),
])


def _detail_parse_type(layout: DetailLayout) -> T.StructType:
    return T.StructType([
        T.StructField("has_table", T.BooleanType()),
        T.StructField("slots", T.StructType([T.StructField(f, T.StringType()) for f, _ in layout.slots])),
        T.StructField("payments", T.ArrayType(T.ArrayType(T.StringType()))),
    ])


# ---------------------------------------------------------------- per page


def _walk_with_parent(node):
    """Every node below ``node`` with its parent element, in document order."""
    stack = [(c, node) for c in reversed(node.children)]
    while stack:
        n, parent = stack.pop()
        yield n, parent
        if isinstance(n, H.Element):
            stack.extend((c, n) for c in reversed(n.children))


def read_listing_page(html: str | None, layout: ListingLayout) -> dict:
    root = H.parse(html)
    rows = []
    stack = [(root, layout.table_id is None)]
    while stack:
        node, inside = stack.pop()
        if inside and node.tag == layout.row_tag and (layout.row_attr is None or layout.row_attr in node.attrs):
            rows.append(node)
        below = inside or (node.tag == "table" and node.attrs.get("id") == layout.table_id)
        kids = [c for c in node.children if isinstance(c, H.Element)]
        stack.extend((k, below) for k in reversed(kids))

    out_rows = []
    for pos, row in enumerate(rows, start=1):
        serial = None
        for el in row.iter():
            if el is not row and el.has_class(layout.serial_class):
                serial = el.first_direct_text()
                break
        anchor = None
        holders = [row] if layout.cell_tag is None else row.child_elements(layout.cell_tag)
        for cell in holders:
            anchor = next(cell.child_elements(layout.anchor_tag), None)
            if anchor is not None:
                break
        title = None
        if anchor is not None:
            for el in anchor.iter():
                if "title" in el.attrs:
                    title = el.attrs["title"]
                    break
        cells = [
            n for n, parent in _walk_with_parent(row)
            if isinstance(n, str) and parent.has_class(layout.cell_class)
        ]
        out_rows.append({
            "row_pos": pos,
            "serial": serial,
            "has_anchor": anchor is not None,
            "href": anchor.attrs.get("href") if anchor is not None else None,
            "title": title,
            "anchor_text": anchor.first_descendant_text() if anchor is not None else None,
            "cells": cells,
        })

    inputs, seen_inputs, selects, seen_selects = [], set(), [], set()
    for el in root.iter():
        fid = el.attrs.get("id")
        if not fid:
            continue
        if el.tag == "input" and fid not in seen_inputs:
            seen_inputs.add(fid)
            inputs.append({"field_id": fid, "value": el.attrs.get("value", ""),
                           "checked": "checked" in el.attrs})
        elif el.tag == "select" and fid not in seen_selects:
            seen_selects.add(fid)
            options = [o for o in el.iter() if o.tag == "option"]
            chosen = next((o for o in options if "selected" in o.attrs), options[0] if options else None)
            value = None
            if chosen is not None:
                value = chosen.attrs["value"] if "value" in chosen.attrs else chosen.text_content()
            selects.append({"field_id": fid, "value": value})
    return {"rows": out_rows, "inputs": inputs, "selects": selects}


# An id attribute that holds a character reference.
ESCAPED_ID = re.compile(r"""\bid\s*=\s*(?:"[^"]*&|'[^']*&|[^\s>"']*&)""", re.I)


def read_detail_page(html: str | None, layout: DetailLayout) -> dict:
    table_id = f"{layout.prefix}_{layout.record_table}"
    if not html or (table_id not in html and not ESCAPED_ID.search(html)):
        # The record table's id is plain letters, digits and underscores, so it can
        # only be absent from the raw text when it is absent from the page (or
        # spelt with character references, which the second test lets through).
        # Such pages are rejected without building their tree.
        return {"has_table": False, "slots": {name: None for name, _ in layout.slots}, "payments": []}
    root = H.parse(html)
    ids, payments = {}, []
    for el in root.iter():
        i = el.attrs.get("id")
        if i is not None and i not in ids:
            ids[i] = el
        if el.tag == "tr" and layout.payment_attr in el.attrs:
            payments.append([
                t for td in el.child_elements("td")
                for span in td.child_elements("span")
                for t in span.direct_texts()
            ])
    slots = {}
    for name, slot in layout.slots:
        el = ids.get(f"{layout.prefix}_{slot}_ctrl")
        slots[name] = None if el is None else el.first_direct_text()
    return {
        "has_table": f"{layout.prefix}_{layout.record_table}" in ids,
        "slots": slots,
        "payments": payments,
    }


def _parse_batches(batches, reader, layout, html_col: str, schema: pa.Schema):
    """The batches with ``html_col`` replaced by ``parsed``, ``PAGES_AT_ONCE`` pages at a time.

    Spark's batches hold thousands of pages. What Python makes of a page takes
    many times its size, so only a few pages are held in that form.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            part = batch.slice(start, PAGES_AT_ONCE)
            parsed = pa.array([reader(h.as_py(), layout) for h in part.column(html_col)], type=schema.field("parsed").type)
            yield pa.RecordBatch.from_arrays([part.column(n) for n in schema.names[:-1]] + [parsed], schema=schema)


def _map_pages(pages: DataFrame, reader, layout, parse_type: T.StructType, html_col: str) -> DataFrame:
    keep = [f for f in pages.schema.fields if f.name != html_col]
    out_schema = T.StructType(keep + [T.StructField("parsed", parse_type)])
    arrow_out = to_arrow_schema(out_schema)
    keep_names = [f.name for f in keep]

    def run(batches):
        return _parse_batches(batches, reader, layout, html_col, arrow_out)

    ship_code()
    return spread(pages.select(*keep_names, html_col)).mapInArrow(run, out_schema)


def parse_listing_pages(pages: DataFrame, layout: ListingLayout = ListingLayout(),
                        html_col: str = "html") -> DataFrame:
    """Add ``parsed`` (grid rows, form inputs, selects); drops ``html``."""
    return _map_pages(pages, read_listing_page, layout, LISTING_PARSE, html_col)


def parse_detail_pages(pages: DataFrame, layout: DetailLayout = DetailLayout(),
                       html_col: str = "html") -> DataFrame:
    """Add ``parsed`` (record-table flag, slot texts, payment rows); drops ``html``."""
    return _map_pages(pages, read_detail_page, layout, _detail_parse_type(layout), html_col)


# ---------------------------------------------------------------- listings


def listing_rows(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per grid row of parsed listing pages, with the raw row struct as ``r``."""
    return parsed.select(*keep, F.explode("parsed.rows").alias("r"))


def anchor_label() -> F.Column:
    """The anchor's first title (an empty one still wins), else its first text, else ''."""
    return F.coalesce(F.col("r.title"), F.col("r.anchor_text"), F.lit(""))


def absolute_link(base: str = DEFAULT_BASE) -> F.Column:
    """Site root plus the first anchor's href, as plain text; '' without an href."""
    return F.when(F.col("r.href").isNotNull(), F.concat(F.lit(base), F.col("r.href"))).otherwise(F.lit(""))


def unpacked_cells() -> list[F.Column]:
    """District, area, use, supply and date when there are exactly five cell texts."""
    ok = F.size("r.cells") == len(LISTING_CELLS)
    cols = [
        F.when(ok, F.try_element_at("r.cells", F.lit(i + 1))).otherwise(F.lit("")).alias(name)
        for i, name in enumerate(LISTING_CELLS)
    ]
    return cols + [ok.alias("cells_ok")]


def extract_listings(pages: DataFrame, base: str = DEFAULT_BASE,
                     layout: ListingLayout = ListingLayout(), keep=("page_id",)) -> DataFrame:
    """Every grid row as the eight raw listing fields plus ``cells_ok``."""
    keep = list(keep)
    rows = listing_rows(parse_listing_pages(pages.select(*keep, "html"), layout), keep)
    cells = unpacked_cells()
    return rows.select(
        *keep,
        F.col("r.row_pos").alias("row_pos"),
        F.coalesce(F.col("r.serial"), F.lit("")).alias("serial_number"),
        cells[0],
        anchor_label().alias("location"),
        absolute_link(base).alias("link"),
        *cells[1:],
    )


def extract_page_count(pages: DataFrame, html_col: str = "html") -> F.Column:
    """N from the first ``共N页`` in the page source; 1 when absent or without digits."""
    digits = F.regexp_extract(F.col(html_col), "共([0-9]*)页", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(1))


def form_fields(parsed: DataFrame, keep=("page_id",)) -> DataFrame:
    """One row per (page, input id): value and checked state."""
    return parsed.select(*keep, F.explode("parsed.inputs").alias("i")).select(
        *keep, "i.field_id", "i.value", "i.checked"
    )


def form_values(parsed: DataFrame, ids, defaults: dict | None = None, keep=("page_id",)) -> DataFrame:
    """One column per input id with the page's value, or ``defaults[id]`` when the page lacks it."""
    defaults = defaults or {}
    values = F.map_from_entries(F.transform("parsed.inputs", lambda x: F.struct(x["field_id"], x["value"])))
    return parsed.select(*keep, values.alias("_v")).select(
        *keep,
        *[F.coalesce(F.try_element_at("_v", F.lit(i)), F.lit(defaults.get(i)).cast("string")).alias(i) for i in ids],
    )


def _dashed_date(c) -> F.Column:
    s = stripped(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(s, "yyyy-M-d"))


def search_state(parsed: DataFrame, keep=("page_id",)) -> DataFrame:
    """The search a result page's form shows: checked predicates and their inputs."""
    inputs = F.map_from_entries(F.transform(
        "parsed.inputs", lambda x: F.struct(x["field_id"], F.struct(x["value"].alias("value"), x["checked"].alias("checked")))
    ))
    selects = F.map_from_entries(F.transform("parsed.selects", lambda x: F.struct(x["field_id"], x["value"])))
    df = parsed.select(*keep, inputs.alias("m"), selects.alias("s"))

    def val(i):
        return F.try_element_at("m", F.lit(i)).getField("value")

    def on(i):
        return F.coalesce(F.try_element_at("m", F.lit(i)).getField("checked"), F.lit(False))

    def category(item):
        return [
            F.when(on(f"TAB_QueryConditionItem{item}"), empty_to_null(val(f"TAB_queryTblEnumItem_{item}"))),
            F.when(on(f"TAB_QueryConditionItem{item}"), empty_to_null(val(f"TAB_queryTblEnumItem_{item}_v"))),
        ]

    d, dc = category(256)
    u, uc = category(212)
    s, sc = category(215)
    date_on = on("TAB_QueryConditionItem270")
    area_on = on("TAB_QueryConditionItem284")
    return df.where(F.map_contains_key("m", F.lit("TAB_QueryConditionItem270"))).select(
        *keep,
        F.when(date_on, _dashed_date(val("TAB_queryDateItem_270_1"))).alias("date_from"),
        F.when(date_on, _dashed_date(val("TAB_queryDateItem_270_2"))).alias("date_to"),
        d.alias("district"), dc.alias("district_code"),
        u.alias("use"), uc.alias("use_code"),
        s.alias("supply"), sc.alias("supply_code"),
        F.when(on("TAB_QueryConditionItem218"), val("TAB_queryTextItem_218")).alias("idnumber"),
        F.when(on("TAB_QueryConditionItem269"), val("TAB_queryTextItem_269")).alias("location"),
        F.when(area_on, F.try_element_at("s", F.lit("TAB_queryOpItem_284"))).alias("area_op"),
        F.when(area_on, to_decimal(val("TAB_queryNumberItem_284"), 18, 6)).alias("area_value"),
        F.when(on("TAB_QuerySort1"), F.lit("time")).otherwise(F.lit("date")).alias("sort"),
    )


# ---------------------------------------------------------------- details


def detail_flags(parsed: DataFrame, keep=("fetch_id", "url")) -> DataFrame:
    """Every page with ``has_table`` and the quarantine ``reason`` of the others."""
    has = F.col("parsed.has_table")
    return parsed.select(*keep, has.alias("has_table"),
                         F.when(~has, F.lit("no_record_table")).alias("reason"))


def detail_slots(parsed: DataFrame, keep=("fetch_id", "url"), layout: DetailLayout = DetailLayout()) -> DataFrame:
    """The raw slot texts of pages holding the record table (NULL for a missing slot)."""
    return parsed.where("parsed.has_table").select(
        *keep, *[F.col(f"parsed.slots.{f}").alias(f) for f, _ in layout.slots]
    )


def detail_payments(parsed: DataFrame, keep=("fetch_id",)) -> DataFrame:
    """One row per instalment row: term, due date, amount and note texts, shifted left."""
    rows = parsed.where("parsed.has_table").select(*keep, F.posexplode("parsed.payments").alias("pos", "t"))
    return rows.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("row_pos"),
        *[F.try_element_at("t", F.lit(i + 1)).alias(n)
          for i, n in enumerate(["term", "due_date_text", "amount_text", "note"])],
    )


__all__ = [
    "ListingLayout", "DetailLayout", "parse_listing_pages", "parse_detail_pages",
    "listing_rows", "anchor_label", "absolute_link", "unpacked_cells", "extract_listings",
    "extract_page_count", "form_fields", "form_values", "search_state", "detail_flags", "detail_slots",
    "detail_payments",
]

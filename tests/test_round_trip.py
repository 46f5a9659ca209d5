"""Exported records rendered as detail pages and extracted again give back their exact texts."""

import pytest
from pyspark.sql import functions as F

from landledger.operators import extract
from landledger.plans import inputs as I
from landledger.schemas import DETAIL_PREFIX, DETAIL_SLOTS
from tests.compare import spark_rows


def escaped(c):
    """HTML text or attribute value for ``c``: & < > and double quotes escaped."""
    for raw, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(raw), F.lit(ent))
    return c


def rendered(feed):
    """One detail page per exported record, built with string expressions only."""
    # A NULL field renders no element at all, which extraction reads back as NULL.
    spans = [
        F.coalesce(F.concat(
            F.lit(f'<td><span id="{DETAIL_PREFIX}_{slot}_ctrl">'), escaped(F.col(name)), F.lit("</span></td>")
        ), F.lit(""))
        for name, slot in DETAIL_SLOTS
    ]
    cell = lambda x: F.concat(F.lit("<td><span>"), escaped(F.coalesce(x, F.lit(""))), F.lit("</span></td>"))
    rows = F.transform(
        F.coalesce(F.col("paid_plan"), F.array().cast("array<struct<term:string,fields:array<string>>>")),
        lambda e, i: F.concat(
            F.lit('<tr kvalue="'), i.cast("string"), F.lit('">'), cell(e["term"]),
            F.array_join(F.transform(F.coalesce(e["fields"], F.array().cast("array<string>")), cell), ""),
            F.lit("</tr>"),
        ),
    )
    html = F.concat(
        F.lit(f'<html><body><table id="{DETAIL_PREFIX}_f1"><tr>'), F.concat(*spans),
        F.lit("</tr></table><table>"), F.array_join(rows, ""), F.lit("</table></body></html>"),
    )
    return feed.select(F.monotonically_increasing_id().alias("fetch_id"), "url", html.alias("html"), *[
        F.col(n) for n, _ in DETAIL_SLOTS], "paid_plan")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_slots_and_payments_survive_render_and_extract(spark, data_dir, folder):
    feed = I.load(spark, str(data_dir / folder), "record_feed").select("url", "paid_plan", *[n for n, _ in DETAIL_SLOTS])
    pages = rendered(feed).cache()
    parsed = extract.parse_detail_pages(pages.select("fetch_id", "url", "html"))
    names = [n for n, _ in DETAIL_SLOTS]
    got = extract.detail_slots(parsed, keep=("fetch_id",)).select("fetch_id", *names)
    want = pages.select("fetch_id", *names)
    assert spark_rows(got)[1] == spark_rows(want)[1]
    # Payment rows come back in order; an empty text gives no node, so only rows without one are compared.
    full = pages.select("fetch_id", F.posexplode(F.coalesce("paid_plan", F.array().cast(
        "array<struct<term:string,fields:array<string>>>"))).alias("pos", "e")).where(
        "e.term != '' and e.fields is not null and not exists(e.fields, x -> x is null or x = '')")
    want_rows = full.select("fetch_id", (F.col("pos") + 1).cast("int").alias("row_pos"), F.col("e.term").alias("term"),
                            F.try_element_at("e.fields", F.lit(1)).alias("due"),
                            F.try_element_at("e.fields", F.lit(2)).alias("amount"))
    got_rows = extract.detail_payments(parsed).select("fetch_id", "row_pos", "term", F.col("due_date_text").alias("due"),
                                                       F.col("amount_text").alias("amount"))
    got_rows = got_rows.join(want_rows.select("fetch_id", "row_pos"), ["fetch_id", "row_pos"], "left_semi")
    assert spark_rows(got_rows)[1] == spark_rows(want_rows)[1]
    pages.unpersist()

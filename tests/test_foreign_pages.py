"""The extractors and URL helpers on a corpus that is not the portal's: plain web pages with link menus."""

import html
import re
from urllib.parse import urlsplit

import pytest

from landledger.operators import extract
from landledger.sources.pages import host_of


@pytest.fixture()
def web_pages(spark, data_dir):
    return spark.read.parquet(str(data_dir / "sf0.01" / "pages.parquet")).select("page_id", "url", "html")


def test_menu_links_in_document_order(web_pages):
    got = {(r.page_id, r.row_pos): (r.link, r.location)
           for r in extract.extract_listings(web_pages, base="", layout=extract.FOREIGN_LINK_LIST).collect()}
    want = {}
    for r in web_pages.collect():
        body = re.sub(r"<script\b.*?</script>", "", r.html or "", flags=re.S | re.I)
        found = re.findall(r'<li[^>]*>\s*<a\s[^>]*href="([^"]*)"[^>]*>([^<]*)', body)
        for pos, (href, text) in enumerate(found, start=1):
            want[(r.page_id, pos)] = (html.unescape(href), html.unescape(text))
    assert len(want) > 1000
    assert got == want


def test_hosts_agree_with_the_standard_parser(web_pages):
    got = {r.page_id: r.host for r in web_pages.select("page_id", host_of("url").alias("host")).collect()}
    want = {r.page_id: urlsplit(r.url).hostname for r in web_pages.select("page_id", "url").collect()}
    assert got == want

"""Stored pages: one page table for both kinds, the archive key, and the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.sources.feeds import decode_lines
from landledger.workspace import path_exists, ship_code

PAGE_COLUMNS = ["kind", "id", "url", "search_id", "page_no", "status", "fetched_at", "html"]
# The archive's columns; the partition columns are named with their types so no value is re-typed on read.
ARCHIVE_SCHEMA = ("kind string, id bigint, url string, search_id string, page_no int, status int, "
                  "fetched_at timestamp_ntz, html string, host string, fetch_date date")


def host_of(url) -> Column:
    """Host of a URL: after the first ``://``, before ``/ ? #``, without user info or port, lower-cased."""
    url = F.col(url) if isinstance(url, str) else url
    authority = F.regexp_extract(url, "://([^/?#]*)", 1)
    host = F.substring_index(F.substring_index(authority, "@", -1), ":", 1)
    return F.when(F.instr(url, "://") > 0, F.lower(host))


def listing_page_table(listing_pages: DataFrame) -> DataFrame:
    return listing_pages.select(
        F.lit("listing").alias("kind"), F.col("page_id").alias("id"), "url", "search_id", "page_no",
        "status", "fetched_at", "html",
    )


def detail_page_table(detail_pages: DataFrame) -> DataFrame:
    return detail_pages.select(
        F.lit("detail").alias("kind"), F.col("fetch_id").alias("id"), "url",
        F.lit(None).cast("string").alias("search_id"), F.lit(None).cast("int").alias("page_no"),
        "status", "fetched_at", "html",
    )


def read_pages(listing_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Listing and detail fetches as one page table, html unchanged."""
    return listing_page_table(listing_pages).unionByName(detail_page_table(detail_pages))


def read_page_files(spark: SparkSession, path: str, encoding: str = "GBK") -> DataFrame:
    """Saved page bodies in a folder as a page table (url is the file path).

    Bytes that do not decode become U+FFFD, so one damaged page does not stop
    the load; the page's other text is kept for extraction.
    """
    ship_code()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    html = decode_lines(encoding, "replace")(F.col("content"))
    return files.select(
        F.lit("detail").alias("kind"), F.xxhash64("path").alias("id"), F.col("path").alias("url"),
        F.lit(None).cast("string").alias("search_id"), F.lit(None).cast("int").alias("page_no"),
        F.lit(200).alias("status"), F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        html.alias("html"),
    )


def append_to_archive(pages: DataFrame, path: str) -> None:
    """Append fetches to an archive partitioned by host and fetch date; fetches it holds are skipped.

    ``(kind, id)`` identifies a fetch and is unique in a page table. The
    fetches not yet archived are found by an anti join over the key columns
    only; the pages are then kept by a semi join on that key set, which adaptive
    execution broadcasts when it is small. Running the same batch again adds
    nothing. Pages are sorted where they were read and written without a
    shuffle of their bodies: fetch ids follow fetch time, so an input split
    covers few days and a task writes few files.
    """
    spark = pages.sparkSession
    rows = pages.select(
        *PAGE_COLUMNS, host_of("url").alias("host"), F.to_date("fetched_at").alias("fetch_date")
    )
    if path_exists(spark, path):
        keys = ["kind", "id", "host", "fetch_date"]
        existing = read_archive(spark, path).select(*[F.col(c).alias(f"_a_{c}") for c in keys])
        mine = rows.select(*keys)
        fresh = mine.join(existing, _same_fetch(mine, existing, "_a_"), "left_anti")
        fresh = fresh.select(*[F.col(c).alias(f"_f_{c}") for c in keys])
        rows = rows.join(fresh, _same_fetch(rows, fresh, "_f_"), "left_semi")
    rows.sortWithinPartitions("host", "fetch_date", "kind", "id").write.mode("append").partitionBy("host", "fetch_date").parquet(path)


def _same_fetch(left: DataFrame, right: DataFrame, prefix: str):
    return ((left["kind"] == right[f"{prefix}kind"]) & (left["id"] == right[f"{prefix}id"])
            & left["host"].eqNullSafe(right[f"{prefix}host"])
            & left["fetch_date"].eqNullSafe(right[f"{prefix}fetch_date"]))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive at ``path``: one row per fetch with all its page columns, host and fetch date."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Append ``pages`` to the archive at ``path`` and return the whole archive."""
    append_to_archive(pages, path)
    return read_archive(pages.sparkSession, path)

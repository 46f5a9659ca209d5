"""Turns raw documents into token ids for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept and
the folder with the other tables. Its result is written as Parquet and read
again before the next stage begins, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landledger.llm import line_templates, near_duplicates, pieces, quality_classifier, source_mixing
from landledger.workspace import run_dir, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, null and empty texts by their score too."""
    return quality_classifier.good_documents(docs, table(spark, sf_dir, "labels"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines whose template an earlier document has already.

    A copy of a whole document keeps the lines it shares with the original, so
    that the next stage recognises it and drops it as a whole. All rows stay;
    null texts and rows without ``doc_id`` are left unchanged.
    """
    return line_templates.deduplicate_lines(docs, spare_copies=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component; texts without words are like no other and stay."""
    return near_duplicates.without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the source weights ask for; texts without words are not taken."""
    return source_mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into SentencePiece ids, row by row; a null text has none."""
    return pieces.encode_pieces(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line deduplication", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; returns the last one's result."""
    docs = table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

"""The operators applied to a folder of tables (``<folder>/<table>.parquet``), one job each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm import (conversation_trie, grouped_join, languages, line_templates, near_duplicates, nearest_vectors,
                            pieces, quality_classifier, quality_rules, source_mixing, token_alignment, token_counts,
                            token_files)
from landledger.workspace import run_dir, table


def token_id_files(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write all documents as token-id files and report each document's place and checksum as read back.

    The files go to ``path``, by default to a fresh folder below the shared one.
    """
    path = path or run_dir(spark, "token_files")
    token_files.write_tokens(table(spark, base, "documents"), path)
    return token_files.read_tokens(spark, path)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return source_mixing.mix_sources(table(spark, base, "documents"))


def line_deduplication(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the lines whose template recurs, with the number of lines before and dropped."""
    return line_templates.deduplicate_lines(table(spark, base, "documents"), counts=True).select(
        "doc_id", "text", "n_lines", "n_dropped")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for each document, learned from the labelled ones."""
    return quality_classifier.score_quality(table(spark, base, "documents"), table(spark, base, "labels"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality_rules.check_quality(table(spark, base, "documents"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of each document and whether they exceed a context of 4096."""
    return token_counts.count_tokens(table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, learned from those whose language is known."""
    return languages.identify_languages(table(spark, base, "documents"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """SentencePiece ids of each document, and whether decoding them gives the text back."""
    return pieces.encode_pieces(table(spark, base, "documents"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate component of each document and whether the document is the one kept."""
    return near_duplicates.near_duplicates(table(spark, base, "documents"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest other embeddings of every embedding whose id is divisible by 20."""
    return nearest_vectors.nearest_vectors(table(spark, base, "embeddings"))


def similar_document_groups(spark: SparkSession, base: str) -> DataFrame:
    """The component of documents that share 90% of their three-word shingles, for each document."""
    return grouped_join.similar_documents(table(spark, base, "documents"))


def shared_conversation_prefixes(spark: SparkSession, base: str, block: int = 20, heads: int = 4) -> DataFrame:
    """The prefix trie of all conversations, each begun anew like the first one of its block of ``block`` ids.

    A checksum of the id decides how many turns it takes over, fewer than ``heads``.
    """
    conv = F.col("conv_id")
    return conversation_trie.prefix_trie(table(spark, base, "conversations"), conv - conv % block,
                                         F.crc32(conv.cast("string").cast("binary")) % heads)


def aligned_tokenizers(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in each document."""
    return token_alignment.align_tokenizers(table(spark, base, "documents"))

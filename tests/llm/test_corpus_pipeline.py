"""The corpus pipeline: each stage keeps the document columns, and its decisions take effect."""

import os
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_small_and_odd_tables(spark, scratch):
    for name in ("sf0.01", "odd"):
        base = str(Path(os.environ["TEST_DATA_DIR"]) / name)
        docs = spark.read.parquet(f"{base}/documents.parquet")
        columns, counts = docs.columns, [docs.count()]
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            path = str(scratch / name / str(i))
            stage(spark, docs, base).write.parquet(path)
            docs = spark.read.parquet(path)
            counts.append(docs.count())
            assert docs.columns == columns or i == len(corpus_pipeline.STAGES) - 1
        start, good, lines, unique, mixed, encoded = counts
        assert start > good == lines > unique > 0 and mixed == encoded > 0


def test_stages_keep_columns_of_any_name(spark, scratch, data_dir):
    """Columns named like those that the operators add in between, on odd rows and on none."""
    names = ["_positions", "positions", "dropped_doc", "_dropped", "_rejected", "rejected_doc", "_times", "times", "copy", "taken_doc",
             "component", "template", "_copy", "key"]
    base = str(data_dir / "odd")
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(150)
    docs = docs.select("*", *[F.lit(n).alias(n) for n in names])
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, base).write.parquet(str(scratch / str(i)))
        found = spark.read.parquet(str(scratch / str(i)))
        assert found.columns == docs.columns and found.where("positions = 'positions'").count() == found.count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), base).count() == 0

"""Session-level helpers: where jobs write, table loading, guarded broadcasts."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension-sized inputs (dictionaries, searches and their expansions) are
# broadcast only when a count proves them below both bounds.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables below it, so intermediate results survive the loss
    of an executor. Nothing machine-local is used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, using the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/landledger/{job}/{uuid.uuid4().hex}"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base`` (``<base>/<name>.parquet``)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only after measuring that ``df`` is within ``max_rows`` and ``max_bytes``.

    One aggregate counts the rows and sums the length of each row written as
    JSON, a close stand-in for its size. Above either bound the plain DataFrame
    is returned and Spark plans a shuffle join instead. Meant for dictionaries
    and saved searches; inputs that grow with the crawl are left to adaptive
    execution.
    """
    measured = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))), F.lit(0)).alias("size"),
    ).first()
    small = measured["n"] <= max_rows and measured["size"] <= max_bytes
    return F.broadcast(df) if small else df


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-bound per-row Python work at least one task per core.

    A small table can sit in one file split, which would put all its pages in
    one task. Only then is it spread round-robin over the default
    parallelism; a large input already has many more splits than cores and is
    left as it is, so no shuffle is added at scale. Streams are left alone.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def clustered_for(df: DataFrame, partition_cols: list[str], key_cols: list[str],
                  materialize: bool = False) -> DataFrame:
    """Prepare ``df`` for a write partitioned by ``partition_cols``.

    Rows are range-partitioned on the partition columns followed by a unique
    key, so each task writes a contiguous run of partition folders (few files
    per folder) while a partition value holding a large share of the rows is
    still cut into many tasks by the key. Range partitioning samples its input
    in a job of its own; ``materialize`` checkpoints the input first, for
    inputs that are costly to compute twice (parsed pages, for instance).
    """
    if materialize:
        df = checkpointed(df)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in partition_cols + key_cols])


def ship_code() -> None:
    """Pickle this package's functions by value, so Python workers need no install."""
    import landledger
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(landledger)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def release_unused(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are checkpointed.

    Spark deletes them once the driver has collected the objects that refer to
    them, which a driver with free memory puts off while the disks fill. Loops
    that checkpoint each round call this after it.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def create_empty_file(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.sources.files import HadoopFileSystem

# A function that eagerly materializes a DataFrame and reads it back from shared storage.
Store = Callable[[DataFrame], DataFrame]

_RUN_FOLDER = f"fleetgauge-{uuid.uuid4().hex}"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that the session has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="fleetgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's directory on shared storage."""
    return f"{_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def clear_work_folders(spark: SparkSession) -> None:
    """Delete this run's work directories. DataFrames that read from them become unusable."""
    run_dir = _run_folder(spark)
    HadoopFileSystem(spark, run_dir).remove(run_dir)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. The cheapest option for small results."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, giving Spark accurate size statistics.

    Upstream shuffle files are not needed after the write, so Spark is allowed to clean them up.
    """
    spark = rows.sparkSession
    path = path or new_work_folder(spark, "stage")
    with session_defaults(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Store]:
    """Yield a :func:`staged` wrapper whose files are deleted on exit, for use in streaming jobs."""
    staging_dir = new_work_folder(spark, "stage")
    try:
        yield lambda rows: staged(rows, f"{staging_dir}/{uuid.uuid4().hex}")
    finally:
        HadoopFileSystem(spark, staging_dir).remove(staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _run_folder(spark: SparkSession) -> str:
    return f"{get_checkpoint_root(spark).rstrip('/')}/{_RUN_FOLDER}"

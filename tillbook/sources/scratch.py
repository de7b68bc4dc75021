"""Shared scratch space for intermediate results that must survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SCRATCH_SETTING = "spark.checkpoint.dir"


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="tillbook-", ignore_cleanup_errors=True)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SCRATCH_SETTING} to a folder that all executors share"
        )
    return _get_process_temp_dir().name


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory (``spark.checkpoint.dir``, if set)."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back to truncate their lineage."""
    path = new_path(rows.sparkSession, prefix)
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but persist to executor disks only, for data too large for memory."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def is_cached(rows: DataFrame) -> bool:
    """Return whether ``rows``, or any DataFrame with the same plan, is cached."""
    return rows.storageLevel != StorageLevel.NONE

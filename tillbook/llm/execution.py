"""Helpers for running Python on executors and materializing intermediate results."""

import functools
import gc
import os
from collections.abc import Callable, Hashable, Iterator
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillbook.llm.arrays import SLICE_BYTES, split_by_bytes
from tillbook.session import preferring
from tillbook.sources.scratch import materialize

_LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 7 << 20

_Kept = TypeVar("_Kept")


def _prepare_workers(spark: SparkSession) -> None:
    """Make a source checkout importable on Python workers and limit their memory use.

    Arrow batches are allocated off-heap in both the JVM and Python, so the batch size is reduced.
    Arrow also uses the same system allocator as numpy, so each can reuse memory the other frees.
    Existing session settings are preserved.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    environment = spark.sparkContext.environment
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _LIBRARY_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_ROOT])


@functools.lru_cache(maxsize=1)
def kept_for_task(make: Callable[..., _Kept], *arguments: Hashable) -> _Kept:
    """Return ``make(*arguments)``, cached until the current :func:`map_batches` task ends."""
    return make(*arguments)


def _release_memory() -> None:
    """Clear the task cache and free unused memory, since Spark reuses workers for later tasks."""
    if kept_for_task.cache_info().currsize:
        kept_for_task.cache_clear()
        gc.collect()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *others)`` on size-bounded slices of rows."""
    _prepare_workers(SparkSession.active())

    def process_batch(*columns: pa.Array) -> pa.Array:
        slices = split_by_bytes(columns[0])
        return pa.concat_arrays(
            [func(*(column[part] for column in columns)) for part in slices]
        )

    return arrow_udf(process_batch, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream the Arrow batches of each partition through ``func``."""
    _prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        try:
            yield from func(batches)
        finally:
            _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    payload_col: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices containing about ``slice_bytes`` of ``payload_col`` data."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_by_bytes(batch[payload_col], slice_bytes):
                yield func(batch[part])

    return map_batches(df, process_partition, schema)


def map_shards(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by ``shard`` and apply ``func`` to each group. The caller must bound the shard size."""
    _prepare_workers(df.sparkSession)
    return df.groupBy("shard").applyInArrow(lambda shard: func(shard), schema)


def cogroup_shards(
    left_df: DataFrame,
    right_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``shard`` and apply ``func`` to each pair of groups."""
    _prepare_workers(left_df.sparkSession)
    cogrouped = left_df.groupBy("shard").cogroup(right_df.groupBy("shard"))
    return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared scratch space and clean up its upstream shuffle files."""
    with preferring(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        return materialize(df, label)

"""Compact the small files created by appends to a stored table, without changing its data."""

import logging

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    substring_index,
    xxhash64,
)

from tillbook.errors import InconsistentStateError
from tillbook.jobs.steps import step
from tillbook.sources.tables import FILE_NUMBER, Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Rewrite partitions that would fit in fewer files of ``target_bytes`` and return their values.

    All rows are staged before any file is replaced, so a failure cannot lose or duplicate data,
    and the next run completes the rewrite. A compacted partition is skipped until it receives new
    files, even if better compression has reduced its size.
    """
    with step(f"compact {table.path}"):
        if table.has_file_log():
            raise InconsistentStateError(
                "the table's files are listed in a log of its writer's"
            )
        table.recover()
        plan, file_offset = {}, 0
        for layout in get_file_layout(table):
            target_files = -(-layout.size // target_bytes)
            if target_files < layout.files and not table.has_applied(
                _get_marker_name(layout, target_bytes)
            ):
                plan[layout.partition], file_offset = (
                    file_offset,
                    target_files,
                ), file_offset + target_files
        if plan:
            _rewrite_partitions(table, plan)
            for layout in get_file_layout(table):
                if layout.partition in plan:
                    table.mark_applied(_get_marker_name(layout, target_bytes))
    log.info("compacted %d partitions into %d files", len(plan), file_offset)
    return list(plan)


def get_file_layout(table: Table) -> list[Row]:
    """Return the number of data ``files``, total ``size`` and file name ``digest`` per ``partition``.

    The executors list the files without opening them.
    """
    files_df = table.spark.read.load(table.path, "binaryFile", recursiveFileLookup=True)
    partition = regexp_extract("path", f".*/{table.partition}=([^/]*)/", 1).alias(
        "partition"
    )
    layout_df = files_df.groupBy(partition).agg(
        count("*").alias("files"),
        F.sum("length").alias("size"),
        bit_xor(xxhash64(substring_index("path", "/", -1))).alias("digest"),
    )
    return sorted(layout_df.collect())


def _rewrite_partitions(table: Table, plan: dict[str, tuple[int, int]]) -> None:
    """Rewrite each partition, distributing its rows round-robin over its range of file numbers."""
    file_ranges = map_from_arrays(
        lit(list(plan)), lit([list(entry) for entry in plan.values()])
    )
    file_range = file_ranges[col(table.partition).cast("string")]
    row_index = monotonically_increasing_id() + spark_partition_id()
    table.rewrite(
        table.read(plan).withColumn(
            FILE_NUMBER, (file_range[0] + row_index % file_range[1]).cast("int")
        )
    )


def _get_marker_name(layout: Row, target_bytes: int) -> str:
    return f"compacted-{layout.partition}-to-{target_bytes}-{layout.digest}"

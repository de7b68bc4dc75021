"""Compute SHA-256 digests of texts split across rows because they are too large for one value."""

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.llm.execution import map_batches


def sha256_of_parts(
    df: DataFrame, key_col: str, order_col: str, *text_cols: str
) -> DataFrame:
    """Return the hex digest of each of ``text_cols`` per integer ``key_col``.

    Parts are hashed in ``order_col`` order, with nulls treated as empty. SHA-256 is sequential, so
    one task processes all parts of a key. Spark sorts the parts and streams them through the task,
    which retains only the hash state.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for key, group in groupby(rows, itemgetter(key_col)):
            hashers = {name: hashlib.sha256() for name in text_cols}
            for row in group:
                for name, hasher in hashers.items():
                    hasher.update(row[name] or b"")
            digests = {name: [hasher.hexdigest()] for name, hasher in hashers.items()}
            yield pa.record_batch({key_col: pa.array([key], pa.int64()), **digests})

    sorted_df = df.repartition(key_col).sortWithinPartitions(key_col, order_col)
    binary_df = sorted_df.select(
        key_col, *(col(name).cast("binary") for name in text_cols)
    )
    schema = ", ".join([f"{key_col} long", *(f"{name} string" for name in text_cols)])
    return map_batches(binary_df, hash_partition, schema)

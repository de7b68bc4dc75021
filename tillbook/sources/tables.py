"""Partitioned tables stored as plain directories, readable by Spark, Trino or DuckDB.

All data is written by Spark's built-in writers. Marker files under ``_markers``, which readers
ignore, store the schema and allow an interrupted change to be resumed without applying it twice.
"""

import uuid
from collections.abc import Collection
from contextlib import AbstractContextManager, nullcontext
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit
from pyspark.sql.types import StructType

from tillbook.operators.skew import SALT
from tillbook.session import preferring
from tillbook.sources.files import Folder
from tillbook.sources.scratch import cached

# Optional column that assigns rows to output files. It is not stored; numbering spans all dates.
FILE_NUMBER = "file_number"

_SCHEMA = "schema.json"
_CONTENTS = "contents.json"
_STAMP = "stamp.json"
_PENDING = "pending.json"
_DELIVERY = "delivery"


def parallelize_writes(
    spark: SparkSession, partitioned: bool = True
) -> AbstractContextManager:
    """Use many tasks even for small partitioned writes, where file creation dominates the cost."""
    min_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    return preferring(spark, min_size_key, "16k") if partitioned else nullcontext()


class Table:
    """A single-writer directory of data files, partitioned by one date or bucket column.

    The partition column is never null and its cardinality is bounded by the date range or bucket
    count, so partition values are safe to collect to the driver. Rows with unbounded duplicates
    should include a salt column (see ``skew.SALT``), which is not stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str = "date",
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.partition = partition
        self.file_format = file_format
        self._folder = Folder(spark, path)
        self._markers = self._folder.subfolder("_markers")

    def exists(self) -> bool:
        """Return whether the table has been written, by this library or an external writer."""
        return self._markers.has(_SCHEMA) or not self.is_new()

    def is_new(self) -> bool:
        """Return True if no partition contains a data file."""
        return not self.partitions()

    def has_file_log(self) -> bool:
        """Return whether a Delta log or streaming file sink log tracks the table's files."""
        return self._folder.has_match("_{delta_log,spark_metadata}")

    def declare(self, schema: StructType) -> None:
        """Store the schema if none is stored yet, so that the table can be read while empty."""
        if self._schema() is None:
            self._markers.write_marker(_SCHEMA, schema.jsonValue())

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions as strings."""
        # Only a truncated partition directory has its own _SUCCESS marker.
        truncated = self._folder.parents(f"{self.partition}=*/_SUCCESS")
        still_empty = {
            name for name in truncated if not self._folder.has_match(f"{name}/[!_.]*")
        }
        names = set(self._folder.names(f"{self.partition}=*")) - still_empty
        return {name.partition("=")[2] for name in names}

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partition values in ``df`` as strings, as dates may exceed Python's range."""
        values_df = df.select(self.partition).distinct()
        return [
            row[0]
            for row in values_df.select(col(self.partition).cast("string")).collect()
        ]

    def among(self, partitions: Collection) -> str:
        """Build a SQL predicate that matches the rows in ``partitions``."""
        values = ", ".join(f"'{value}'" for value in partitions)
        return f"`{self.partition}` IN ({values})" if values else "false"

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table, optionally limited to the given ``partitions``."""
        schema = self._schema()
        reader = self.spark.read.format(self.file_format)
        # Delta manages its own schema and rejects a user-specified one.
        if schema is not None and self.file_format != "delta":
            reader = reader.schema(schema)
        paths = self._folders_of(partitions or ())
        df = reader.load(paths, basePath=self.path) if paths else reader.load(self.path)
        if partitions is not None:
            df = df.where(self.among(partitions))
        return df if schema is None else df.select(*schema.names)

    def overwrite(
        self, df: DataFrame, columns: list[str] | None = None, **metric_exprs: Column
    ) -> dict:
        """Overwrite the whole table with the given ``columns`` of ``df``.

        New files are fully staged, invisible to readers, before any existing file is replaced, so
        a failed write leaves the existing rows intact. Returns ``row_count`` and the named
        metrics, all observed during the write.

        Raises:
            FileExistsError: if the path contains something other than this table, e.g. due to a
                typo.
        """
        entries = self._folder.names("[!_.]*")
        if self._folder.is_file() or not all(
            n.startswith(f"{self.partition}=") for n in entries
        ):
            raise FileExistsError(
                f"{self.path} is not a table partitioned by {self.partition}"
            )
        self.recover()
        existing_partitions = self.partitions()
        if self.has_file_log() or not existing_partitions:
            options = {"partitionOverwriteMode": "static"}
            return self._write(df, "overwrite", metric_exprs, columns, **options)
        self.stamp(self.read_stamp() | {"unfinished": True})
        metrics = self._replace(df, existing_partitions, metric_exprs, columns)
        self._markers.write_marker(
            _SCHEMA, _drop_write_control_columns(df, columns).schema.jsonValue()
        )
        self._markers.write_marker(_CONTENTS, {"id": uuid.uuid4().hex})
        self.stamp({})
        return metrics

    def append(self, df: DataFrame) -> int:
        """Append ``df`` to the table and return the number of rows written."""
        return self._write(df, "append", {})["row_count"]

    def append_once(self, df: DataFrame, delivery_id: str) -> None:
        """Append ``df`` idempotently. The table must be written only through this method.

        Within each partition, rows are written to a subpartition derived from ``delivery_id``.
        """
        delivery_uuid = uuid.uuid5(uuid.NAMESPACE_OID, delivery_id)
        self.replace(df.withColumn(_DELIVERY, lit(str(delivery_uuid))))

    def replace(self, df: DataFrame, partitions: Collection = ()) -> int:
        """Overwrite the partitions present in ``df`` and return the number of rows written.

        Any of ``partitions`` that receive no rows are truncated. The call is idempotent as long as
        ``df`` is not derived from this table; if it is, use :meth:`rewrite`.
        """
        return self._replace(df, partitions, {})["row_count"]

    def rewrite(
        self, df: DataFrame, partitions: Collection = (), change_id: str | None = None
    ) -> None:
        """Run a crash-safe :meth:`replace` for data derived from this table.

        The data is fully staged before the table is modified, so :meth:`recover` can complete an
        interrupted rewrite. Call it, or :meth:`has_applied`, before reading the table. A new table
        has no data to protect, so its initial load skips staging and is rolled back if interrupted.
        """
        if self.is_new():
            self.declare(_drop_write_control_columns(df).schema)
            self._markers.write_marker(
                _PENDING, {"change_id": change_id, "stage": None}
            )
            self.append(df)
            self._finish(change_id)
            return
        pending = {
            "change_id": change_id,
            "stage": f"stage-{uuid.uuid4().hex}",
            "schema": df.schema.jsonValue(),
            "partitions": [str(value) for value in partitions],
        }
        with self._markers.new_subfolder(pending["stage"]) as staging_path:
            df.write.parquet(f"{staging_path}/rows")
            self._markers.write_marker(_PENDING, pending)
            self._publish(pending)

    def upsert(self, changes_df: DataFrame, keys: list[str]) -> None:
        """Insert or update rows by ``keys``, rewriting only the affected partitions.

        The key columns must determine the partition. They are compared with null-safe equality.
        """
        self.recover()
        with cached(changes_df):
            partitions = self.partitions_of(changes_df)
            if not partitions:
                return
            existing_df = self.read(partitions).alias("stored")
            join_cond = [
                col(f"stored.{name}").eqNullSafe(col(f"new.{name}")) for name in keys
            ]
            unchanged_df = existing_df.join(
                changes_df.alias("new"), join_cond, "left_anti"
            )
            self.rewrite(unchanged_df.unionByName(changes_df))

    def recover(self) -> None:
        """Complete an interrupted :meth:`rewrite`, or roll it back if it was the initial load."""
        pending = self._markers.read_marker(_PENDING)
        if not pending or self._is_marked(pending["change_id"]):
            return
        if pending["stage"]:
            self._publish(pending)
        else:
            self.replace(self.read().limit(0), self.partitions())
            self._finish(None)

    def has_applied(self, change_id: str) -> bool:
        """Recover any interrupted rewrite, then return whether the change has been applied."""
        self.recover()
        return self._is_marked(change_id)

    def mark_applied(self, change_id: str) -> None:
        """Record a change for :meth:`has_applied`. The next :meth:`overwrite` resets the record."""
        self._markers.write_marker(self._applied(change_id), {})

    def stamp(self, metadata: dict) -> None:
        """Attach metadata to the current contents. The next :meth:`overwrite` clears it."""
        self._markers.write_marker(_STAMP, metadata)

    def read_stamp(self) -> dict:
        """Return the metadata written by :meth:`stamp`, or an empty dict if there is none."""
        return self._markers.read_marker(_STAMP) or {}

    def has_unfinished_overwrite(self) -> bool:
        """Return whether an :meth:`overwrite` is incomplete and may be partially committed."""
        return self.read_stamp().get("unfinished", False)

    def _folders_of(self, partitions: Collection) -> list[str]:
        """Return partition paths to avoid a full table listing; empty if a log tracks the files."""
        if self.has_file_log():
            return []
        names = {f"{self.partition}={value}" for value in partitions}
        return [
            f"{self.path}/{name}" for name in sorted(names) if self._folder.has(name)
        ]

    def _publish(self, pending: dict) -> None:
        reader = self.spark.read.schema(StructType.fromJson(pending["schema"]))
        staged_df = reader.parquet(f"{self._markers.path}/{pending['stage']}/rows")
        self.replace(staged_df, pending["partitions"])
        self._finish(pending["change_id"])

    def _finish(self, change_id: str | None) -> None:
        if change_id is not None:
            self.mark_applied(change_id)
        self._markers.write_marker(_PENDING, {})

    def _is_marked(self, change_id: str | None) -> bool:
        return change_id is not None and self._markers.has(self._applied(change_id))

    def _applied(self, change_id: str) -> str:
        """Return the marker path for a change. Each overwrite starts a new marker directory."""
        generation = self._markers.read_marker(_CONTENTS) or {"id": "first"}
        return f"applied-to-{generation['id']}/{quote(change_id, safe='')}.json"

    def _replace(
        self,
        df: DataFrame,
        partitions: Collection,
        metric_exprs: dict[str, Column],
        columns: list[str] | None = None,
    ) -> dict:
        metric_exprs = metric_exprs | {
            "filled": collect_set(col(self.partition).cast("string"))
        }
        metrics = self._write(
            df, "overwrite", metric_exprs, columns, partitionOverwriteMode="dynamic"
        )
        for value in {str(value) for value in partitions} - set(metrics.pop("filled")):
            if self._folder.has_match(f"{self.partition}={value}/[!_.]*"):
                self._empty_partition(
                    value, _drop_write_control_columns(df, columns).limit(0)
                )
        return metrics

    def _write(
        self,
        df: DataFrame,
        mode: str,
        metric_exprs: dict[str, Column],
        columns: list[str] | None = None,
        **options: str,
    ) -> dict:
        observation = Observation()
        aggregates = [expr.alias(name) for name, expr in metric_exprs.items()]
        # Observe after the shuffle so that metrics stay exact when tasks are retried.
        output_df = (
            self._spread(df)
            .observe(observation, count("*").alias("row_count"), *aggregates)
            .select(*(columns or df.columns))
            .drop(SALT, FILE_NUMBER)
        )
        writer = output_df.write.format(self.file_format).mode(mode).options(**options)
        partition_columns = [
            name for name in (self.partition, _DELIVERY) if name in df.columns
        ]
        with parallelize_writes(df.sparkSession):
            writer.partitionBy(*partition_columns).save(self.path)
        self.declare(_drop_write_control_columns(output_df).schema)
        return observation.get

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition by file number if present, else rebalance to avoid small or huge files."""
        if FILE_NUMBER in df.columns:
            return df.repartitionById(
                df.agg(F.max(FILE_NUMBER)).first()[0] + 1, FILE_NUMBER
            )
        return df.hint(
            "rebalance", *(n for n in (self.partition, SALT) if n in df.columns)
        )

    def _empty_partition(self, value: str, empty_df: DataFrame) -> None:
        if self.file_format == "delta":
            writer = empty_df.write.option("replaceWhere", self.among([value]))
            target = self.path
        else:
            # A partitioned write of an empty DataFrame produces no data files.
            writer = empty_df.write.partitionBy(self.partition)
            writer = writer.option("partitionOverwriteMode", "static")
            target = f"{self.path}/{self.partition}={value}"
        writer.format(self.file_format).mode("overwrite").save(target)

    def _schema(self) -> StructType | None:
        schema_json = self._markers.read_marker(_SCHEMA)
        return None if schema_json is None else StructType.fromJson(schema_json)


def _drop_write_control_columns(
    df: DataFrame, columns: list[str] | None = None
) -> DataFrame:
    """Select ``columns`` (default: all) and drop those that only control the write layout."""
    return df.select(*(columns or df.columns)).drop(SALT, FILE_NUMBER, _DELIVERY)

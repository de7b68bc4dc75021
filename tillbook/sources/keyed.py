"""Merge-on-read tables that support small upserts and deletes without a full rewrite."""

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, lit, row_number
from pyspark.sql.types import StructType

from tillbook.errors import InconsistentStateError
from tillbook.sources.files import Folder
from tillbook.sources.tables import parallelize_writes

DELETED = "deleted"
# Maximum number of distinct users to broadcast when filtering a scan by user.
BROADCAST_USERS = 2_000_000
# Compact into a full snapshot once this many batches have followed the previous one.
BATCHES_PER_COPY = 50


class KeyedTable:
    """A table with a unique ``key``, where each change appends only the modified rows.

    Each change is a Parquet directory ``batch=N``. A key's current row is the one in the highest
    batch, unless it is a tombstone (marked ``deleted``). The table is periodically compacted into
    a snapshot batch, after which earlier batches are no longer read and may be expired. Readers
    see only complete batches. Assumes a single writer.

    :meth:`read` returns the ``public`` columns (default: all). Batches are optionally partitioned
    by the ``partition`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: list[str],
        public: list[str] | None = None,
        partition: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._key = key
        self._public = public or ["*"]
        self._partitions = [partition] if partition else []
        self._folder = Folder(spark, path)
        self._markers = self._folder.subfolder("_markers")

    def is_new(self) -> bool:
        """Return True if no change has been applied yet."""
        return self._head()["last"] == 0

    def declare(self, schema: StructType) -> None:
        """Store the schema if none is stored yet, so that the table can be read while empty."""
        if any(not name.startswith("batch=") for name in self._folder.names("[!_.]*")):
            raise InconsistentStateError(f"{self.path} is not a table of batches")
        if self._markers.read_marker("schema.json") is None:
            self._markers.write_marker("schema.json", schema.jsonValue())

    def read(self) -> DataFrame:
        """Return the public columns of the current rows."""
        return self.current().select(*self._public)

    def current(
        self, users_of: DataFrame | None = None, since: Column | None = None
    ) -> DataFrame:
        """Return all columns of the current rows, optionally only for the users in ``users_of``.

        ``since`` filters the scan. Once a key matches it, the key must keep matching until deleted.
        """
        return self.latest(users_of, since).where(~col(DELETED)).drop(DELETED)

    def latest(
        self, users_of: DataFrame | None = None, since: Column | None = None
    ) -> DataFrame:
        """Like :meth:`current`, but include the tombstone of each deleted key."""
        head = self._head()
        df = self._batches(head["first"], head["last"])
        if since is not None:
            df = df.where(since | col(DELETED))
        if users_of is not None and head["last"]:
            users_df = users_of.select("user_id").distinct()
            users_df = (
                broadcast(users_df) if users_of.count() <= BROADCAST_USERS else users_df
            )
            df = df.join(users_df, "user_id", "left_semi")
        if head["last"] > head["first"]:
            row_num = row_number().over(
                Window.partitionBy(*self._key).orderBy(desc("batch"))
            )
            df = df.withColumn("batch", row_num).where("batch = 1")
        return df.drop("batch")

    def changes(self, change_id: str) -> DataFrame | None:
        """Return the rows written by a change, or None if it has not been applied."""
        head = self._head()
        if head["change_id"] != change_id:
            head = self._markers.read_marker(_applied(change_id))
        return head and self._batches(head["last"], head["last"]).drop("batch")

    def apply(self, df: DataFrame, change_id: str | None = None) -> DataFrame:
        """Upsert ``df``, deleting keys where ``deleted`` is true, and return the rows written."""
        self.declare(df.drop(DELETED).schema)
        head = self._head()
        if head["last"] - head["first"] >= BATCHES_PER_COPY:
            head = self._append(
                self.latest(), head, first=head["last"] + 1, change_id=None
            )
        flagged_df = df if DELETED in df.columns else df.withColumn(DELETED, lit(False))
        batch_id = self._append(flagged_df, head, head["first"], change_id)["last"]
        return self._batches(batch_id, batch_id).drop("batch")

    def _append(
        self, df: DataFrame, head: dict, first: int, change_id: str | None
    ) -> dict:
        batch_id = head["last"] + 1
        writer = df.hint("rebalance", *self._partitions).write.partitionBy(
            *self._partitions
        )
        # Overwriting is safe: existing files can only be from an interrupted write of this batch.
        with parallelize_writes(df.sparkSession, bool(self._partitions)):
            writer.option("partitionOverwriteMode", "static").parquet(
                f"{self.path}/batch={batch_id}", mode="overwrite"
            )
        if head["change_id"] is not None:
            self._markers.write_marker(_applied(head["change_id"]), head)
        head = {"first": first, "last": batch_id, "change_id": change_id}
        self._markers.write_marker(f"head-{batch_id % 2}.json", head)
        return head

    def _head(self) -> dict:
        """Return the batch range to read. Two markers alternate so one survives a partial write."""
        markers = filter(
            None, (self._markers.read_marker(f"head-{n}.json") for n in (0, 1))
        )
        initial_head = {"first": 1, "last": 0, "change_id": None}
        return max(markers, key=lambda marker: marker["last"], default=initial_head)

    def _batches(self, first: int, last: int) -> DataFrame:
        schema = StructType.fromJson(self._markers.read_marker("schema.json"))
        schema = schema.add(DELETED, "boolean").add("batch", "long")
        paths = [f"{self.path}/batch={batch_id}" for batch_id in range(first, last + 1)]
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(*schema.names) if paths else df.limit(0)


def _applied(change_id: str) -> str:
    return f"applied/{quote(change_id, safe='')}.json"

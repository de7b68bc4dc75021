"""JDBC access to copies of ledger tables in a relational database."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.errors import InconsistentStateError
from tillbook.functions.nonfinite import from_stand_in, to_stand_in
from tillbook.sources import scratch

log = logging.getLogger(__name__)

URL_ENV_VAR = "TILLBOOK_JDBC_URL"
_POSTGRESQL = "jdbc:postgresql:"
_COPY_ATTEMPTS = 3

# Settings for embedded test databases: use table-level locks to avoid page contention between
# writers, and disable disk syncs.
_DERBY_PROPERTIES = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
    "derby.storage.pageSize": "32768",
    "derby.storage.logBufferSize": "1048576",
    "derby.storage.logSwitchInterval": "67108864",
    "derby.storage.checkpointInterval": "134217728",
    "derby.system.durability": "test",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits the number of concurrent tasks."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    connections: int = 16
    batch_size: int = 10_000

    @classmethod
    def from_environment(cls, env: Mapping[str, str] = os.environ) -> Database | None:
        """Return the database configured by ``TILLBOOK_JDBC_URL``, or None if it is unset.

        ``TILLBOOK_JDBC_USER``, ``_PASSWORD``, ``_CLASS``, ``_CONNECTIONS`` and ``_BATCH_SIZE`` are
        optional.
        """
        url = env.get(URL_ENV_VAR)
        if not url:
            return None
        # JDBC does not auto-discover the driver class if the jar was added with ``--jars``.
        default_driver = (
            "org.postgresql.Driver" if url.startswith(_POSTGRESQL) else None
        )
        return cls(
            url,
            user=env.get("TILLBOOK_JDBC_USER"),
            password=env.get("TILLBOOK_JDBC_PASSWORD"),
            jdbc_class=env.get("TILLBOOK_JDBC_CLASS", default_driver),
            connections=int(env.get("TILLBOOK_JDBC_CONNECTIONS", cls.connections)),
            batch_size=int(env.get("TILLBOOK_JDBC_BATCH_SIZE", cls.batch_size)),
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database in the driver JVM for local testing.

        It does not listen on a port, so executors in other processes cannot connect to it.
        """
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                f"executors cannot reach an embedded database: set {URL_ENV_VAR}"
            )
        location = urlparse(scratch.new_path(spark, "database"))
        if location.scheme not in ("", "file"):
            raise RuntimeError(
                "an embedded database needs scratch space on a mounted file system"
            )
        os.makedirs(location.path)
        properties = spark._jvm.System.getProperties()
        properties.putIfAbsent("derby.stream.error.file", f"{location.path}/log")
        for name, value in _DERBY_PROPERTIES.items():
            properties.putIfAbsent(name, value)
        return cls(f"jdbc:derby:{location.path}/ledger;create=true", connections=4)

    def read(
        self, spark: SparkSession, table: str, partition_col: str = "date"
    ) -> DataFrame:
        """Read a table over parallel connections, range-partitioned by ``partition_col``."""
        with self.transaction(spark) as txn:
            column = txn.column_names(table)[partition_col]
            low, high = txn.first_row(
                f"SELECT MIN({column}), MAX({column}) FROM {table}"
            )
        reader = spark.read.format("jdbc").options(**self._options(table))
        if low is not None:
            reader = reader.options(
                partitionColumn=partition_col, lowerBound=low, upperBound=high
            )
        df = reader.load()
        return self._convert_doubles(
            df.toDF(*map(str.lower, df.columns)), from_stand_in
        )

    def replace_rows(
        self, table: str, df: DataFrame, index_columns: Sequence[str] = ()
    ) -> int:
        """Overwrite ``table`` with ``df`` and return the row count.

        An existing table is truncated and keeps its definition; a missing one is created with an
        index on ``index_columns``. Each task commits atomically, so a lost executor can at worst
        duplicate a partition, by failing just after its commit. A row count check detects this
        and the write is retried.
        """
        with self.transaction(df.sparkSession) as txn:
            needs_index = index_columns and not txn.has_table(table)
        expected_count = df.count()
        writer = (
            self._convert_doubles(df, to_stand_in)
            .write.format("jdbc")
            .mode("overwrite")
        )
        for _ in range(_COPY_ATTEMPTS):
            writer.options(**self._options(table), truncate=True).save()
            with self.transaction(df.sparkSession) as txn:
                actual_count = int(txn.first_row(f"SELECT COUNT(*) FROM {table}")[0])
                if actual_count == expected_count:
                    if needs_index:
                        txn.create_index(table, index_columns)
                    return actual_count
            log.warning(
                "%s holds %d rows after %d were sent",
                table,
                actual_count,
                expected_count,
            )
        raise InconsistentStateError(
            f"{table} is still wrong after {_COPY_ATTEMPTS} copies"
        )

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits and rolls back on error."""
        jvm = spark._jvm
        if self.jdbc_class:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.jdbc_class)
        connection = jvm.java.sql.DriverManager.getConnection(
            self.url, self.user, self.password
        )
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _options(self, table: str) -> dict:
        options = {
            "url": self.url,
            "dbtable": table,
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
            "numPartitions": self.connections,
            "batchsize": self.batch_size,
            "fetchsize": self.batch_size,
        }
        if self.url.startswith(_POSTGRESQL):
            # Let the server cast strings to types such as uuid, and batch as multi-row inserts.
            options.update(stringtype="unspecified", reWriteBatchedInserts="true")
        return {name: value for name, value in options.items() if value is not None}

    def _convert_doubles(
        self, df: DataFrame, convert: Callable[[Column], Column]
    ) -> DataFrame:
        """Convert double columns for Derby only, which needs sentinels for NaN and infinities."""
        if not self.url.startswith("jdbc:derby:"):
            return df
        double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
        return df.withColumns({name: convert(col(name)) for name in double_columns})


class Transaction:
    """Runs set-based SQL statements on one open connection. Not used for bulk data transfer."""

    def __init__(self, connection):
        self._catalog = connection.getMetaData()
        self._schema = connection.getSchema()
        self._statement = connection.createStatement()

    def execute(self, statement: str) -> int:
        """Execute a statement and return the number of affected rows."""
        return self._statement.executeUpdate(statement)

    def first_row(self, query: str) -> list[str | None] | None:
        """Return the first row of a query as strings, or None if the result is empty."""
        result = self._statement.executeQuery(query)
        if not result.next():
            return None
        return [
            result.getString(i + 1)
            for i in range(result.getMetaData().getColumnCount())
        ]

    def has_table(self, table: str) -> bool:
        """Return whether a table with this unquoted name exists in the current schema."""
        identifier = (
            table.upper() if self._catalog.storesUpperCaseIdentifiers() else table
        )
        return self._catalog.getTables(None, self._schema, identifier, None).next()

    def column_names(self, table: str) -> dict[str, str]:
        """Map a table's lowercase column names to their quoted SQL identifiers."""
        metadata = self._statement.executeQuery(
            f"SELECT * FROM {table} WHERE 1 = 0"
        ).getMetaData()
        quote = self._catalog.getIdentifierQuoteString()
        names = [
            metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())
        ]
        return {name.lower(): f"{quote}{name}{quote}" for name in names}

    def copy_rows(
        self, source: str, target: str, columns: list[str], where: str = "1 = 1"
    ) -> None:
        """Insert the rows of ``source`` that match ``where`` into ``target``."""

        def format_columns(table: str) -> str:
            quoted_names = self.column_names(table)
            return ", ".join(quoted_names[name] for name in columns)

        self.execute(
            f"INSERT INTO {target} ({format_columns(target)}) "
            f"SELECT {format_columns(source)} FROM {source} WHERE {where}"
        )

    def delete_matching(self, target: str, source: str, columns: list[str]) -> None:
        """Delete the rows of ``target`` that match a row of ``source`` on ``columns``."""
        target_cols = self.column_names(target)
        source_cols = self.column_names(source)
        cond = " AND ".join(
            f"s.{source_cols[c]} = {target}.{target_cols[c]}" for c in columns
        )
        self.execute(
            f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {source} s WHERE {cond})"
        )

    def create_index(self, table: str, columns: Sequence[str]) -> None:
        """Create an index on the given columns."""
        quoted_names = self.column_names(table)
        key = ", ".join(quoted_names[name] for name in columns)
        self.execute(f"CREATE INDEX {table}_key ON {table} ({key})")

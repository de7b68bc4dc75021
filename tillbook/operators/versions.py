"""Versioned wallet history: a ``base`` snapshot (version 0) and a change log, ``changes``.

Changes with a ``commit_version`` above 0 are applied in version order, ignoring duplicates.
A delete removes the row if it exists. Any other change upserts the balance, even if it is null.
A row changes at most once per version, so the number of commits bounds every window partition.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tillbook.operators.history import HISTORY_COLUMNS, HISTORY_KEY

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def filter_committed(changes: DataFrame, end_version: int | None = None) -> DataFrame:
    """Return committed changes, optionally only those up to and including ``end_version``."""
    version = col("commit_version")
    return changes.where(
        version > 0 if end_version is None else version.between(1, end_version)
    )


def with_version(base: DataFrame) -> DataFrame:
    """Return history rows with their latest ``commit_version``, or 0 if the column is missing."""
    if "commit_version" not in base.columns:
        base = base.withColumn("commit_version", lit(0).cast("long"))
    return base.select(*HISTORY_COLUMNS, "commit_version")


def apply_change_log(
    base: DataFrame, changes: DataFrame, end_version: int | None = None
) -> DataFrame:
    """Return the snapshot as of ``end_version`` (default: latest), with each row's last version."""
    return (
        _states(base, filter_committed(changes, end_version))
        .groupBy(*HISTORY_KEY)
        .agg(_latest_state(col("commit_version")).alias("state"))
        .where(col("state.present"))
        .select(*HISTORY_KEY, "state.balance", "state.commit_version")
    )


def net_changes(
    base: DataFrame, changes: DataFrame, since: int, end_version: int | None = None
) -> DataFrame:
    """Return the minimal inserts, updates and deletes from version ``since`` to ``end_version``."""
    version = col("commit_version")
    change_log = filter_committed(changes, end_version)
    changed_keys = change_log.where(version > since).select(*HISTORY_KEY).distinct()
    states = (
        _states(base.join(changed_keys, HISTORY_KEY, "left_semi"), change_log)
        .groupBy(*HISTORY_KEY)
        .agg(
            _latest_state(when(version <= since, version)).alias("old"),
            _latest_state(version).alias("new"),
        )
    )
    was_present = col("old.present").eqNullSafe(True)
    is_present = col("new.present")
    change_type = (
        when(is_present & ~was_present, INSERT)
        .when(was_present & ~is_present, DELETE)
        .when(is_present & ~col("old.balance").eqNullSafe(col("new.balance")), UPDATE)
    )
    return states.select(
        *HISTORY_KEY,
        change_type.alias("change_type"),
        "new.balance",
        "new.commit_version"
    ).where(isnotnull("change_type"))


def row_versions(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each row's SCD Type 2 history, with validity range ``[from_version, to_version)``."""
    return (
        _states(base, filter_committed(changes).distinct())
        .withColumn("to_version", lead("commit_version").over(_version_window()))
        .where(col("present"))
        .select(
            *HISTORY_COLUMNS, col("commit_version").alias("from_version"), "to_version"
        )
    )


def commit_summary(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each commit's effective insert, update and delete counts and resulting table size."""
    was_present = col("was_there")
    is_present = col("present")
    is_commit = col("commit_version") > 0
    commits = (
        _states(base, filter_committed(changes).distinct())
        .withColumn("was_there", lag("present", default=False).over(_version_window()))
        .groupBy("commit_version")
        .agg(
            F.min("committed_at").alias("committed_at"),
            count_if(is_present & ~was_present).alias("inserted"),
            count_if(is_present & was_present).alias("updated"),
            count_if(was_present & ~is_present).alias("deleted"),
            count_distinct(when(is_commit, col("user_id"))).alias("user_count"),
        )
    )
    row_count = F.sum(col("inserted") - col("deleted")).over(
        Window.orderBy("commit_version")
    )
    return commits.withColumn("table_rows", row_count).where(is_commit)


def _states(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Union base rows and changes as row states, each effective from its ``commit_version``."""
    is_present = col("change_type") != DELETE
    balance = when(is_present, col("balance"))
    changed_states = changes.withColumns({"present": is_present, "balance": balance})
    initial_states = with_version(base).withColumn("present", lit(True))
    return initial_states.unionByName(changed_states, allowMissingColumns=True)


def _latest_state(version: Column) -> Column:
    """Return an aggregate expression for the state with the highest non-null ``version``."""
    return struct(
        max_by("present", version).alias("present"),
        max_by("balance", version).alias("balance"),
        F.max(version).alias("commit_version"),
    )


def _version_window() -> WindowSpec:
    return Window.partitionBy(*HISTORY_KEY).orderBy("commit_version")

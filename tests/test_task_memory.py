"""Tests that aggregation task size stays bounded as input grows, using a low per-task row limit."""

import pytest

from tests.support import may, collect_sorted_rows
from tillbook.operators import skew, statements


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 500, raising=False)


def get_max_groups_per_task(df):
    """Return the highest average group count per task across an executed query's aggregations."""

    def walk(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk(node.plan())
        elif name.endswith("Aggregate"):
            num_tasks = node.execute().getNumPartitions()
            yield node.metrics().apply("numOutputRows").value() / num_tasks
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    return max(walk(df._jdf.queryExecution().executedPlan()))


@pytest.mark.parametrize("copies", [0, 6_000], ids=["even", "a crowded wallet"])
def test_flow_totals_limit_users_per_task(spark, copies):
    feed = spark.range(12_000 + copies, numPartitions=2).selectExpr(
        "if(id < 12000, id % 9000, 1) AS user_id",
        "DATE '2025-05-02' AS event_date",
        "'app' AS source_system",
        "if(id < 6000 OR id >= 12000, 'DEPOSIT', NULL) AS transaction_type",
        "if(id < 6000 OR id >= 12000, 0.1d, -0.2d) AS amount",
    )
    result = statements.flow_totals(feed)
    inflow = 600 + copies / 10
    assert collect_sorted_rows(result.collect()) == [
        (0, None, None, None, 12_000 + copies, 9_000, inflow, -1_200),
        (1, may(1), None, None, 12_000 + copies, 9_000, inflow, -1_200),
        (2, may(1), "app", None, 12_000 + copies, 9_000, inflow, -1_200),
        (3, may(1), "app", None, 6_000, 6_000, 0, -1_200),
        (3, may(1), "app", "DEPOSIT", 6_000 + copies, 6_000, inflow, 0),
    ]
    assert get_max_groups_per_task(result) <= 500

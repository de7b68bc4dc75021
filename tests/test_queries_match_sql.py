"""Tests that queries with a SQL definition match it on realistic, edge-case and empty inputs."""

import re
from functools import partial
from pathlib import Path

import pytest

from tests.support import assert_same_rows, query_files, create_isolated_session
from tillbook.plans.catalog import named_queries, sql_definitions

QUERIES = named_queries()
SQL_DEFINITIONS = sql_definitions()


def check(spark, folder, name):
    result = QUERIES[name](spark, str(folder))
    expected = query_files(folder, SQL_DEFINITIONS[name])
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
    return expected.num_rows


@pytest.fixture(scope="module")
def utc_spark(spark):
    return create_isolated_session(spark, {"spark.sql.session.timeZone": "UTC"})


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_realistic_input(
    request, side_by_side, utc_spark, data_root, name
):
    side_by_side(request, partial(check, utc_spark, data_root / "sf0.001"))


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_edge_case_input(
    request, side_by_side, spark, awkward_dir, name
):
    assert side_by_side(request, partial(check, spark, awkward_dir)) > 0


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_empty_input(request, side_by_side, spark, empty_dir, name):
    side_by_side(request, partial(check, spark, empty_dir))


def test_docs_list_every_query_with_its_columns(empty_dir):
    text = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    documented_columns = dict(
        re.findall(r"^\| `(\w+)` \| .* \| (.*) \|$", text, re.MULTILINE)
    )
    assert list(documented_columns) == list(QUERIES)
    for name, sql in SQL_DEFINITIONS.items():
        assert (
            documented_columns[name].split(", ")
            == query_files(empty_dir, sql).column_names
        )

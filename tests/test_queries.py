"""Test named queries on sample, edge-case and empty tables, comparing with reference SQL where available."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from gridlume.plans.catalogue import discover_queries, get_query_sql, get_query_summary
from tests.compare import assert_same_rows, run_sql

WITH_SQL = [name for name in discover_queries() if get_query_sql(name)]
WITHOUT_SQL = [name for name in discover_queries() if not get_query_sql(name)]


class QueryResult(NamedTuple):
    rows: pa.Table
    frame: DataFrame


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Run the selected test cases concurrently, since query planning dominates run time on tables this small."""

    def run_query(name: str, data_dir: str) -> QueryResult:
        result_df = discover_queries()[name](spark, data_dir)
        return QueryResult(result_df.toArrow(), result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "result_of" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    yield lambda name, tables: futures[name, tables].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(request, result_of, name, tables):
    expected = run_sql(get_query_sql(name), request.getfixturevalue(tables))
    assert (expected.num_rows == 0) == (tables == "empty_dir")
    assert_same_rows(result_of(name, tables).rows, expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_sql_accepts_empty_tables(result_of, name, tables):
    assert result_of(name, tables).rows.num_rows == 0


@pytest.mark.parametrize("tables", ["sample_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_has_no_cross_join_or_row_at_a_time_udf(result_of, capsys, name, tables):
    result_of(name, tables).frame.explain()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        capsys.readouterr().out,
    )


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "c"], "mean": [1.0, None]},
        {"key": ["a", "b"], "mean": [1.000001, None]},
        {"key": ["a", "b"], "mean": [1.0, float("nan")]},
        {"key": ["a", "b"], "mean": [1, None]},
        {"key": ["a"], "mean": [1.0]},
    ],
)
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"key": ["a", "b"], "mean": [1.0, None]}), pa.table(other)
        )


def test_query_docs_are_up_to_date():
    markdown = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    documented = dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", markdown, re.MULTILINE))
    assert documented == {
        name: get_query_summary(query) for name, query in discover_queries().items()
    }

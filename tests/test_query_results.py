"""Compare every exact query against its reference SQL or Python reference implementation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import TaskContext

from ledgerlake.queries.registry import discover_queries
from tests import by_hand
from tests.support import to_multiset, connect_duckdb

# The accuracy of these queries is tested in other modules.
APPROXIMATE_QUERIES = {
    "approx_distinct_orders",
    "approx_order_value_quantiles",
    "classify_landed_formats",
    "estimate_order_values",
    "score_order_anomalies",
    "suggest_posting_accounts",
}
# Start the slowest query first so that the others run concurrently with it.
EXACT_QUERIES = sorted(
    discover_queries().keys() - APPROXIMATE_QUERIES,
    key=lambda name: ("parallel" not in name, name),
)


def _assert_matches_reference(spark, data_dir: Path, name: str) -> None:
    query, sql = discover_queries()[name]
    result_df = query(spark, str(data_dir))
    if sql is None:
        assert to_multiset(result_df) == to_multiset(getattr(by_hand, name)(data_dir))
        return
    if "error" in result_df.columns:
        # Error messages are database-specific, so only check that failed rows have one.
        assert all(
            bool(row.error) == (row.status == "failed") for row in result_df.collect()
        )
        result_df = result_df.drop("error")
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert to_multiset(result_df) == to_multiset(expected)


class TestResults:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, sample_dir, awkward_dir):
        """Run the selected cases in a thread pool, since small queries are latency-bound."""
        data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
        cases = [
            item.callspec.params for item in request.session.items if item.cls is cls
        ]
        pool = ThreadPoolExecutor(4)
        yield {
            (case["tables"], case["name"]): pool.submit(
                _assert_matches_reference,
                spark,
                data_dirs[case["tables"]],
                case["name"],
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", EXACT_QUERIES)
    @pytest.mark.parametrize("tables", ["sample", "awkward"])
    def test_query_returns_expected_rows(self, checks, tables, name):
        checks[tables, name].result()


@pytest.mark.parametrize(
    "name",
    [
        "compact_clean_files",
        "expire_lake_history",
        "upload_outbox_files",
        "upload_to_export_run",
    ],
)
def test_results_are_unchanged_when_every_file_task_is_retried(
    spark, awkward_dir, monkeypatch, name
):
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run_then_fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError(
                    "the executor was lost after it had done its work"
                )

        return original_map_in_arrow(df, run_then_fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    _assert_matches_reference(spark, awkward_dir, name)

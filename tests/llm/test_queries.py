"""Compare queries that have a SQL equivalent against that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from ledgerlake.llm import queries
from tests.llm.corpus import connect_duckdb
from tests.support import to_multiset

SQL_BY_QUERY = {
    queries.exact_duplicates: queries.EXACT_DUPLICATES_SQL,
    queries.near_duplicate_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.quality_verdicts: queries.BASE_STATISTICS_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    expected = connect_duckdb(corpus_dir).sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert to_multiset(
        query(spark, str(corpus_dir)).select(expected.column_names)
    ) == to_multiset(expected)

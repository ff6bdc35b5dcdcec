"""Test that each named query with reference SQL matches the result of that SQL in DuckDB."""

import pytest

from cartlake.catalog import get_named_queries
from cartlake.crosscheck import get_query_sql

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in get_named_queries().items()
    if get_query_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.parametrize("exports", ["shop_exports", "odd_exports", "empty_exports"])
def test_query_matches_reference_sql(sql_comparisons, exports, query):
    sql_comparisons[exports, query].result()

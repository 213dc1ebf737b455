import pytest

from holdfast.llm import queries
from holdfast.queries import load_equivalent_sql
from tests.helpers import assert_same_table, run_sql


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.url_verdicts],
    ids=lambda q: q.__name__,
)
def test_query_matches_equivalent_sql(spark, small_dir, query):
    assert_same_table(
        query(spark, small_dir).toArrow(),
        run_sql(load_equivalent_sql(query), small_dir),
    )

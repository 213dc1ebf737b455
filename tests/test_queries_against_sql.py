"""Check that every query with a SQL equivalent matches the DuckDB result."""

import pytest

from holdfast.queries import (
    all_queries,
    load_equivalent_sql,
    evaluation,
    features,
    profiling,
    scoring,
)
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import assert_same_table, run_sql

QUERIES_WITH_SQL = [
    query for query in all_queries().values() if load_equivalent_sql(query)
]

QUERIES_WITH_ALTERNATE_PATH = [
    profiling.spearman_matrix,
    profiling.population_drift,
    features.score_history_features,
    features.fitted_ranks_for_new_rows,
    scoring.top_risk_customers,
    evaluation.roc_curve,
    evaluation.daily_quality_gate,
    evaluation.score_distribution,
]


@pytest.fixture(scope="module")
def awkward_dir(tiny_dir, tmp_path_factory):
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.mark.slow
@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, query):
    assert_same_table(
        query(spark, awkward_dir).toArrow(),
        run_sql(load_equivalent_sql(query), awkward_dir),
    )

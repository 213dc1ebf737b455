import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    key row found count term doc position words host path partition fingerprint component score shard text_hash
    template evidence quality n_hit _salt
""".split()


@pytest.fixture(scope="session")
def with_clashes():
    """Add columns whose names could collide with an operator's own columns."""
    return lambda df: df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture(scope="session")
def documents(frame, with_clashes):
    """Build a DataFrame from ``(doc_id, text)`` pairs and add the conflicting columns."""
    return lambda rows: with_clashes(frame("doc_id bigint, text string", rows))


@pytest.fixture(scope="session")
def stored(small_dir):
    """Read a Parquet test table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()

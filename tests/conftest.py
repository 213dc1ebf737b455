import os

import pytest

from holdfast.operators import lookups, ordering, quantiles
from holdfast.runtime import create_small_dataframe
from holdfast.session import build_session
from holdfast.stages import ranks


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def as_if_huge(monkeypatch, spark):
    """Lower every size threshold so that small inputs exercise the code paths for large datasets."""
    monkeypatch.setattr(ordering, "SMALL_TABLE_ROWS", 0)
    monkeypatch.setattr(ordering, "SAMPLES_PER_SLICE", 2)
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(quantiles, "BUFFERED_GROUP_ROWS", 5)
    monkeypatch.setattr(ranks, "VALUES_PER_RANGE", 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    """Run a test twice: with the default size thresholds and with ``as_if_huge``."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")

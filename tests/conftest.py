import pytest

from tests import odd_shop
from tests.support import get_sample_data_dir, write_inputs
from tillmark.operators import partitioning
from tillmark.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))}
    settings["spark.sql.warehouse.dir"] = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def small_shop():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("odd_shop"), **odd_shop.generate_tables()
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("no_data"))


@pytest.fixture
def as_if_large(monkeypatch):
    """Force small inputs through the multi-task code path used for large tables."""
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(partitioning, "PROBED_SHARE", 1.0)

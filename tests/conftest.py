import os
from pathlib import Path

import pytest

from tablewatch import frames
from tablewatch.session import build_session
from tablewatch.sources.folders import Folder
from tests import odd_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone far from UTC with daylight saving, so time-zone-dependent results fail."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_warehouse(data_root, tmp_path_factory) -> str:
    """The smallest test warehouse, with edge-case rows added."""
    return odd_rows.build(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd-warehouse")
    )


@pytest.fixture
def output(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins to exercise the join strategies used for large tables."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

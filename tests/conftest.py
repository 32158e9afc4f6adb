from __future__ import annotations

import os
import tempfile

import pytest

from tillpoint.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillpoint-tests-")
    session = build_session(
        master="local[8]", app_name="tillpoint-tests", shuffle_partitions=8,
        extra={
            "spark.driver.memory": "8g",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.environ.get("SPARK_CHECKPOINT_DIR") or os.path.join(scratch, "checkpoints"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.helpers import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def con001(sf001):
    from tests.helpers import duck
    return duck(sf001)


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tillpoint-run-")

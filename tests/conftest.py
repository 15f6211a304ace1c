import os

import pytest

from ringside.session import build_session
from tests.oracle import data_root, duck


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("ringside-tests", master="local[4]",
                      conf={"spark.sql.shuffle.partitions": "8",
                            "spark.default.parallelism": "8"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def con(data_dir):
    return duck(data_dir)

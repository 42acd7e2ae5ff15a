import os
import tempfile

import pytest

from reelpulse.session import build_session

TABLES = ("movies", "ratings", "posts", "language_controls")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="reelpulse-tests-")
    s = build_session(master="local[4]", app_name="reelpulse-tests", shuffle_partitions=8,
                      conf={"spark.checkpoint.dir": ckpt,
                            "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()

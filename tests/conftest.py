import os
import shutil
import tempfile

import pytest

from fleetlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="fleetlake-test-ckpt-")
    session = build_session("local[4]", app_name="fleetlake-tests", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": ckpt,
                                        "spark.sql.adaptive.coalescePartitions.enabled": "true"})
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()
    shutil.rmtree(ckpt, ignore_errors=True)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")

import os

import pytest

from arenaloom.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = local_session(cores=4, shuffle_partitions=8, app_name="arenaloom-tests")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def rows_of(spark, table, rows):
    """A DataFrame with the landed schema of ``table``."""
    from arenaloom.sources.raw import RAW_SCHEMAS

    return spark.createDataFrame(rows, RAW_SCHEMAS[table])

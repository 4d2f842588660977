import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="wordloom-test-ckpt-")
    session = (SparkSession.builder.master("local[*]")
               .appName("wordloom-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", ckpt)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="wordloom-test-")


def lines_df(spark, texts):
    """Logical-line frame (file_id, line_no, sub_no, line) from plain strings."""
    rows = [(1, i, 0, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_id long, line_no long, sub_no long, line string")


def records_df(spark, docs):
    """Document records (file_id, line_no, doc_id, body) from (doc_id, body) pairs."""
    rows = [(1, i, d, b) for i, (d, b) in enumerate(docs)]
    return spark.createDataFrame(rows, "file_id long, line_no long, doc_id long, body string")

import os

import pytest

from tillstream.llm.jobs import load_vocabulary
from tillstream.session import overridden


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def small_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_vocabulary(spark)

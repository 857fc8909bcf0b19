import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))

from eventlytics.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("eventlytics-tests")
    conf = dict(RECOMMENDED_CONF)
    conf.update({"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false", "spark.driver.memory": "4g"})
    for k, v in conf.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for tables a test writes."""
    return str(tmp_path)

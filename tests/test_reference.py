"""Every query with a fixed answer equals its DuckDB reference SQL, on two data sets."""

import pytest

from compare import compare, data_dir, duck
from eventlytics import jobs
from eventlytics.reference_sql import REFERENCE_SQL


def job_for(name):
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, name, scale):
    folder = data_dir(scale)
    ok, message = compare(job_for(name)(spark, folder), duck(folder), REFERENCE_SQL[name])
    assert ok, message

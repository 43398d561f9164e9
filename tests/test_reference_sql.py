"""Every job with reference SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from tests.compare import duck, rows_of, spark_rows
from tests.conftest import data_dir
from threadwork.operators.constraints import ConstraintViolation
from threadwork.plans import jobs
from threadwork.plans.reference import reference_names, reference_sql

JOB_NAMES = {"read_legacy": "read_legacy_job"}
NAMES = reference_names()
LOADS = {"migrate_legacy", "reload_tables", "merge_legacy_into_forum"}


def _job(name):
    return getattr(jobs, JOB_NAMES.get(name, name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, name, folder):
    path = data_dir(folder)
    if name in LOADS and jobs.migration_blockers(spark, path).count() > 0:
        # A load with blocking rows must be rejected as a whole.
        with pytest.raises(ConstraintViolation):
            _job(name)(spark, path)
        return
    d_cols, d_rows = duck(path, reference_sql(name))
    s_cols, s_rows = spark_rows(_job(name)(spark, path))
    assert s_cols == d_cols
    got, want = rows_of(s_cols, s_rows), rows_of(d_cols, d_rows)
    assert len(got) == len(want)
    assert got == want

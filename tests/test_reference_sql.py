"""Every named job against its reference SQL in DuckDB."""

import pytest

from changewatch.plans import jobs
from changewatch.plans.reference_sql import reference_sql
from changewatch.streaming import jobs as stream_jobs
from compare import diff, duck, rows_of_duck, rows_of_spark

SQL = reference_sql()


def _job(name):
    for module in (jobs, stream_jobs):
        for candidate in (name + "_job", name):
            fn = getattr(module, candidate, None)
            if callable(fn):
                return fn
    raise KeyError(name)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference(spark, data_dir, sf, name):
    folder = f"{data_dir}/{sf}"
    got = rows_of_spark(_job(name)(spark, folder))
    want = rows_of_duck(duck(folder), SQL[name])
    assert got == want, diff(got, want)

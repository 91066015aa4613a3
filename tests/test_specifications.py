"""Check each exact job against its reference SQL on realistic, edge-case and empty datasets."""

import pytest

from tagtide.jobs import JOBS
from tagtide.specifications import list_jobs_with_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize("job_name", list_jobs_with_sql())
@pytest.mark.parametrize("dataset", ["awkward_data", "tiny_data", "empty_data"])
def test_job_matches_reference_sql(spark, request, dataset, job_name):
    data_dir = request.getfixturevalue(dataset)
    assert_matches_sql(JOBS[job_name](spark, data_dir), data_dir, job_name)

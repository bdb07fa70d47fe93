"""Tests that every job with an equivalent SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from reelwise.plans.statements import SQL_BY_JOB
from tests.support import assert_matches_sql, without_broadcasts

parametrize_all_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@contextmanager
def compared(request, spark, data_dir):
    """Run the class's selected SQL comparisons concurrently, as planning dominates small jobs."""

    def compare_with_sql(job):
        return assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)

    selected_tests = (item for item in request.session.items if item.cls is request.cls)
    jobs = [item.callspec.params["job"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(compare_with_sql, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def matching_rows(cls, request, spark, sample_dir):
        with compared(request, spark, sample_dir) as futures:
            yield futures

    @parametrize_all_jobs
    def test_job(self, matching_rows, job):
        assert matching_rows[job].result() > 0


class TestOnAwkwardTables:
    """Run with broadcasts disabled so that jobs use the same code paths as at scale."""

    @pytest.fixture(scope="class")
    @classmethod
    def matching_rows(cls, request, spark, awkward_dir):
        with without_broadcasts(spark), compared(
            request, spark, awkward_dir
        ) as futures:
            yield futures

    @parametrize_all_jobs
    def test_job(self, matching_rows, job):
        assert matching_rows[job].result() > 0


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def matching_rows(cls, request, spark, empty_dir):
        with compared(request, spark, empty_dir) as futures:
            yield futures

    @parametrize_all_jobs
    def test_job(self, matching_rows, job):
        """Only reports with a fixed row count return rows for empty input."""
        assert matching_rows[job].result() <= 2

"""Check each job that has an exact expected result against its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallybook.cli import JOBS
from tests.support import assert_matches_sql, get_reference_sql


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases in a thread pool, since a single case leaves most cores idle."""

    def compare(job: str, books_dir: str) -> None:
        assert_matches_sql(
            JOBS[job](spark, books_dir), books_dir, get_reference_sql(job)
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["books"]): pool.submit(
            compare, case["job"], request.getfixturevalue(case["books"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("books", ["sample_books", "awkward", "empty_books"])
@pytest.mark.parametrize("job", [job for job in JOBS if get_reference_sql(job)])
def test_job_matches_reference_sql(comparisons, job, books):
    comparisons[job, books].result()

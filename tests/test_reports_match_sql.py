"""Tests that each report with a reference SQL statement returns exactly the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airtally.reports import get_all_reports
from airtally.session import session_settings
from airtally.sqlspec import get_statement, list_statement_names
from tests.awkward_dataset import LARGE_SCALE_CONF
from tests.comparison import assert_matches_sql

REPORTS = get_all_reports()
REPORTS_WITH_SQL = sorted(set(REPORTS) & set(list_statement_names()))


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons in a thread pool, since each uses only one core on inputs this small."""
    datasets = {"sample": (sample_dir, {}), "awkward": (awkward_dir, LARGE_SCALE_CONF)}

    def run_comparison(name: str, dataset: str) -> None:
        session, (data_dir, conf) = spark.newSession(), datasets[dataset]
        with session_settings(session, conf):
            assert_matches_sql(
                REPORTS[name](session, data_dir), get_statement(name), data_dir
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_comparison, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_report_matches_reference_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()

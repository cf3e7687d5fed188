"""Tests for every query and job on the sample tables, checked against reference SQL or documented error bounds."""

import math
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from openbell import cli, plain_sql
from tests.support import assert_same_rows, to_records, run_duckdb_sql

COMMANDS = cli.discover_commands()
COMMANDS_WITH_SQL = [name for name in plain_sql.names() if name in COMMANDS]


@pytest.fixture(scope="module")
def results(spark, tiny_dir, request):
    """Run the selected commands in a thread pool, since a single command on tiny tables leaves most cores idle."""

    def run_command(name):
        return COMMANDS[name](spark, tiny_dir).toArrow()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_command, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", COMMANDS_WITH_SQL)
def test_result_matches_reference_sql(results, tiny_dir, name):
    expected = run_duckdb_sql(tiny_dir, name)
    assert len(expected) > 0
    assert_same_rows(results[name].result(), expected)


@pytest.fixture(scope="module")
def cleaned(small_dir):
    return run_duckdb_sql(small_dir, "clean_listings").to_pandas(date_as_object=False)


def assert_near_quantile(estimate, values, probability, relative_error):
    sorted_values, n = sorted(values), len(values)
    min_rank = math.floor((probability - relative_error) * n)
    max_rank = math.ceil((probability + relative_error) * n) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )


def test_approx_winsorisation_bounds_are_within_tolerance(spark, small_dir, cleaned):
    result_pdf = COMMANDS["approx_winsorised_returns"](spark, small_dir).toPandas()
    (low,), (high,) = result_pdf.lower_bound.unique(), result_pdf.upper_bound.unique()
    assert_near_quantile(low, cleaned.underpricing, 0.01, 0.001)
    assert_near_quantile(high, cleaned.underpricing, 0.99, 0.001)
    assert len(result_pdf) == len(cleaned)
    assert result_pdf.clipped_return.equals(result_pdf.underpricing.clip(low, high))
    assert result_pdf.in_tail.equals(~result_pdf.underpricing.between(low, high))


def test_approx_quartiles_are_within_tolerance(spark, small_dir, cleaned):
    groups = cleaned.underpricing.groupby([cleaned.sector, cleaned.ipo_date.dt.year])
    rows = to_records(COMMANDS["approx_sector_year_quartiles"](spark, small_dir))
    assert {
        (row["sector"], row["ipo_year"]): row["n_listings"] for row in rows
    } == groups.size().to_dict()
    for row in rows:
        for name, probability in [("q1", 0.25), ("median_return", 0.5), ("q3", 0.75)]:
            assert_near_quantile(
                row[name],
                groups.get_group((row["sector"], row["ipo_year"])),
                probability,
                0.01,
            )

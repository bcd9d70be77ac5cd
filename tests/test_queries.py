"""Run every query against the sample, messy and empty datasets.

Queries with an equivalent plain SQL statement must return the same rows as that statement.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.league import LeagueBuilder, get_sample_data_dir
from tests.messy import populate_messy_data
from touchline import plain_sql
from touchline.catalog import QUERIES

STATEMENTS = plain_sql.load_statements()


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    league = LeagueBuilder(spark, tmp_path_factory.mktemp("leagues"))
    return {
        "sample": get_sample_data_dir("sf0.001"),
        "empty": league.save(),
        "messy": populate_messy_data(league, seed=7).save(),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, as one query on such small tables leaves cores idle."""

    def execute_query(name, dataset):
        return QUERIES[name](spark, folders[dataset]).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(execute_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(name, tables, folders, results):
    actual = results[name, tables].result()
    if tables == "messy":
        assert actual.num_rows > 0
    if name in STATEMENTS:
        assert_same_rows(actual, run_sql(STATEMENTS[name], folders[tables]))


def test_every_sql_statement_has_a_registered_query():
    assert set(STATEMENTS) <= set(QUERIES)

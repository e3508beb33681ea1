"""Every job with a SQL statement beside it gives the same rows as DuckDB running that statement."""

import pytest

from tabprep.plans import result_sql, result_sql_names
from tests.frames import assert_same_rows, duckdb_result
from tests.jobs import job

# Statements that only serve as building blocks of others.
HELPERS = {"games_parsed", "games_before_dedup", "games_clean_scores", "venues_normalised"}
# Compared within a stated error elsewhere.
APPROXIMATE = {"churn_value_densities"}
NAMES = [n for n in result_sql_names() if n not in HELPERS | APPROXIMATE]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, scale):
    base = f"{data_root}/{scale}"
    actual = job(name)(spark, base).toPandas()
    expected = duckdb_result(result_sql(name), base)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_games_clean_keeps_best_scores(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    actual = job("games_clean")(spark, base).toPandas()
    expected = duckdb_result(result_sql("games_clean_scores"), base)
    assert_same_rows(actual[list(expected.columns)], expected)

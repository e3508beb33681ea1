"""Plan and result invariants: no Python outside the phi_k inversion, and results
that do not depend on the number of shuffle partitions."""

import pytest

from tabprep.plans import result_sql_names
from tests.frames import assert_same_rows
from tests.jobs import job

PHIK_JOBS = {"churn_phik_matrix", "churn_target_association", "venue_phik_matrix", "venue_rating_drivers"}
HELPERS = {"games_parsed", "games_before_dedup", "games_clean_scores", "venues_normalised"}
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted((set(result_sql_names()) - HELPERS) | {"games_clean", "venues_clean"}))
def test_plans_stay_in_the_jvm(spark, sf0001, name):
    text = plan_text(job(name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", sorted(PHIK_JOBS))
def test_phik_uses_one_vectorised_udf(spark, sf0001, name):
    text = plan_text(job(name)(spark, sf0001))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


@pytest.mark.parametrize("name", ["games_clean", "venues_clean", "venue_dedup_audit", "games_duplicate_groups",
                                  "churn_scatter_points", "venue_sample_rows", "document_word_sets"])
def test_results_do_not_depend_on_shuffle_partitions(spark, data_root, name):
    base = f"{data_root}/odd"
    results = []
    for partitions in ("3", "11"):
        # A new session stores its own copies of intermediate tables.
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        results.append(job(name)(session, base).toPandas())
    assert_same_rows(results[0], results[1])

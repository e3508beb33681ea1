"""The marketplace reports as one job over one stored mart, kept until the source tables change."""

from __future__ import annotations

import hashlib
import itertools

from pyspark.sql import DataFrame, SparkSession

from tabprep.plans.marketplace import (INPUT_SCHEMAS, build_first_order_cohorts, build_order_count_segments, build_region_stats,
                                       build_top_spenders, build_user_features, load_tables)
from tabprep.sources.sinks import path_exists, source_state
from tabprep.sources.tables import table_path

MART = "user_features_mart"
REPORTS = {"order_count_segments": build_order_count_segments, "top_spenders": build_top_spenders,
           "region_stats": build_region_stats, "first_order_cohorts": build_first_order_cohorts}


def store_reports(spark: SparkSession, base_dir: str) -> str:
    """Write the mart and the reports unless they are there for the present source files; return their folder.

    The folder lies in the warehouse and is named after the state of the source files, so any session finds
    it again, and changed sources lead to another one. Earlier ones stay. The last table is complete only if all are.
    """
    state = repr([source_state(spark, table_path(base_dir, name)) for name in sorted(INPUT_SCHEMAS)])
    root = f"{spark.conf.get('spark.sql.warehouse.dir')}/marketplace_reports/{hashlib.sha256(state.encode()).hexdigest()[:32]}"
    last = list(REPORTS)[-1]
    for attempt in itertools.count():  # a run that was cut off leaves an incomplete folder
        folder = f"{root}-{attempt}"
        if path_exists(spark, f"{folder}/{last}/_SUCCESS"):
            return folder
        if not path_exists(spark, folder):
            break
    t = load_tables(spark, base_dir)
    build_user_features(t["ecom_users"], t["ecom_orders"], t["order_items"], t["order_payments"], t["order_reviews"]).write.parquet(
        f"{folder}/{MART}")
    mart = spark.read.parquet(f"{folder}/{MART}")
    for name, build in REPORTS.items():
        build(mart).write.parquet(f"{folder}/{name}")
    return folder


def name_tables(spark: SparkSession, folder: str) -> None:
    """Make the stored tables readable by name. A catalog that outlasts the session keeps the names;
    with another one, a later session calls :func:`marketplace_reports` or this function first."""
    for name in (MART, *REPORTS):
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}/{name}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path=f"{folder}/{name}", source="parquet")


def marketplace_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the customer mart and its four reports as named tables, and list them with their numbers of rows."""
    folder = store_reports(spark, base_dir)
    name_tables(spark, folder)
    rows = [(name, spark.read.parquet(f"{folder}/{name}").count()) for name in (MART, *REPORTS)]
    return spark.createDataFrame(rows, "table_name string, rows long")

"""The streaming mart equals the batch mart after rows arrive in several rounds,
with restarts between rounds and a replayed batch."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabprep.plans import result_sql
from tabprep.streaming.mart_refresh import TABLES, run_refresh
from tests.frames import assert_same_rows, duckdb_result


def _write(folder, name, table):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def _rounds(base):
    """Split the five tables into three arrival rounds.

    Users of the busiest region arrive last, so the chosen regions change;
    child rows of an order arrive one round before the order itself.
    """
    t = {n: pq.read_table(os.path.join(base, f"{n}.parquet")).to_pandas() for n in TABLES}
    users, orders = t["ecom_users"], t["ecom_orders"]
    busiest = users.merge(orders, on="buyer_id")["region"].value_counts().index[0]
    late_users = users["region"] == busiest
    ts = orders["order_purchase_ts"]
    cut1, cut2 = ts.quantile(0.4), ts.quantile(0.7)
    order_round = (ts > cut1).astype(int) + (ts > cut2).astype(int)
    rounds = [{} for _ in range(3)]
    rounds[0]["ecom_users"] = users[~late_users]
    rounds[1]["ecom_users"] = users[late_users]
    rounds[2]["ecom_users"] = users.iloc[0:0]
    for r in range(3):
        rounds[r]["ecom_orders"] = orders[order_round == r]
    child_round = dict(zip(orders["order_id"], (order_round - 1).clip(lower=0)))
    for n in ("order_items", "order_payments", "order_reviews"):
        df = t[n]
        rnd = df["order_id"].map(child_round).fillna(2).astype(int)
        for r in range(3):
            rounds[r][n] = df[rnd == r]
    schemas = {n: pq.read_schema(os.path.join(base, f"{n}.parquet")) for n in TABLES}
    return rounds, schemas


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_matches_batch_mart(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    rounds, schemas = _rounds(base)
    work = tempfile.mkdtemp(prefix="refresh-test-")
    landing = os.path.join(work, "landing")
    state = os.path.join(work, "state")
    sources = {n: (os.path.join(landing, n), "*.parquet") for n in TABLES}
    expected = duckdb_result(result_sql("user_features_mart"), base)
    for r, parts in enumerate(rounds):
        for n, df in parts.items():
            table = pa.Table.from_pandas(df, schema=schemas[n], preserve_index=False)
            _write(os.path.join(landing, n), f"part-{r}.parquet", table)
        query, refresh = run_refresh(spark, sources, state, max_files_per_trigger=1)
        query.awaitTermination()
        assert query.exception() is None
    assert_same_rows(refresh.current_mart().toPandas(), expected)

    # A restart with nothing new changes nothing.
    query, refresh = run_refresh(spark, sources, state)
    query.awaitTermination()
    assert_same_rows(refresh.current_mart().toPandas(), expected)

    # Forget that the last batch was committed: the restart replays it, and
    # the replay must not count its rows twice.
    commits = os.path.join(state, "checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    query, refresh = run_refresh(spark, sources, state)
    query.awaitTermination()
    assert_same_rows(refresh.current_mart().toPandas(), expected)

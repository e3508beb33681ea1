"""CSV readers and the Parquet sink, on files the tests write themselves."""

import os
import tempfile

import pyarrow.parquet as pq


def test_games_clean_from_a_csv_export(spark, sf001):
    from tabprep.plans.games import clean_games, clean_games_csv, load_raw
    raw = pq.read_table(os.path.join(sf001, "games_raw.parquet")).to_pandas()
    # The export's own header style, with spaces and capitals.
    raw.columns = ["Name", "Platform", "Year of Release", "Genre", "NA sales", "EU sales", "JP sales",
                   "Other sales", "Critic Score", "User Score", "Rating"]
    path = os.path.join(tempfile.mkdtemp(prefix="games-csv-"), "new_games.csv")
    raw.to_csv(path, index=False)
    from_csv = clean_games_csv(spark, path)
    from_parquet = clean_games(load_raw(spark, sf001))
    key = ["name", "platform", "year_of_release", "critic_score", "user_score"]
    a = sorted(map(tuple, from_csv.select(*key).collect()), key=str)
    b = sorted(map(tuple, from_parquet.select(*key).collect()), key=str)
    assert a == b

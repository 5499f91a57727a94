"""Report jobs without a SQL statement: checked by brute force, round trips and laws."""

import datetime
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.plans import behaviour, features, prices, profile, ratings
from playlens.plans.base import CATALOG_SQL, scoped
from playlens.session import work_path
from playlens.sources.tables import read_table
from playlens.sources.prices import latest_quotes, parsed_responses
from playlens.streaming.price_stream import PRICES, current_prices, start_price_stream, upsert_batch
from tests.oracle import duck_rows


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _brute_features(root):
    """The feature pipeline in NumPy over the DuckDB catalogue."""
    cols, rows = duck_rows(CATALOG_SQL + """
        SELECT app_id, price, peak_ccu, metacritic, user_score, recommendations, avg_playtime, genres, tags
        FROM scoped WHERE NOT early_access AND name IS NOT NULL AND price IS NOT NULL AND peak_ccu IS NOT NULL
        ORDER BY app_id""", root)
    ids = [r[0] for r in rows]

    def col(i, log=False):
        v = np.array([np.nan if r[i] is None else float(r[i]) for r in rows])
        return np.log1p(v) if log else v

    numeric = [col(1, True), col(2, True), col(3), col(4), col(5, True), col(6, True),
               np.array([1.0 if r[1] == 0 else 0.0 for r in rows])]
    numeric = [np.where(np.isnan(v), np.quantile(v[~np.isnan(v)], 0.5), v) for v in numeric]

    def vocab(i, n):
        counts = {}
        for r in rows:
            for m in r[i]:
                counts[m] = counts.get(m, 0) + 1
        return [m for m, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:n]]

    flags = [np.array([1.0 if g in r[7] else 0.0 for r in rows]) for g in vocab(7, 20)]
    flags += [np.array([1.0 if t in r[8] else 0.0 for r in rows]) for t in vocab(8, 30)]
    x = np.column_stack(numeric + flags)
    q1, med, q3 = (np.quantile(x, p, axis=0) for p in (0.25, 0.5, 0.75))
    iqr = np.where(q3 - q1 == 0, 1.0, q3 - q1)
    z = (x - med) / iqr
    zc = z - z.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(zc, rowvar=False))
    comps = vecs[:, np.argsort(vals)[::-1][:3]]
    for j in range(3):
        if comps[np.argmax(np.abs(comps[:, j])), j] < 0:
            comps[:, j] = -comps[:, j]
    return ids, zc @ comps


def test_sample_games(spark, root):
    sample = behaviour.sample_games_job(spark, root).collect()
    n = scoped(spark, root).count()
    assert len(sample) == min(2000, n) == len({r["app_id"] for r in sample})


def test_genre_playtime_quartiles_within_rank_error(spark, root):
    got = {r["genre"]: r for r in ratings.genre_playtime_quartiles_approx_job(spark, root).collect()}
    _, rows = duck_rows(CATALOG_SQL + """
        SELECT genre, list(median_playtime ORDER BY median_playtime) FROM (
          SELECT unnest(genres) AS genre, median_playtime FROM scoped WHERE median_playtime > 0) GROUP BY genre""", root)
    assert set(got) == {r[0] for r in rows}
    for genre, values in rows:
        n = len(values)
        assert got[genre]["games"] == n
        assert got[genre]["q1"] <= got[genre]["median"] <= got[genre]["q3"]
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got[genre][name]]
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_profile_counts_nulls(spark, root):
    got = {r["column_name"]: r for r in profile.profile_store_export_job(spark, root).collect()}
    assert len(got) == 25 and got["app_id"]["data_type"] == "bigint" and got["price"]["data_type"] == "double"
    con = duckdb.connect()
    path = os.path.join(root, "store_export.parquet")
    lines = con.execute(f"SELECT count(*) FROM '{path}'").fetchone()[0]
    total = 0
    for c, r in got.items():
        nulls = con.execute(f'SELECT count(*) FROM \'{path}\' WHERE "{c}" IS NULL').fetchone()[0]
        total += nulls
        assert r["null_count"] == nulls and r["row_count"] == lines and r["cell_count"] == lines * 25
    assert r["missing_pct"] == round(100 * total / (lines * 25), 1)


def test_price_stream_survives_restarts(spark, root):
    base = work_path(spark, "test_stream")
    landing, table, ckpt = f"{base}/landing", f"{base}/prices", f"{base}/checkpoint"
    responses = read_table(spark, root, "price_responses")
    # Land the first half, run, stop; land the rest plus redelivered copies, run again.
    cut = responses.approxQuantile("response_id", [0.5], 0.0)[0]
    first = responses.where(F.col("response_id") <= cut)
    rest = responses.where(F.col("response_id") > cut).unionByName(responses.limit(50))
    first.repartition(3).write.parquet(f"{landing}/a")
    start_price_stream(spark, f"{landing}/*", table, ckpt).awaitTermination()
    rest.repartition(4).write.parquet(f"{landing}/b")
    start_price_stream(spark, f"{landing}/*", table, ckpt).awaitTermination()
    start_price_stream(spark, f"{landing}/*", table, ckpt).awaitTermination()
    # The stream must end where one batch pass over every response ends.
    got = sorted(tuple(r) for r in current_prices(spark, table).collect())
    expected = sorted(tuple(r) for r in latest_quotes(parsed_responses(spark, root)).collect())
    assert got == expected


def test_merged_price_batches_keep_reads_short(spark):
    def batch(k):  # made-up quotes: game 0 changes with each batch, game k only once
        rows = [(game, float(k), "EUR", datetime.datetime(2024, 1, 1 + k), 10 * k + game) for game in {0, k}]
        return spark.createDataFrame(rows, PRICES).coalesce(1)

    table = f"{work_path(spark, 'test_merge')}/prices"
    assert current_prices(spark, table).count() == 0
    write = upsert_batch(table, per_generation=3)
    for k in range(11):
        write(batch(k), k)
        if k in (4, 5, 8):
            write(batch(k), k)  # a batch that runs again, also one that ends a generation
        found = current_prices(spark, table)
        assert {r["app_id"]: r["price"] for r in found.collect()} == {0: float(k)} | {game: float(game) for game in range(1, k + 1)}
        # Files of one merged table and at most two batches, however many came before.
        assert len([x for x in found.inputFiles() if "/batches/" in x]) <= 4
        assert len({x.split("/merged/")[1].split("/")[0] for x in found.inputFiles() if "/merged/" in x}) <= 1


def test_features_job_columns(spark, root):
    df = features.game_features_job(spark, root)
    assert df.columns == ["app_id", "name", "features"]


def test_rule_takes_first_matching_branch_and_drops_misses(spark):
    from playlens.plans.findings import rule

    df = spark.createDataFrame([(0.6,), (0.2,), (0.4,), (None,)], "r double")
    got = sorted((r["verdict"], r["value"]) for r in rule(
        df, "t", [(F.col("r") > 0.5, "high"), (F.col("r") > 0.1, "mid")], F.col("r")).collect())
    assert got == [("high", 0.6), ("mid", 0.2), ("mid", 0.4)]


def test_rating_findings_follow_their_reports(spark, odd):
    from playlens.plans.base import scoped
    from playlens.plans.findings import PLAYER_CRITIC_R, PRICE_QUALITY_R, rating_findings

    games = scoped(spark, odd)
    rows = {r["rule"]: (r["verdict"], r["value"]) for part in rating_findings(games) for r in part.collect()}
    r = ratings.price_quality_corr(games).first()["r"]
    hi, lo = PRICE_QUALITY_R
    expected = "price tracks quality" if r > hi else "price does not track quality" if r < lo else None
    assert rows.get("price_quality", (None,))[0] == expected
    pc = ratings.rating_kpis(games).first()["player_critic_r"]
    agree, diverge = PLAYER_CRITIC_R
    expected = "players and critics agree" if pc > agree else "players and critics diverge" if pc < diverge else None
    assert rows.get("player_critic_agreement", (None,))[0] == expected

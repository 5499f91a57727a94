"""Revenue estimates, word search, peer comparison and the price index on small made-up tables and by their laws."""

import math
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from playlens.operators.word_index import search_index, write_index
from playlens.plans.base import scoped
from playlens.plans.benchmarks import compare_with_peers
from playlens.plans.prices import store_price_index
from playlens.plans.revenue import estimate_error, estimate_revenue
from playlens.session import work_path

GAME = "app_id long, name string, price double, positive long, negative long, recommendations long, peak_ccu long, estimated_revenue double"


def _estimates(df):
    return {r["app_id"]: r["estimate"] for r in df.collect()}


def test_revenue_estimates_halve_the_error_of_the_median(spark, data_dir):
    games = scoped(spark, os.path.join(data_dir, "sf0.01"))
    estimates = estimate_revenue(games).cache()
    assert estimates.count() == games.count()
    assert estimates.where("estimate is null or isnan(estimate) or estimate < 0 or estimate = double('inf')").isEmpty()
    paid = estimates.where("revenue > 0 and revenue < double('inf')")
    median = paid.agg(F.expr("percentile(revenue, 0.5)")).first()[0]
    error = estimate_error(paid).first()
    assert error["games"] >= 1000
    assert error["mean_error"] <= estimate_error(paid.withColumn("estimate", F.lit(median))).first()["mean_error"] / 2
    estimates.unpersist()


def test_own_revenue_has_no_part_in_an_estimate(spark):
    # Games made up for the test, some with missing or impossible fields.
    rows = [(i, f"g{i}", None if i % 11 == 0 else float(i % 7), i * 3, None if i % 13 == 0 else i, i, i % 5, float(i * 100)) for i in range(1, 81)]
    rows += [(100, None, float("nan"), -5, None, None, None, None), (101, "x", float("inf"), 2**62, 2**62, 1, 1, float("nan"))]
    before = _estimates(estimate_revenue(spark.createDataFrame(rows, GAME)))
    assert all(v is not None and math.isfinite(v) and v >= 0 for v in before.values())
    for changed in (5, 7, 22):
        other = [(*r[:-1], 1e300) if r[0] == changed else r for r in rows]
        assert _estimates(estimate_revenue(spark.createDataFrame(other, GAME)))[changed] == before[changed]


def test_estimates_with_few_known_revenues(spark):
    one = [(1, "a", 1.0, 1, 1, 1, 1, 50.0), (2, "b", 1.0, 1, 1, 1, 1, None)]
    found = _estimates(estimate_revenue(spark.createDataFrame(one, GAME)))
    assert found[1] is None and abs(found[2] - 50) < 0.1
    assert _estimates(estimate_revenue(spark.createDataFrame([], GAME))) == {}


def _brute_search(lines, query):
    docs = [(k, t, re.findall(r"[^\W_]+", (t or "").lower()) + re.findall(r"[^\W_]+", (b or "").lower())) for k, t, b in set(lines)]
    docs = [d for d in docs if d[2]]
    mean = sum(len(d[2]) for d in docs) / len(docs)
    best = {}
    for key, _, words in docs:
        counts, score = Counter(words), 0.0
        for w in set(re.findall(r"[^\W_]+", query.lower())) & set(words):
            held = sum(w in d[2] for d in docs)
            score += math.log(1 + (len(docs) - held + 0.5) / (held + 0.5)) * 2.2 * counts[w] / (counts[w] + 1.2 * (0.25 + 0.75 * len(words) / mean))
        if score:
            best[key] = max(score, best.get(key, 0))
    return best


def test_one_index_answers_many_queries(spark):
    lines = [(1, "Puzzle Island", "A calm puzzle."), (1, "Puzzle Island", "A calm puzzle."), (1, "Puzzle Island", None), (1, "Puzzle Island", ""),
             (2, "Île noire", "puzzle2 über_alles PUZZLE"), (3, None, None), (4, "!!", "..."), (None, "calm", None), (5, "Racer", "fast cars")]
    path = work_path(spark, "search_test")
    write_index(spark.createDataFrame(lines, "id long, t string, b string"), path, "id", "t", "b")
    for query in ("puzzle", "CALM puzzle calm", "île über", "nothing", "", "fast-cars alles"):
        found = {r["key"]: r["score"] for r in search_index(spark, path, query).collect()}
        expected = _brute_search(lines, query)
        assert found.keys() == expected.keys()
        assert all(math.isclose(found[k], expected[k]) for k in found)


def test_index_holds_each_title_once_for_a_document(spark):
    path = work_path(spark, "search_test")
    write_index(spark.createDataFrame([(1, "Puzzle Island", "a b c d"), (1, "Other", "a b c d"), (2, None, "a")], "id long, t string, b string"), path, "id", "t", "b")
    kept = spark.read.parquet(f"{path}/postings").where("title IS NOT NULL").select("key", "title").collect()
    assert sorted(map(tuple, kept)) == [(1, "Other"), (1, "Puzzle Island")]
    assert {r["key"]: r["title"] for r in search_index(spark, path, "island a").collect()} == {1: "Puzzle Island", 2: None}


def test_index_of_an_empty_table(spark):
    path = work_path(spark, "search_test")
    write_index(spark.createDataFrame([], "id long, t string, b string"), path, "id", "t", "b")
    assert search_index(spark, path, "puzzle").collect() == []


def test_percentiles_average_fifty(spark):
    rows = spark.range(500).select(F.col("id").alias("app_id"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("genre"),
                                   F.lit("price").alias("measure"), (F.col("id") % 17).cast("double").alias("value"))
    groups = compare_with_peers(rows).groupBy("genre").agg(F.avg("percentile").alias("mean"), F.count("*").alias("n"), F.max("peers").alias("peers")).collect()
    assert len(groups) == 2 and all(math.isclose(g["mean"], 50) and g["n"] == g["peers"] for g in groups)


def test_price_index_chains_changes_of_the_same_games(spark):
    # Quotes made up for the test: a sale and its end, a free week, a change of currency, and weeks without quotes.
    quotes = [(1, 1, "2025-01-06 00:00:00", 10.0, "EUR"), (2, 1, "2025-01-19 23:59:59", 5.0, "EUR"), (3, 1, "2025-02-03 00:00:00", 10.0, "EUR"),
              (4, 2, "2025-01-08 00:00:00", 20.0, "EUR"), (5, 2, "2025-01-20 00:00:00", 0.0, None), (6, 3, "2025-01-07 00:00:00", 3.0, "EUR"),
              (7, 3, "2025-01-14 00:00:00", 4.0, "USD"), (8, 4, "2025-01-07 00:00:00", None, None)]
    df = spark.createDataFrame(quotes, "response_id long, app_id long, at string, quote double, currency string")
    df = df.withColumn("requested_at", F.col("at").cast("timestamp"))
    rows = store_price_index(df.union(df)).orderBy("week_start").collect()
    assert [(str(r["week_start"]), r["games"], r["raised"], r["cut"]) for r in rows] == [
        ("2025-01-06", 0, 0, 0), ("2025-01-13", 2, 0, 1), ("2025-01-20", 2, 0, 0), ("2025-01-27", 2, 0, 0), ("2025-02-03", 2, 1, 0)]
    assert [round(r["price_index"], 6) for r in rows] == [100, 70.710678, 70.710678, 70.710678, 100]
    assert store_price_index(df.where("false")).collect() == []

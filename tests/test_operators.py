"""Operators on small rows built here, each against a brute-force answer."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.functions.lists import ordered_pairs, parse_list_literal, split_comma_list
from playlens.operators.components import connected_components
from playlens.operators import blocks
from playlens.operators.prefix import range_buckets, running_total
from playlens.operators.quantiles import approx_quantiles, exact_quantiles, imputed_quartiles
from playlens.operators.relational import sample_n
from playlens.plans.profile import duplicate_lines
from playlens.plans.shoppers import t_test
from playlens.plans.studios import format_money


def test_parse_list_literal_odd_texts(spark):
    rows = [
        ("['Action', \"Beat 'em up\"]",), ("[]",), (None,), ("Action,Indie",), ("['Indie'",),
        ("[' Indie', 'Indie', '']",), ("  [ 'A' ,'B' ]  ",), ("['A',]",),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_list_literal("t")).collect()]
    assert got == [["Action", "Beat 'em up"], [], [], [], [], [" Indie", "Indie", ""], ["A", "B"], []]


def test_split_comma_list_keeps_empty_members(spark):
    rows = [("Action, Indie",), ("",), (None,), ("A,,B",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(split_comma_list("t")).collect()]
    assert got == [["Action", "Indie"], [], [], ["A", "", "B"]]


def test_ordered_pairs_match_sorted_positions(spark):
    df = spark.createDataFrame([(["B", "A", "C"],), (["A", "B"],), (["A"],), ([],)], "g array<string>")
    pairs = df.select(F.explode(ordered_pairs("g")).alias("p")).groupBy("p.first", "p.second").count()
    got = {(r["first"], r["second"]): r["count"] for r in pairs.collect()}
    assert got == {("A", "B"): 2, ("A", "C"): 1, ("B", "C"): 1}


def _np_quantile(values, p):
    return float(np.quantile(np.array(values, dtype=float), p, method="linear"))


@pytest.mark.parametrize("spread", [False, True])
def test_exact_quantiles_with_hot_group(spark, spread):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [(f"g{i % 7}", rng.random() * 100) for i in range(1500)]
    rows += [("g1", None), ("solo", 5.0), (None, 2.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}, spread).collect()}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g]["n"] == len(vals)
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert math.isclose(got[g][name], _np_quantile(vals, p), rel_tol=1e-12, abs_tol=1e-12)
    total = exact_quantiles(df, [], "v", {"med": 0.5}).first()
    assert math.isclose(total["med"], _np_quantile([v for _, v in rows if v is not None], 0.5))


def test_exact_median_of_empty_input_is_null(spark):
    df = spark.createDataFrame([], "v double")
    row = exact_quantiles(df, [], "v", {"med": 0.5}).first()
    assert row["n"] == 0 and row["med"] is None


@pytest.mark.parametrize("accuracy", [100_000, 30])
def test_overall_quantiles_match_numpy(spark, monkeypatch, accuracy):
    from playlens.operators import quantiles

    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", accuracy)
    draw = np.random.default_rng(2)
    for values in (draw.lognormal(0, 3, 5001), draw.integers(0, 4, 3000).astype(float), np.array([7.0]), np.array([1.0, 2.0])):
        df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double").repartition(7)
        probs = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.95, "e": 1.0}
        row = exact_quantiles(df, [], "v", probs).first()
        assert row["n"] == len(values)
        assert np.allclose([row[k] for k in probs], np.quantile(values, list(probs.values())), rtol=1e-12)


def test_approx_quantiles_rank_error(spark):
    rng = random.Random(3)
    rows = [("a", float(rng.randint(1, 10000))) for _ in range(5000)] + [("b", float(i)) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in approx_quantiles(df, ["g"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}).collect()}
    for g in ("a", "b"):
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[g][name]]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_running_total_matches_sorted_cumsum(spark):
    rng = random.Random(11)
    rows = [(i, float(rng.choice([0, 0, 0, 1, 2, 5, 10, 100]))) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(6)
    out = running_total(df, [F.desc("v"), F.asc("id")], "v", out="cum", rank_col="rank", buckets=5)
    got = sorted((r["rank"], r["id"], r["cum"]) for r in out.collect())
    expected, cum = [], 0.0
    for rank, (i, v) in enumerate(sorted(rows, key=lambda x: (-x[1], x[0])), start=1):
        cum += v
        expected.append((rank, i, cum))
    assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in expected]
    assert all(math.isclose(x[2], y[2]) for x, y in zip(got, expected))


def test_equal_keys_are_spread_over_buckets(spark):
    df = spark.range(20_000).withColumn("v", F.when(F.col("id") % 10 > 0, 0.0).otherwise(F.col("id").cast("double")))
    sizes = [r["count"] for r in range_buckets(df, [F.desc("v"), F.asc("id")], 16).groupBy("_bucket").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 4_000


def test_sample_is_exact_size_and_independent_of_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "app_id")
    a = {r[0] for r in sample_n(df.repartition(3), "app_id", 200).collect()}
    b = {r[0] for r in sample_n(df.repartition(11), "app_id", 200).collect()}
    assert len(a) == 200 and a == b
    assert sample_n(df.limit(50), "app_id", 200).count() == 50


def test_connected_components_chain_and_islands(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(100, 101), (103, 102)], "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in list(range(1, 31)) + [100, 101, 102, 103, 200]], "id long")
    got = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert all(got[i] == 1 for i in range(1, 31))
    assert got[100] == got[101] == 100 and got[102] == got[103] == 102 and got[200] == 200


def _points(spark, coords):
    return spark.createDataFrame([(i + 1, [float(x) for x in c]) for i, c in enumerate(coords)],
                                 "app_id long, features array<double>")


def _brute_dbscan(pts, eps, m):
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    nb = d <= eps
    core = nb.sum(1) >= m
    label = -np.ones(len(pts), dtype=int)
    comp = 0
    order = []
    for s in np.where(core)[0]:
        if label[s] >= 0:
            continue
        stack, label[s] = [s], comp
        members = []
        while stack:
            a = stack.pop()
            members.append(a)
            for b in np.where(nb[a] & core)[0]:
                if label[b] < 0:
                    label[b] = comp
                    stack.append(b)
        order.append((min(members) + 1, comp))
        comp += 1
    renumber = {c: i for i, (_, c) in enumerate(sorted(order))}
    expected = {}
    for a in range(len(pts)):
        if core[a]:
            expected[a + 1] = (renumber[label[a]], True)
        else:
            cs = [renumber[label[b]] for b in np.where(nb[a] & core)[0]]
            expected[a + 1] = (min(cs) if cs else -1, False)
    return expected


def test_t_test_small_example(spark):
    rows = [("Female", 1), ("Female", 2), (" female ", 3), ("Male", 4), ("MALE", 5), ("Male", 6), ("Other", 9)]
    df = spark.createDataFrame(rows, "gender string, spending_score int").withColumn(
        "gender", F.when(F.lower(F.trim("gender")) == "female", "Female").when(
            F.lower(F.trim("gender")) == "male", "Male").otherwise("Other"))
    r = t_test(df, "spending_score", "gender", "Female", "Male").first()
    assert (r["n_a"], r["n_b"], r["df"]) == (3, 3, 4)
    assert round(r["t"], 4) == -3.6742 and round(r["p_value"], 4) == 0.0213 and r["significant"]


@pytest.mark.parametrize("value,label", [
    (999.0, "$999.00"), (1000.0, "$1.00K"), (999999.0, "$1000.00K"), (-5000.0, "$-5000.00"), (None, "N/A"),
    (2.5e9, "$2.50B"), (1234567.0, "$1.23M"),
])
def test_format_money(spark, value, label):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(format_money("v")).first()[0] == label


def test_lookup_exact_match_and_first(spark):
    from playlens.operators.filters import lookup

    df = spark.createDataFrame([(3, "Portal"), (1, "Portal"), (2, "portal"), (4, None)], "app_id long, name string")
    assert sorted(r["app_id"] for r in lookup(df, "name", "Portal").collect()) == [1, 3]
    assert [r["app_id"] for r in lookup(df, "name", "Portal", first_by="app_id").collect()] == [1]
    assert lookup(df, "name", "Half-Life").count() == 0


def test_materialize_writes_under_the_checkpoint_folder(spark):
    from playlens.session import checkpoint_dir, materialize

    df = spark.createDataFrame([(1, None), (2, "b"), (2, "b")], "id long, v string")
    out = materialize(df, "materialize_test")
    files = out.inputFiles()
    assert files and all(checkpoint_dir(spark).split(":")[-1] in f for f in files)
    assert sorted(tuple(r) for r in out.collect()) == [(1, None), (2, "b"), (2, "b")]


def test_imputed_quartiles_match_filling_first(spark):
    rng = np.random.default_rng(3)
    rows, expected = [], {}
    for n in range(1, 9):
        for nulls in range(6):
            values = rng.integers(0, 9, n).astype(float)
            key = f"{n}/{nulls}"
            rows += [(key, float(v)) for v in values] + [(key, None)] * nulls
            expected[key] = np.quantile(np.append(values, [np.median(values)] * nulls), [0.25, 0.5, 0.75])
    rows.append(("empty", None))
    found = imputed_quartiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()
    assert {r["k"] for r in found} == set(expected)
    for r in found:
        assert np.allclose([r["q1"], r["median"], r["q3"]], expected[r["k"]]), r


def test_duplicate_lines_tell_nulls_apart(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, "a", None), (2, "a", ""), (2, "", "a"), (None, None, None), (None, None, None)]
    found = duplicate_lines(spark.createDataFrame(rows, "app_id long, x string, y string")).first()
    assert (found["duplicate_lines"], found["duplicate_ids"]) == (2, 5)


def test_kth_distances_across_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK", 50)
    rng = np.random.default_rng(5)
    # A dense core, a haze around it, and a line of points that share two coordinates.
    x = np.concatenate([rng.normal(0, 0.01, (500, 3)), rng.normal(0, 3, (150, 3)), np.stack([np.arange(150.0), np.ones(150), np.ones(150)], axis=1)])
    w = rng.integers(1, 4, len(x))
    points = spark.createDataFrame([(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(x, w))], "pid long, vec array<double>, w long")
    got = {r["pid"]: r["kdist"] for r in blocks.kth_distances(points, 20, 3, F.col("w")).collect()}
    assert len(got) == len(x)
    for i, v in enumerate(x):
        away = np.sqrt(((x - v) ** 2).sum(axis=1))
        order = np.argsort(away)
        assert got[i] == pytest.approx(away[order][np.argmax(np.cumsum(w[order]) >= 20)], abs=1e-12)
    few = blocks.kth_distances(points.limit(3), 20, 3, F.col("w")).collect()
    assert [r["kdist"] for r in few] == [None] * 3


def test_most_kth_distances_are_settled_in_one_block(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK", 500)
    written, write = {}, blocks.materialize
    monkeypatch.setattr(blocks, "materialize", lambda df, job: written.setdefault(job, write(df, job)))
    rng = np.random.default_rng(4)
    # Even ground, and one far-off place that needs points from other blocks.
    places = np.vstack([rng.random((4000, 3)), [[9.0, 9.0, 9.0]]])
    points = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(places)], "pid long, vec array<double>, w long")
    got = {r["pid"]: r["kdist"] for r in blocks.kth_distances(points, 20, 3, F.col("w")).collect()}
    away = np.sort(np.sqrt(((places[:, None] - places) ** 2).sum(axis=2)), axis=1)[:, 19]
    assert len(got) == len(places) and all(got[i] == pytest.approx(d, abs=1e-12) for i, d in enumerate(away))
    assert written["point_bounds"].where(F.size("visits") > 0).count() < 0.3 * len(places)


def test_kth_distances_leave_points_without_a_place_alone(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK", 20)
    places = [[float(i % 9), float(i // 9), 0.0] for i in range(90)] + [[float("nan"), 1.0, 0.0]]
    points = spark.createDataFrame([(i, p, 1) for i, p in enumerate(places)], "pid long, vec array<double>, w long")
    got = {r["pid"]: r["kdist"] for r in blocks.kth_distances(points, 3, 3, F.col("w")).collect()}
    assert got.pop(90) is None and set(got.values()) == {1.0} and len(got) == 90

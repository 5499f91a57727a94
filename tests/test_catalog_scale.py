"""Catalogue reads stay narrow, and long or odd texts don't break them."""

import datetime as dt
import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.functions.lists import parse_list_literal
from playlens.operators.components import connected_components
from playlens.plans import facets
from playlens.session import materialize
from playlens.sources.prices import parse_responses


def test_top_tags_reads_few_columns(spark, data_dir):
    plan = facets.top_tags_job(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    scan = [line for line in plan.splitlines() if "Relation" in line]
    plan = facets.top_tags_job(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    read = {name.split(":")[0] for part in plan.split("ReadSchema: struct<")[1:] for name in part.split(">")[0].split(",")}
    assert scan and read == {"app_id", "line_no", "genres", "tags"}


def test_list_with_many_members(spark):
    text = "['a'" + ", \"b's\"" * 49_999 + "]"  # made up for the test
    rows = spark.createDataFrame([(text,), (text[:-3],), ("[]",)], "t string").select(F.size(parse_list_literal("t"))).collect()
    assert [r[0] for r in rows] == [50_000, 0, 0]


@pytest.mark.parametrize("other", ['"error": "x"', '"n": 5', '"list": [1, {"a": 2}]', '"20": {"success": "maybe", "data": 7}', '"z": null'])
def test_other_keys_of_a_price_body_are_ignored(spark, other):
    good = '"10": {"success": true, "data": {"is_free": false, "price_overview": {"final": 1999, "currency": "EUR"}}}'
    now = dt.datetime(2025, 1, 6)
    rows = [(1, 10, now, now, 200, "{%s, %s}" % (other, good)), (2, 20, now, now, 200, "{%s}" % good), (3, 10, now, now, 200, "{%s, %s" % (other, good))]
    found = parse_responses(spark.createDataFrame(rows, "response_id long, app_id long, requested_at timestamp, landed_at timestamp, status_code int, body string"))
    found = {r["response_id"]: (r["outcome"], r["quote"], r["currency"]) for r in found.collect()}
    assert found[1] == ("priced", 19.99, "EUR")
    assert found[3][0] == "bad_body" and found[2][0] in ("not_found",)


def test_components_of_a_long_chain(spark):
    nodes = spark.range(300)
    edges = nodes.where("id > 0").select((F.col("id") - 1).alias("src"), F.col("id").alias("dst"))
    assert connected_components(nodes, edges).select("component").distinct().collect() == [(0,)]


def test_components_of_a_giant_and_of_random_links(spark):
    draw = np.random.default_rng(5)
    edges = [(int(a), int(b)) for a, b in draw.integers(0, 600, (330, 2))] + [(700 + k, 1999) for k in range(1299)]
    label = list(range(2000))
    for _ in range(600):
        before = list(label)
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    found = connected_components(spark.range(2000), spark.createDataFrame(edges, "src long, dst long"))
    assert {r["id"]: r["component"] for r in found.collect()} == dict(enumerate(label))


def test_only_whole_json_objects_give_a_price(spark):
    good = '{"10": {"success": true, "data": {"is_free": false, "price_overview": {"final": 250}}}}'
    bodies = {good: "priced", f" {good}\n": "priced", f"{good} xyz": "bad_body", f"{good},{good}": "bad_body", f"{good}]": "bad_body",
              good.replace("250", "NaN"): "bad_body", good.replace('"', "'"): "bad_body", f"[{good}]": "bad_body", "null": "bad_body",
              "": "bad_body", "7": "bad_body", "{}": "not_found", good[:-1]: "bad_body", good.replace("250", '"x"'): "no_price"}
    rows = [(k, 10, None, None, 200, body) for k, body in enumerate(bodies)]
    found = parse_responses(spark.createDataFrame(rows, "response_id long, app_id long, requested_at timestamp, landed_at timestamp, status_code int, body string"))
    got = {r["response_id"]: (r["outcome"], r["quote"]) for r in found.collect()}
    assert got == {k: (outcome, 2.5 if outcome == "priced" else None) for k, outcome in enumerate(bodies.values())}

"""Ranked word search against scoring every document for every item, on made-up texts."""

import collections
import math
import random
import re

import pytest

from playlens.llm import lexical_search

SCHEMA = "doc_id long, text string, id string, score double, item int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top):
    """Every document's score for every item."""
    held = [(k, collections.Counter(terms(t))) for k, t, *_ in docs if terms(t)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    frequency = collections.Counter(x for _, c in held for x in c)
    asked = collections.defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text))
    out = []
    for item, own in asked.items():
        scores = []
        for k, c in held:
            length = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[x] + 1))) * (10**9 * c[x] // (1000 * c[x] + 20 * length)) for x in own & set(c))
            scores += [(-score, k is not None, k or 0)] if score else []
        out += [(item, r, k if known else None, -s) for r, (s, known, k) in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdeÄé9", k=draw.choice([1, 2, 3, 20]))) for _ in range(400)]
    text = lambda n: draw.choice([" ", "-", "\n"]).join(draw.choices(vocabulary, [1 / (k + 1) for k in range(400)], k=n))
    docs = [(k, text(draw.randrange(1, 80)), "x", None, 3) for k in range(700)]
    docs += [(None, docs[5][1], "x", None, 3), docs[6], docs[6], (800, None, "x", None, 3), (801, "-- ", "x", None, 3), (802, text(20_000), "x", None, 3)]
    docs += [(900 + k, docs[9][1], "x", None, 3) for k in range(60)]  # more copies than places
    items = [(k, text(25)) for k in range(12)] + [(20, docs[9][1]), (21, None), (22, "?!"), (23, "unknownword"), (24, "A"), (24, text(9)), (None, "b")]
    return docs, items


@pytest.mark.parametrize("cells", [1 << 24, 1 << 14])
def test_best_documents_match_brute_force(spark, tables, monkeypatch, cells):
    docs, items = tables
    monkeypatch.setattr(lexical_search, "_SHARD_CELLS", cells)
    monkeypatch.setattr(lexical_search, "GROUP_BYTES", 1000)  # several groups of items
    found = lexical_search.search_documents(spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id int, text string"), top=20)
    order = lambda row: tuple((x is not None, x or 0) for x in row)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(ranked(docs, items, 20), key=order)


def test_empty_tables_give_no_results(spark, tables):
    docs, items = (spark.createDataFrame(rows, kind) for rows, kind in zip(tables, (SCHEMA, "item_id int, text string")))
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0

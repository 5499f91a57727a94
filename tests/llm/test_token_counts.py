"""Token counts against the tokenizer itself, on made-up texts."""

import os
import random

import pytest

from playlens.llm import token_counts
from playlens.llm.text_arrays import packed_bytes

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, n_tokens string, n_bytes int"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("aeiorstn'é1.", k=draw.randint(1, 19)))
    texts = [draw.choice([" ", "  ", "\n", "\t \n"]).join(word() for _ in range(draw.randrange(60))) for _ in range(200)]
    texts += [None, "", " ", "  \n ", "a  ", "x" * 50_000, "word " * 60_000, "wide  space　 here", " ", "nul\0 \0", "nul \0\0"]
    texts += ["before<|endoftext|> after  <|endoftext|>", "<|endoftext|>", "日本語 のテキスト", "🙂🙂 🙂", texts[0], texts[0]]
    return [(k if k % 50 else None, t, "x", 1) for k, t in enumerate(texts)]


@pytest.mark.parametrize("frequent", [token_counts.FREQUENT, 16])
def test_counts_match_the_tokenizer(spark, rows, monkeypatch, frequent):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    tokenizer = Tokenizer.from_file(FILE)
    found = token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA).repartition(5), FILE)
    order = lambda row: tuple((x is not None, x or 0) for x in row)
    expected = [(k, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for k, t, *_ in rows]
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected, key=order)


def test_frequent_pieces_lead_the_table(spark):
    texts = spark.createDataFrame([("often " * 50 + "seldom",), ("often twice twice",), (None,), ("a piece of over fifteen_bytes_in_all",)], "text string").repartition(4)
    assert token_counts.frequent_pieces(texts)[0] == b" often"
    assert b" twice" in token_counts.frequent_pieces(texts)
    none = spark.createDataFrame([], SCHEMA)
    assert token_counts.frequent_pieces(none.select("text")) == [] and token_counts.count_tokens(none, FILE).count() == 0


def test_packed_bytes_tell_all_short_spans_apart():
    import numpy as np

    data = np.frombuffer(b"ab\0abcdefghijklmnopq", np.uint8)
    starts, ends = np.array([0, 0, 2, 3, 3, 3]), np.array([2, 3, 3, 18, 19, 11])
    keys, short = packed_bytes(data, starts, ends)
    assert short.tolist() == [True, True, True, True, False, True]
    assert len({tuple(k) for k in keys[short].tolist()}) == 5

"""Corpus operators on small made-up rows, against brute force, exact round trips, or held-out accuracy."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playlens.llm import decontamination, language_mixture, near_lines, quality_ranking, repeated_passages, shingle_join, source_mixing, token_records, toxic_spans, vector_search
from playlens.llm.text_arrays import text_blocks
from playlens.session import work_path

# Extra columns carry names that operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, id long, digest string, _rate int, score double"


def prose(draw, words, letters="aeiorstnl"):
    """Made-up words; no two calls give the same text."""
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_rows():
    draw = random.Random(5)
    base, long = prose(draw, 120), prose(draw, 30_000)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    far = " ".join(w if k % 6 else "x" for k, w in enumerate(words))
    texts = [base, base, near, far, None, "", "  \n\t ", "two words", "Two  Words", long, long + " end", base.upper(), "é" * 40, "a b <|endoftext|> c  d"]
    rows = [(k, t, None if k % 3 else "xx", f"s{k % 3}" if k % 4 else None, -k, "d", 7, None) for k, t in enumerate(texts)]
    return [*rows, rows[2], rows[5]]  # repeated rows


@pytest.fixture(scope="module")
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents_match_brute_force(docs, none, odd_rows):
    found = {(r["doc_id"], r["n_shingles"]): r["component_id"] for r in shingle_join.group_similar(docs).collect()}
    sets = {}
    for row in odd_rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), row[1] or ""))
        sets[row[0]] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    component[a] = component[b] = min(component[a], component[b])
    assert found == {(k, len(s)): component[k] for k, s in sets.items()}
    assert shingle_join.group_similar(none).count() == 0
    kept = shingle_join.drop_near_copies(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {k for k in component if component[k] == k}


def test_large_groups_are_cut_without_losing_links(spark, monkeypatch):
    draw = random.Random(6)
    words = prose(draw, 200).split()
    rows = [(k, " ".join([*words[:k], f"w{k}", *words[k + 1 :]])) for k in range(60)]
    # A chain, in which each text is like the next one only, and a pair that is like none of the others.
    rows += [(100 + k, " ".join([*words[4 * k + 12 :], *(f"n{j}" for j in range(4 * k))])) for k in range(30)]
    rows += [(200, " ".join(words[:100] + ["other"] * 70)), (201, " ".join(words[:100] + ["other"] * 60))]
    sets = {k: {tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for k, t in rows}
    component = {k: k for k in sets}
    for _ in range(40):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    monkeypatch.setattr(shingle_join, "BUCKET_SETS", 10)
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(shingle_join, "LEADERS", 2)
    found = shingle_join.group_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == component
    with pytest.raises(ValueError):
        shingle_join.group_similar(found, percent=79)


@pytest.mark.parametrize("size", [2000, 8000])
def test_a_group_of_near_copies_is_sent_about_once(spark, size):
    rows = spark.range(size + 20).select("id", F.lit(0).alias("block"), F.lit(1).alias("weight"))
    sizes = shingle_join.group_sizes(rows, "block")
    dealt = shingle_join.deal_out(rows, sizes, "block", 100)
    assert size < dealt.count() < size * 1.5 and dealt.groupBy("part_a").count().agg(F.max("count")).first()[0] < 200
    pairs = spark.range(1, size).select(F.col("id").alias("src"), F.lit(0).cast("long").alias("dst"))
    rest = shingle_join.deal_rest(rows, sizes, "block", 100, pairs)
    assert size < rest.count() < size * 1.5
    joined = spark.range(1, size + 20).select(F.col("id").alias("src"), F.lit(0).cast("long").alias("dst"))
    assert shingle_join.deal_rest(rows, sizes, "block", 100, joined).isEmpty()


def test_token_records_round_trip(spark, docs, none, odd_rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    path = work_path(spark, "token_test")
    index = token_records.write_token_records(docs, path, file)
    assert {r["doc_id"]: r["ids"] for r in token_records.read_token_records(index, path).collect()} == {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in odd_rows}
    table, start = token_records.token_table(index, path).orderBy("doc_id", "start").collect(), 0
    for row, (_, text) in zip(table, sorted((r[0], r[1] or "") for r in odd_rows), strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_records.write_token_records(none, work_path(spark, "token_test"), file).count() == 0
    record = bytearray(token_records.frame(b"payload"))
    record[14] ^= 1  # deliberately damaged
    with pytest.raises(ValueError):
        token_records.unframe(bytes(record))


def test_colliding_texts_keep_their_own_tokens():
    # Two words of 2,048 letters with equal 64-bit polynomial hashes, whatever the base.
    one, two = b"a", b"b"
    for _ in range(11):
        one, two = one + two, two + one
    encoder = token_records.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = list(encoder.texts(pa.array([one.decode(), two.decode(), one.decode()])))
    assert [x.tolist() for x in found] == [encoder.whole(x).tolist() for x in (one, two, one)] and found[0].tolist() != found[1].tolist()


def test_toxicity_learns_nothing_from_empty_texts(spark):
    for texts in (["", "  ", "", ""], ["", " ", "some words", "more"], ["some words", "more", "", " "]):
        model = toxic_spans.fit_toxicity(pa.table({"text": texts, "label": [1, 1, 0, 0]}))
        assert toxic_spans.score_column(model, pa.array(["some words", ""]))[0].max() < 0.5


def edits_within(item, text):
    """Least edits that turn ``item`` into a part of ``text``."""
    last = [0] * (len(text) + 1)
    for row, letter in enumerate(item, 1):
        here = [row]
        for k, other in enumerate(text, 1):
            here.append(min(last[k - 1] + (letter != other), last[k] + 1, here[-1] + 1))
        last = here
    return min(last)


@pytest.mark.parametrize("code", [False, True])
def test_benchmark_matches_agree_with_all_edit_distances(monkeypatch, code):
    monkeypatch.setattr(decontamination, "_REGION_HITS", 300)
    draw = random.Random(8)
    line = lambda: draw.choice(["        return ", "    if x:\n        ", "            "]) + prose(draw, 2) if code else prose(draw, 4)
    items = ["\n".join(line() for _ in range(6)) for _ in range(30)] + ["tiny", "k9", " "]
    index = decontamination.BenchmarkIndex(list(range(33)), items)
    texts = []
    for k in range(24):
        item = list(items[k % 12])
        for _ in range(draw.randrange(14)):
            place = draw.randrange(len(item))
            item[place : place + draw.randrange(2)] = draw.choice(["", "q"])
        texts.append("\n".join(line() for _ in range(5)) + "".join(item) + line() + (" tiny " if k % 5 == 0 else ""))
    found = {(text, index.ids[item]): edits for _, _, data, offsets in text_blocks(pa.array(texts)) for text, item, edits, _, _ in index.matches(data, offsets)}
    plain = lambda x: re.sub(r"\s+", " ", x.lower())
    expected = {(t, k): 0 for t in range(0, 24, 5) for k in (30,)}
    for t, text in enumerate(texts):
        for k in range(12):
            edits = edits_within(plain(items[k]), plain(text))
            if edits <= index.edits[k]:
                expected[t, k] = edits
    assert found == expected and len(expected) > 12


def test_mixture_reaches_its_weights(spark, docs, none):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    mixed = source_mixing.mix_sources(rows, {"small": 3.0, "large": 1.0}, total_rows=40_000)
    count = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(count["small"] - 30_000) < 900 and abs(count["large"] - 10_000) < 500
    copies = [r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect()]
    assert abs(np.var(copies) - 15) < 2  # as of a Poisson distribution with mean 15
    assert source_mixing.mix_sources(docs).columns == docs.columns and source_mixing.mix_sources(docs, {}).count() == 0
    assert sum(source_mixing.mix_sources(docs, total_rows=300, seed=s).count() for s in range(3)) > 600
    assert source_mixing.mix_sources(none).count() == 0


def test_benchmark_items_are_found_with_edits(spark, docs, none):
    draw = random.Random(7)
    items = [(k, prose(draw, 40)) for k in range(4)]
    edited = items[1][1].replace(" ", "  ", 3)[:-2]
    rows = [(0, prose(draw, 90) + " " + items[0][1].upper() + " " + prose(draw, 50)), (1, edited), (2, prose(draw, 500)), (3, items[2][1][:60] + prose(draw, 100))]
    benchmark = spark.createDataFrame([*items, (8, None), (9, ""), (10, "tiny")], "item_id long, text string")
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_benchmark_items(texts, benchmark).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["item_id"], r["edits"]) for r in found] == [(0, 0, 0), (1, 1, 2)]
    assert rows[0][1][found[0]["start"] : found[0]["end"]].lower() == items[0][1]
    assert [r["doc_id"] for r in decontamination.drop_contaminated(texts, benchmark).orderBy("doc_id").collect()] == [2, 3]
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count()
    assert decontamination.find_benchmark_items(none, benchmark).count() == 0 == decontamination.find_benchmark_items(docs, benchmark.limit(0)).count()


def test_repeated_passages_survive_insertions(spark, docs, none):
    draw = random.Random(8)
    passage = prose(draw, 60)
    rows = [(k, prose(draw, 20 + 7 * k) + " " + passage + " " + prose(draw, 30)) for k in range(5)] + [(9, prose(draw, 400))]
    found = repeated_passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == {1, 2, 3, 4} and {r["first_doc_id"] for r in found} == {0}
    for r in found:
        assert rows[r["doc_id"]][1][r["start"] : r["end"]] in passage + " "
    assert repeated_passages.find_repeated_passages(docs).count() > 0 and repeated_passages.find_repeated_passages(none).count() == 0


def test_copies_of_whole_texts_and_of_fifty_words_are_found(spark):
    draw = random.Random(12)
    texts = [prose(draw, n) for n in (1, 5, 12, 20, 25, 30, 35, 40, 45, 50, 90, 400)]
    rows = [(k, t) for k, t in enumerate([*texts, *texts])]
    found = repeated_passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["start"], r["end"], r["first_doc_id"]) for r in found} == {(k + len(texts), 0, len(t), k) for k, t in enumerate(texts)}
    for _ in range(3000):
        passage = prose(draw, 50)
        both = [(prose(draw, 20) + " " + passage + " " + prose(draw, 20)).encode() for _ in range(2)]
        text, _, _, digest = repeated_passages.chunks(np.frombuffer(b"".join(both), np.uint8), np.array([0, len(both[0]), len(both[0]) + len(both[1])]))
        assert len(np.intersect1d(digest[text == 0], digest[text == 1]))


def test_repeated_lines_match_brute_force(spark, docs, none):
    draw = random.Random(9)
    lines = [prose(draw, 8, "ab") for _ in range(12)]
    for line in lines[:8]:
        k = draw.randrange(len(line))
        lines += [line, line[:k] + "c" + line[k + 1 :], line[:k] + line[k + 1 :], line[:k] + "d" + line[k:]]
    draw.shuffle(lines)
    texts = ["\n".join([*lines[k : k + 5], "", "ok"]) for k in range(0, len(lines), 5)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    repeated = near_lines.find_repeated_lines(frame)
    every = [(d, k, line) for d, text in enumerate(texts) for k, line in enumerate(text.split("\n")) if line]

    def near(a, b):
        if a == b or min(len(a), len(b)) < near_lines.MIN_BYTES:
            return a == b
        short, long = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))

    expected = {(d, k) for n, (d, k, line) in enumerate(every) if any(near(line, other) for _, _, other in every[:n])}
    assert {(r["doc_id"], r["line_no"]) for r in repeated.collect()} == expected
    cleaned = {r["doc_id"]: r["text"] for r in near_lines.drop_repeated_lines(frame, repeated).collect()}
    assert cleaned == {d: "\n".join(line for k, line in enumerate(t.split("\n")) if (d, k) not in expected) for d, t in enumerate(texts)}
    first = lines[0] + "x" * near_lines.MIN_BYTES
    shared = spark.createDataFrame([(1, prose(draw, 9)), (1, first + "\r\r"), (1, prose(draw, 9)), (2, "y" + first + "\r\r")], "doc_id long, text string")
    assert [(r["doc_id"], r["kept_doc_id"], r["equal"]) for r in near_lines.find_repeated_lines(shared).collect()] == [(2, 1, False)]
    assert near_lines.find_repeated_lines(docs).count() > 0 and near_lines.find_repeated_lines(none).count() == 0


def test_variants_of_lines_are_not_broadcast(spark, docs):
    plan = near_lines.find_repeated_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key" in plan and "BroadcastHashJoin [key" not in plan


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(10)
    x = draw.normal(size=(300, 12)).astype(np.float32)
    x[7] = x[3]  # ties
    rows = [(k, [float(v) for v in row]) for k, row in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (904, [1.0, 2.0]), (905, [float("inf")] * 12)]
    table = spark.createDataFrame(rows + odd + rows[:40], "vec_id long, embedding array<float>")  # the first rows repeat
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 10 == 0, query_block=7, candidate_block=40).orderBy("query_id", "rank").collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    for q in range(0, 300, 10):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(300), -np.round(score, 12)))[:5]
        own = [r for r in found if r["query_id"] == q]
        assert [r["vec_id"] for r in own] == best.tolist() and np.allclose([r["score"] for r in own], score[best])
    assert {r["query_id"] for r in found} == set(range(0, 300, 10))
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_classifiers_on_held_out_rows(spark, docs, none):
    draw = random.Random(11)
    rows = []
    for k in range(900):
        lang, letters = [("aa", "aeiorst"), ("bb", "bdgkuzm")][k % 2]
        words = prose(draw, 60, letters).split()
        toxic, good = int(k % 5 == 0), int(k % 4 != 1)
        if toxic:
            for at in draw.sample(range(60), 4):  # a made-up stem stands for abuse
                words[at] = "grumf" + draw.choice(["", "o", "as", "ix"])
        text = " ".join(words if good else [w.upper() + "!!" for w in words])
        rows.append((k, text, lang, toxic, good))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")
    truth = {r[0]: r for r in rows}
    tagged = toxic_spans.score_toxicity(table, toxic_spans.train_toxicity(table, table.select("doc_id", "toxic"))).join(table.select("doc_id"), "doc_id").collect()
    assert np.mean([r["predicted"] == truth[r["doc_id"]][3] for r in tagged]) > 0.99
    spans = [truth[r["doc_id"]][1][s["start"] : s["end"]].lower() for r in tagged for s in r["spans"]]
    assert np.mean([s.startswith("grumf") for s in spans]) > 0.95
    ranked = quality_ranking.score_quality(table, quality_ranking.train_quality(table, table.select("doc_id", "quality"))).collect()
    assert np.mean([r["predicted"] == truth[r["doc_id"]][4] for r in ranked]) > 0.99
    model = language_mixture.train_languages(table)
    named = language_mixture.identify_languages(table, model).collect()
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]][2] for r in named]) > 0.99
    both = spark.createDataFrame([(1, prose(draw, 300, "aeiorst") + " " + prose(draw, 100, "bdgkuzm")), (2, "12 -- 3"), (3, None)], "doc_id long, text string")
    mixed = {r["doc_id"]: r for r in language_mixture.identify_languages(both, model).collect()}
    assert abs(mixed[1]["shares"]["bb"] - 0.25) < 0.05 and mixed[2]["lang_pred"] == mixed[3]["lang_pred"] == "und"

    toxicity, quality = toxic_spans.fit_toxicity(toxic_spans.sample_labelled(table, table.selectExpr("doc_id", "0 as label"))), quality_ranking.train_quality(table, table.selectExpr("doc_id", "1 as quality"))
    for frame in (docs, none):
        rows = frame.count()
        assert toxic_spans.score_toxicity(frame, toxicity).where("score < 0.01 and predicted = 0").count() == rows
        assert toxic_spans.drop_toxic(frame, toxicity).count() == rows
        assert quality_ranking.score_quality(frame, quality).where("predicted = 1").count() == rows
        assert language_mixture.identify_languages(frame, model).count() == rows
        assert language_mixture.train_languages(none).names == []
    assert language_mixture.identify_languages(docs, language_mixture.train_languages(none)).where("lang_pred = 'und'").count() == docs.count()


def made_up_languages(alphabets):
    draw = random.Random(13)
    rows = [(prose(draw, 200, letters) + " " + " ".join(letters), letters) for letters in alphabets for _ in range(10)]
    return language_mixture.fit_languages(pa.table({"text": [r[0] for r in rows], "label": [r[1] for r in rows]}))


def test_a_single_letter_has_a_language(spark):
    model = made_up_languages(["aeiorst", "bdgkuzm"])
    texts = spark.createDataFrame([(1, "A."), (2, "k"), (3, "é"), (4, "."), (5, "")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_mixture.identify_languages(texts, model).collect()}
    assert found.pop(3) in model.names and found == {1: "aeiorst", 2: "bdgkuzm", 4: "und", 5: "und"}


def test_a_mixture_can_have_all_languages():
    alphabets = ["aeiorst", "aeiorsl", "aeiorsn", "aeiorsd", "bdgkuzm", "fhjpqvw", "cxyzgpu"]
    model, draw = made_up_languages(alphabets), random.Random(14)
    texts = [" ".join(prose(draw, 400, letters) for letters in alphabets), prose(draw, 900, alphabets[0]) + " " + prose(draw, 100, alphabets[4]), prose(draw, 50, alphabets[5])]
    every, minor, single = language_mixture.mixtures(model, np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert every.min() > 0.08
    assert abs(minor[model.names.index("bdgkuzm")] - 0.1) < 0.02 and minor[model.names.index("aeiorst")] > 0.85
    assert single[model.names.index("fhjpqvw")] == 1 == single.sum()


def test_a_rare_language_is_learned(spark):
    rare = F.col("id") % 10_000 == 7
    table = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.when(rare, F.concat(F.lit("rare"), "id")).otherwise("common").alias("lang"))
    assert language_mixture.train_languages(table, held_out=-1).names == sorted(["common", *(f"rare{k}" for k in range(7, 60_000, 10_000))])


def test_lines_one_letter_apart_in_any_script_are_near(spark):
    draw = random.Random(15)
    pairs = []
    for letters in ("абвгдежз", "天地玄黄宇宙洪荒", "aeéèoöß", "a😀b😃"):
        for _ in range(4):
            line = prose(draw, 12, letters)
            k = draw.randrange(len(line))
            pairs += [(line, line[:k] + line[k + 1 :]), (line[::-1], line[::-1][:k] + "ж" + line[::-1][k:]), (line + "e", line + "é"), ("x" + line, "世" + line)]
    for shift, (a, b) in enumerate(pairs):  # a number of its own keeps each pair apart from the others
        pairs[shift] = (f"{shift:03}" * 3 + a, f"{shift:03}" * 3 + b)
    rows = [(k, a) for k, (a, _) in enumerate(pairs)] + [(k + 100, b) for k, (_, b) in enumerate(pairs)]
    found = near_lines.find_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["kept_doc_id"], r["equal"]) for r in found} == {(k + 100, k, a == b) for k, (a, b) in enumerate(pairs)}


def test_one_row_of_each_group_of_similar_texts_stays(spark):
    draw = random.Random(16)
    a, b, c, d, e = (prose(draw, 100) for _ in range(5))
    rows = [(5, a, "y"), (5, a, "x"), (5, a, "x"), (None, a, "x"), (7, a + " end", "x")]  # repeated rows, a copy without id, a near copy
    rows += [(None, b, "y"), (None, b, "x"), (None, b + " end", "x"), (5, c, "x"), (9, d, "x"), (3, d, "x"), (None, e, "x"), (8, None, "x"), (6, "", "x")]
    kept = shingle_join.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, _key string").repartition(4))
    found = [tuple(r) for r in kept.collect()]
    without_id = [r for r in found if r[1] and r[1].startswith(b)]
    assert len(without_id) == 1 and without_id[0][2] == "x"
    assert sorted(map(str, set(found) - set(without_id))) == sorted(map(str, [(5, a, "x"), (5, c, "x"), (3, d, "x"), (None, e, "x"), (8, None, "x"), (6, "", "x")])) and len(found) == 7


def test_quality_is_learned_from_every_labelled_document(spark):
    rows = spark.range(9000).selectExpr("id as doc_id", "if(id % 3000 = 7, 'BUY NOW!! $$$', concat('plain words about topic ', id % 7, '.')) as text", "if(id % 3000 = 7, 0, 1) as label")
    shares = quality_ranking.labelled_shares(rows, rows)
    assert shares.count() == 9000
    # Three bad documents among thousands: each good one is still compared with some of them, three times.
    assert quality_ranking.preference_pairs(shares, 9000, 8997).count() == 3 * 8997
    model = quality_ranking.fit_quality(rows, rows)
    assert quality_ranking.score_quality(rows, model).where("predicted = 0").count() == 3

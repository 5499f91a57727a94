"""N-gram Jaccard join: link documents whose sets of word shingles are similar, and group what is linked.

1. Every text becomes the set of its hashed word shingles.  Equal sets are one set from here on.
2. Sets meet in buckets: a bucket's key is made of three minimum hashes, and a set has ``BANDS`` keys.  Two sets at
   the threshold of 80 % miss each other in all buckets with a chance of about 1e-15, more similar ones
   with less.  In a bucket a signature tree drops all sets whose bitmaps leave no room for the similarity.
3. Sets that the buckets leave together, directly or over others, form a block.  A block has all texts of its
   sets in one task, where a signature tree finds the real links by exact overlap.
4. Links give components; each document gets the smallest id of its component.

The trees skip sets that are linked already, so a large group of near copies costs about one comparison for each
of its sets.  Buckets and blocks above a size limit are cut into parts, each for a task.  Every part also gets a few
leaders, the same for all parts, which join what the parts have in common.  Only sets that are not in a group's largest
component by then meet the other parts, so the work on near copies grows with their number and no link is lost.

Cases: a text without words has an empty set, which links with nothing; a text with fewer words than a shingle has one
shingle of all its words; rows that share an id count as one document with several texts; a
row without id is in the component of the documents it links to, or in none; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.signature_tree import linked, may_link
from playlens.llm.text_arrays import lower_ascii, mix, shingles, span_hashes, text_blocks, words
from playlens.operators.components import connected_components
from playlens.session import materialize

WIDTH = 5
PERCENT = 80
BANDS, BAND_ROWS = 48, 3
BITMAP_BITS = 11  # a bitmap has 2**11 bits
BUCKET_SETS = 20_000
BLOCK_SHINGLES = 3_000_000
LEADERS = 16
BROADCAST_ROWS = 200_000
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text of a block, one text after another, and where each begins."""
    low = lower_ascii(data)
    starts, ends, first_word = words(low, offsets)
    found, first = shingles(span_hashes(low, starts, ends), first_word, width)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[first[:-1][first[:-1] < len(found)]] = True
    return found[new], np.concatenate([[0], np.cumsum(new)])[first]


def bitmaps(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A bitmap of each set, as a row of 64-bit integers."""
    sets = len(first) - 1
    held = np.zeros(sets << BITMAP_BITS, bool)
    held[(np.repeat(np.arange(sets), np.diff(first)) << BITMAP_BITS) | (members >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)] = True
    return np.packbits(held.reshape(sets, -1), axis=1).view(np.uint64)


def bucket_keys(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Bucket keys of each set, none of which is empty."""
    least = np.stack([np.minimum.reduceat(members * factor, first[:-1]) for factor in _FACTORS], axis=1)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(least), 1))
    for k in range(BAND_ROWS):
        keys = mix(keys + least[:, k * BANDS : (k + 1) * BANDS])
    return keys


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no group is cut; with each table comes where its groups begin, and its end."""

    def given(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts).combine_chunks()
        key = np.stack([table[k].to_numpy() for k in keys])
        return table, np.append(np.flatnonzero(np.append(True, np.any(key[:, 1:] != key[:, :-1], axis=0))), table.num_rows)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch[k].to_numpy() for k in keys])
        other = np.flatnonzero(np.any(key != key[:, -1:], axis=0))
        cut = int(other[-1]) + 1 if len(other) else 0
        if not cut and held and any(held[-1][k][held[-1].num_rows - 1].as_py() != batch[k][0].as_py() for k in keys):
            yield given(held)
            held = []
        if cut:
            yield given([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield given(held)


def group_sizes(rows: DataFrame, group: str) -> DataFrame:
    """Rows and total ``weight`` of each group with more than one row."""
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"), F.sum("weight").alias("_total"))
    return materialize(sizes.where("_rows > 1"), "shingle_groups")


def deal_out(rows: DataFrame, sizes: DataFrame, group: str, limit: int) -> DataFrame:
    """Add ``part_a`` and ``part_b``: a group within the limit is one part, a larger one is cut into parts by hash.

    About ``LEADERS`` rows of a cut group are in all of its parts.  ``label`` tells rows apart.
    """
    parts = F.ceil(F.col("_total") / limit).cast("int")
    leads = F.shiftrightunsigned(F.xxhash64(F.lit(3), "id"), 11) / float(1 << 53) * F.col("_rows") < LEADERS
    part = F.when((parts > 1) & leads, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), parts).cast("int")))
    dealt = rows.join(sizes, group).withColumn("part_a", F.explode(part))
    return dealt.withColumn("part_b", F.lit(0)).withColumn("label", F.xxhash64("id")).drop("_rows", "_total")


def deal_rest(rows: DataFrame, sizes: DataFrame, group: str, limit: int, pairs: DataFrame) -> DataFrame | None:
    """Deal out what ``pairs`` leaves apart in groups above the limit, so that all rows meet which may still need to.

    Rows of a group's largest component don't meet each other again; all others meet them and one another.  Rows
    of a component have the same ``label``.  Returns nothing if no group is above the limit.
    """
    large = sizes.where(F.col("_total") > limit).select(group)
    if large.isEmpty():
        return None
    inside = materialize(rows.join(large, group), "shingle_groups")
    ids = inside.select("id").distinct()
    near = pairs.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    inside = materialize(inside.join(connected_components(ids, near), "id"), "shingle_groups")
    weights = inside.groupBy(group, "component").agg(F.sum("weight").alias("_weight"))
    most = weights.groupBy(group).agg(F.max(F.struct("_weight", "component")).alias("_most"), F.sum("_weight").alias("_total"))
    most = most.where("_total > _most._weight").withColumn("_parts", F.ceil(F.col("_most._weight") / limit).cast("int"))
    most = most.withColumn("_others", F.ceil((F.col("_total") - F.col("_most._weight")) / limit).cast("int"))

    def cells(count: Column, cell) -> Column:
        return F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.struct(*[x.cast("int").alias(name) for x, name in zip(cell(k), ("part_a", "part_b"))]))

    # Cell (a, b) holds part a of the others with part b of the largest component, or further on with another part of the others.
    part, other, most_parts = F.pmod(F.xxhash64("id"), F.col("_parts")), F.pmod(F.xxhash64("id"), F.col("_others")), F.col("_parts")
    met = F.concat(cells(most_parts, lambda k: (other, k)), cells(F.col("_others"), lambda k: (F.least(other, k), most_parts + F.greatest(other, k))))
    cell = F.when(F.col("component") == F.col("_most.component"), cells(F.col("_others"), lambda k: (k, part))).otherwise(met)
    dealt = inside.join(most, group).withColumn("_cell", F.explode(cell))
    return dealt.select(*rows.columns, "_cell.part_a", "_cell.part_b", F.xxhash64("component").alias("label"))


def link_groups(rows: DataFrame, group: str, limit: int, link: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Pairs that join all linked sets of each group; ``link`` finds them within the parts that rows are dealt to."""
    sizes = group_sizes(rows, group)
    pairs = materialize(link(deal_out(rows, sizes, group, limit)), "shingle_links")
    rest = deal_rest(rows, sizes, group, limit, pairs)
    return pairs if rest is None else pairs.union(materialize(link(rest), "shingle_links"))


def _in_groups(rows: DataFrame, group: str) -> DataFrame:
    return rows.repartition(group, "part_a", "part_b").sortWithinPartitions(group, "part_a", "part_b")


def describe_sets(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: id, size and digest of its shingle set, bitmap and bucket keys."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column(1)):
                members, first = shingle_sets(data, offsets, width)
                size = np.diff(first)
                full = np.flatnonzero(size)
                first = np.append(first[:-1][full], first[-1])
                digest, bits, keys = np.zeros((high - low, 2), np.uint64), np.zeros((high - low, 1 << (BITMAP_BITS - 6)), np.uint64), np.zeros((0, BANDS), np.uint64)
                if len(full):
                    digest[full, 0] = np.add.reduceat(mix(members + np.uint64(1)), first[:-1])
                    digest[full, 1] = np.bitwise_xor.reduceat(mix(members * np.uint64(3)), first[:-1])
                    bits[full], keys = bitmaps(members, first), bucket_keys(members, first)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(BANDS * (size > 0))]), pa.int32()), pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(size.astype(np.int64)), pa.array(digest[:, 0].view(np.int64)), pa.array(digest[:, 1].view(np.int64)), pa.array([x.tobytes() for x in bits], pa.binary()), lists],
                    names=["id", "n_shingles", "digest", "check", "bits", "keys"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(describe, f"id {kind}, n_shingles long, digest long, check long, bits binary, keys array<long>")


def _bucket_links(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of set ids that join all sets which share a bucket and have room for the similarity."""
    kind = sets.schema["id"].dataType.simpleString()
    keys = sets.select("id", F.explode("keys").alias("bucket"), F.lit(1).alias("weight"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begin in whole_groups(batches, ["bucket", "part_a", "part_b"]):
            sizes = table["n_shingles"].to_numpy()
            bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(sizes), -1)
            known = table["label"].to_numpy()
            count = np.diff(begin)
            small = np.repeat(count <= 4, count)
            group = np.repeat(np.arange(len(count)), count)
            pairs = []
            for step in (1, 2, 3):  # all pairs of the many small buckets at once
                a = np.flatnonzero(small[:-step] & (group[:-step] == group[step:])) if len(group) > step else np.zeros(0, np.int64)
                for k in range(0, len(a), 100_000):
                    part = a[k : k + 100_000]
                    room = may_link(sizes, bits, part, part + step, percent)
                    pairs.append(np.stack([part[room], part[room] + step]))
            for k in np.flatnonzero(count > 4):
                rows = np.arange(begin[k], begin[k + 1])
                label = linked(sizes[rows], bits[rows], percent, known=known[rows])
                _, hub = np.unique(label, return_index=True)
                other = rows[hub][np.searchsorted(np.unique(label), label)]
                pairs.append(np.stack([rows, other])[:, rows != other])
            a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
            ids = table["id"].combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], names=["src", "dst"])

    def link_parts(dealt: DataFrame) -> DataFrame:
        described = dealt.join(sets.select("id", "n_shingles", "bits"), "id")
        return _in_groups(described, "bucket").select("bucket", "part_a", "part_b", "label", "id", "n_shingles", "bits").mapInArrow(link, f"src {kind}, dst {kind}").distinct()

    return link_groups(keys, "bucket", BUCKET_SETS, link_parts)


def _exact_links(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Within each block of texts, each id with another one of its component."""
    kind = texts.schema["id"].dataType.simpleString()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begin in whole_groups(batches, ["block_no", "part_a", "part_b"]):
            sets = []
            for _, _, data, offsets in text_blocks(table["text"]):
                members, first = shingle_sets(data, offsets, width)
                sets += [members[a:b] for a, b in zip(first[:-1], first[1:])]

            def similar(a: int, b: int) -> bool:
                common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                return 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) > 0

            known, hub = table["label"].to_numpy(), np.arange(len(sets))
            for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
                if b - a == 2:
                    hub[b - 1] = a if similar(a, a + 1) else b - 1
                elif b - a > 2:
                    sizes = np.array([len(x) for x in sets[a:b]])
                    bits = bitmaps(np.concatenate(sets[a:b]), np.concatenate([[0], np.cumsum(sizes)]))
                    names, first = np.unique(label := linked(sizes, bits, percent, lambda x, y: similar(a + x, a + y), known[a:b]), return_index=True)
                    hub[a:b] = a + first[np.searchsorted(names, label)]
            ids = table["id"].combine_chunks()
            own = np.flatnonzero(hub != np.arange(len(hub)))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(own)), ids.take(pa.array(hub[own]))], names=["src", "dst"])

    return _in_groups(texts, "block_no").select("block_no", "part_a", "part_b", "label", "id", "text").mapInArrow(link, f"src {kind}, dst {kind}")


def group_similar(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, size of its shingle set, and the smallest id of its component.

    ``percent`` is the least Jaccard similarity of a link; the buckets are laid out for 80 or more, and less is refused.
    """
    if percent < PERCENT:
        raise ValueError(f"links below a similarity of {PERCENT} % would be missed")
    described = materialize(describe_sets(docs, width, id_col, text_col), "shingle_sets")
    same = ["digest", "check", "n_shingles"]
    sets = described.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("id"), F.first("bits").alias("bits"), F.first("keys").alias("keys"))
    sets = materialize(sets.where("id is not null"), "shingle_sets")

    pairs = _bucket_links(sets, percent)
    nodes = pairs.select(F.col("src").alias("id")).union(pairs.select("dst")).distinct()
    blocks = connected_components(nodes, pairs).join(sets.select("id", F.col("n_shingles").alias("weight")), "id")
    blocks = materialize(blocks.select("id", "weight", F.xxhash64("component").alias("block_no")), "shingle_blocks")

    def link_texts(dealt: DataFrame) -> DataFrame:
        dealt = materialize(dealt.drop("weight"), "shingle_blocks")
        if dealt.count() <= BROADCAST_ROWS:
            dealt = F.broadcast(dealt)
        texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(dealt, "id")
        return _exact_links(texts, width, percent)

    links = link_groups(blocks, "block_no", BLOCK_SHINGLES, link_texts)
    nodes = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    groups = connected_components(nodes, links)

    sets = sets.select(*same, F.col("id").alias("_set")).join(groups.select(F.col("id").alias("_set"), "component"), "_set", "left")
    found = described.select("id", *same).join(sets, same, "left")
    return found.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "_set", "id").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of similar texts, with all its columns: that with the smallest id, or one without id if none has any.

    Rows are told apart by id and text together, so no text is lost because another one has its id.  Of rows
    equal in both, the first in order of their JSON form stays.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    keyed = docs.select(F.xxhash64(id_col, text_col).alias("_key"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), row)
    groups = group_similar(keyed, id_col="_key", text_col="_text").groupBy("_key", F.col("component_id").alias("_group")).agg(F.count(F.lit(1)).alias("_rows"))
    copies = materialize(groups.where("_key != _group or _rows > 1"), "near_copies")

    linked = copies.where("_key != _group").select("_key", "_group")
    linked = linked.union(linked.select(F.col("_group").alias("_key"), "_group").distinct())
    few = copies.count() <= BROADCAST_ROWS
    named = keyed.select("_key", F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"), "_key").alias("_order")).join(F.broadcast(linked) if few else linked, "_key")
    named = materialize(named.distinct(), "near_copies")
    kept = materialize(named.groupBy("_group").agg(F.min("_order").getField("_key").alias("_kept")), "near_copies")
    gone = named.join(F.broadcast(kept) if few else kept, "_group").where("_key != _kept").select("_key")
    rest = keyed.join(F.broadcast(gone) if few else gone, "_key", "left_anti")

    again = copies.where("_rows > 1").select("_key")
    if not again.isEmpty():
        again = F.broadcast(again) if few else again
        one = rest.join(again, "_key", "left_semi").groupBy("_key").agg(F.min_by("_row", F.to_json("_row")).alias("_row"))
        rest = rest.join(again, "_key", "left_anti").select("_row").union(one.select("_row"))
    return rest.select("_row.*")


def shingle_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar documents of the whole corpus."""
    return group_similar(spark.read.parquet(f"{root}/documents.parquet"))

"""Token-id shards: length-delimited binary records with checksums, and an offset index for shuffled reads.

Documents are sorted by id across the cluster; each task encodes its range and writes one shard.
A record holds one document's token ids as little-endian unsigned integers:

    length   uint64   bytes of the payload
    check    uint32   masked CRC-32 of the length field
    payload  bytes    the ids, 2 bytes each if the vocabulary has at most 65,536 ids, else 4
    check    uint32   masked CRC-32 of the payload

The framing is the one of TFRecord files, with CRC-32 in place of CRC-32C.  A checksum is masked
(rotated by 15 bits, plus a constant) so that a checksum over data that holds checksums stays strong.
The index, a Parquet table, says for each document in which shard and where its record begins, so a
reader can fetch any record in any order.  A shard's name is unique to the task attempt that wrote it
and the index holds names of successful attempts only: a lost or repeated task leaves no wrong record.

Cases: a null text counts as empty and has the end id alone; rows that share an id each get a record,
ordered by text; rows without id come first; an empty table gives an empty index and no shard.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.text_arrays import WHITE_SPACE, mix, packed_bytes, text_blocks, words
from playlens.session import work_path

END_ID = 2
_MASK = 0xA282EAD8
_CACHE_BITS = 19
_POOL_IDS = 1 << 23
_SPACE = np.frombuffer(WHITE_SPACE, np.uint8)
# White space outside ASCII, in UTF-8.
_WIDE_SPACE = rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"


def masked(crc: int) -> int:
    """Rotate a 32-bit checksum right by 15 bits and add a constant."""
    return (((crc >> 15) | (crc << 17)) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record: length, its checksum, payload, its checksum."""
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked(zlib.crc32(size))), payload, struct.pack("<I", masked(zlib.crc32(payload)))))


def unframe(record: bytes) -> bytes:
    """The payload of a record; an error if a checksum doesn't fit."""
    (size,) = struct.unpack_from("<Q", record)
    payload = record[12 : 12 + size]
    if struct.unpack_from("<I", record, 8)[0] != masked(zlib.crc32(record[:8])) or struct.unpack_from("<I", record, 12 + size)[0] != masked(zlib.crc32(payload)):
        raise ValueError("damaged token record")
    return payload


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece once.

    A byte-level tokenizer never merges over the start of a run of white space, so a text can be cut
    there and each word encoded with the white space before it.  Ids of short pieces are kept in a
    table that holds all their bytes, those of long ones in a dictionary; both are emptied when they reach a fixed size.

    New pieces go to the tokenizer as one string, kept apart by a special token, which the
    tokenizer never merges with its neighbours.  Texts with white space outside ASCII, or with a
    special token's name, which the tokenizer takes for that token, are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.names = {i: x.content for i, x in self.tokenizer.get_added_tokens_decoder().items() if x.special}
        self.part_id, self.part = next(iter(self.names.items()), (None, None))
        self.wide = self.tokenizer.get_vocab_size() > 1 << 16
        self.odd = re.compile(b"|".join([_WIDE_SPACE, *(re.escape(x.encode()) for x in self.names.values())]))
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros((1 << _CACHE_BITS, 2), np.uint64)
        self.long: dict[bytes, tuple[int, int]] = {}
        self.at = np.zeros(1 << _CACHE_BITS, np.int64)
        self.size = np.zeros(1 << _CACHE_BITS, np.int64)
        self.pool = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def whole(self, text: bytes) -> np.ndarray:
        """Ids of one text, encoded in one go."""
        return np.array(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids, np.uint32)

    def _keep(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces and append their ids to the pool; where each begins, and how long it is."""
        if self.part is None:
            ids = [self.whole(x) for x in pieces]
            size, flat = np.fromiter(map(len, ids), np.int64, len(ids)), np.concatenate(ids)
        else:
            part = self.part.encode()
            # A piece with the token's name in it belongs to a text that is encoded whole.
            pieces = [b"" if part in x else x for x in pieces]
            joined = part.join(pieces).decode("utf-8", "replace")
            flat = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            stops = np.append(np.flatnonzero(flat == self.part_id), len(flat))
            size = np.diff(stops, prepend=-1) - 1
            flat = flat[flat != self.part_id]
        at = self.used + np.cumsum(size) - size
        while self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used : self.used + len(flat)] = flat
        self.used += len(flat)
        return at, size

    def block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a run of texts one after another, and where each text's ids begin."""
        if self.used > _POOL_IDS:
            self._clear()
        _, ends, _ = words(data, offsets)
        # A piece reaches from the end of the word before, or the text's start, to its word's end;
        # white space after a text's last word is a piece of its own.
        closing = offsets[1:][np.diff(offsets) > 0]
        closing = closing[np.isin(data[closing - 1], _SPACE)]
        stops = np.sort(np.concatenate([ends, closing]), kind="stable") if len(closing) else ends
        starts = np.concatenate([[0], stops[:-1]]) if len(stops) else stops
        keys, short = packed_bytes(data, starts, stops)
        hashes = mix(keys[:, 0] ^ mix(keys[:, 1]))
        slot = (hashes >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        at, size = self.at[slot], self.size[slot]
        held = data.tobytes()
        new = np.flatnonzero(short & (self.keys[slot] != keys).any(axis=1))
        if len(new):
            order = new[np.lexsort((keys[new, 1], keys[new, 0], hashes[new]))]
            first = np.append(True, (keys[order[1:]] != keys[order[:-1]]).any(axis=1))
            where = order[first]
            new_at, new_size = self._keep([held[a:b] for a, b in zip(starts[where].tolist(), stops[where].tolist())])
            at[order], size[order] = new_at[np.cumsum(first) - 1], new_size[np.cumsum(first) - 1]
            # Of several new pieces for one slot, all three arrays must keep the same one.
            own, last = np.unique(slot[where], return_index=True)
            self.keys[own], self.at[own], self.size[own] = keys[where[last]], new_at[last], new_size[last]
        long = np.flatnonzero(~short)
        if len(long):
            pieces = [held[a:b] for a, b in zip(starts[long].tolist(), stops[long].tolist())]
            fresh = [x for x in dict.fromkeys(pieces) if x not in self.long]
            if fresh:
                self.long.update(zip(fresh, zip(*(x.tolist() for x in self._keep(fresh)))))
            at[long], size[long] = np.array([self.long[x] for x in pieces]).T
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self.pool[np.repeat(at - before[:-1], size) + np.arange(before[-1])]
        return ids, before[np.searchsorted(stops, offsets, "right")]

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text of a column."""
        for first, end, data, offsets in text_blocks(column):
            held = data.tobytes()
            odd = self.odd.search(held) is not None
            ids, at = self.block(data, offsets)
            for k in range(end - first):
                text = held[offsets[k] : offsets[k + 1]] if odd else b""
                yield self.whole(text) if odd and self.odd.search(text) else ids[at[k] : at[k + 1]]


@functools.lru_cache(maxsize=1)
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs, so that known pieces stay known."""
    return PieceEncoder(tokenizer_file)


_INDEX = "{id} {kind}, shard string, part int, record_no long, offset long, n_bytes long, first_token long, n_tokens long"


def write_token_records(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, write the shards to ``path``/records and the index to ``path``/index, return the index.

    ``path`` is a new folder on storage that all executors share; ``end_id`` closes each document.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.bin"
        encoder = out = None
        record = offset = token = 0
        try:
            for batch in batches:
                if out is None:
                    store, folder = fs.FileSystem.from_uri(f"{path}/records")
                    store.create_dir(folder, recursive=True)
                    out, encoder = store.open_output_stream(f"{folder}/{name}"), piece_encoder(tokenizer_file)
                rows = []
                for ids in encoder.texts(batch.column(1)):
                    packed = frame(np.append(ids, end_id).astype("<u4" if encoder.wide else "<u2").tobytes())
                    out.write(packed)
                    rows.append((record, offset, len(packed), token, len(ids) + 1))
                    record, offset, token = record + 1, offset + len(packed), token + len(ids) + 1
                numbers = np.array(rows, np.int64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([name] * len(rows)), pa.array(np.full(len(rows), part, np.int32)), *(pa.array(numbers[:, k]) for k in range(5))],
                    names=[id_col, "shard", "part", "record_no", "offset", "n_bytes", "first_token", "n_tokens"],
                )
        finally:
            if out is not None:
                out.close()

    # Ranges are cut by id alone: texts would make the range sampling fetch whole documents.
    ordered = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text")).repartitionByRange(id_col).sortWithinPartitions(id_col, "text")
    ordered.mapInArrow(write, _INDEX.format(id=f"`{id_col}`", kind=kind)).write.parquet(f"{path}/index")
    return docs.sparkSession.read.parquet(f"{path}/index")


def read_token_records(index: DataFrame, path: str, id_col: str = "doc_id") -> DataFrame:
    """Read the records that rows of the index name, in the rows' order, and check them.

    Adds ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers, and
    ``ids``, the ids themselves; a caller that doesn't need them drops the column.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(f"{path}/records")
        name = file = None
        for batch in batches:
            for first in range(0, len(batch), 1000):
                rows = batch.slice(first, 1000)
                where = rows.select(["shard", "offset", "n_bytes", "n_tokens"]).to_pydict()
                found, sizes = [], []
                for shard, offset, size, count in zip(*where.values()):
                    if shard != name:
                        if file is not None:
                            file.close()
                        name, file = shard, store.open_input_file(f"{folder}/{shard}")
                    if file.tell() != offset:
                        file.seek(offset)
                    payload = unframe(file.read(size))
                    found.append(np.frombuffer(payload, "<u4" if len(payload) == 4 * count else "<u2").astype("<u4"))
                    sizes.append(count)
                crc = pa.array([zlib.crc32(x.tobytes()) for x in found], pa.int64())
                ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.concatenate(found).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*rows.columns, crc, ids], names=[*rows.schema.names, "ids_crc32", "ids"])
        if file is not None:
            file.close()

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{columns}, ids_crc32 long, ids array<int>")


def token_table(index: DataFrame, path: str, id_col: str = "doc_id") -> DataFrame:
    """Per record, read back from its shard: id, ids of all records before it, own ids and their checksum."""
    # One row per shard: the running total over them is small at any size of the corpus.
    shards = index.groupBy("part").agg(F.sum("n_tokens").alias("shard_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("part", F.coalesce(F.sum("shard_tokens").over(earlier), F.lit(0)).alias("before_shard"))
    records = read_token_records(index, path, id_col).drop("ids")
    return records.join(shards, "part").select(id_col, (F.col("before_shard") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32", "shard", "offset")


def write_and_verify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write a corpus as token records under the shared work folder and describe it from the files."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = work_path(docs.sparkSession, "token_records")
    return token_table(write_token_records(docs, path, os.path.join(folder, "byte_bpe_50k.json")), path)


def token_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Token records of every document of the corpus."""
    return write_and_verify(spark.read.parquet(f"{root}/documents.parquet"))

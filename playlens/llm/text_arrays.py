"""Whole columns of text as byte arrays: words, word hashes and word shingles without a Python loop per row.

A text column arrives in a task as an Arrow array, whose texts lie one after another in one
buffer.  The functions here work on that buffer with NumPy, in blocks of bounded size, so a batch
of long documents never needs more memory than its longest document does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SOLID = bytes(b not in WHITE_SPACE for b in range(256))
# Odd multipliers with well-spread bits (fractional parts of square roots and the golden ratio).
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0x6A09E667F3BCC909)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows with about ``max_bytes`` of text.

    Yields first row, end row, the rows' bytes, and the offsets of each text within them.  A null
    text counts as empty; a text longer than ``max_bytes`` is a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, where, data = column.buffers()
    rows = len(column)
    if not rows:
        return
    offsets = np.frombuffer(where, kind, rows + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, end, held[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return np.frombuffer(data.tobytes().translate(_LOWER), np.uint8)


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; both starts and ends are in order."""
    return prefix_hashes(data, starts, ends, [])[0]


def prefix_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """Hashes of each span of bytes and, for each length, of its first bytes up to that length."""
    return inner_hashes(data, starts, ends, [(starts, ends), *((starts, np.minimum(ends, starts + n)) for n in lengths)])


def inner_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, inner: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Hashes of parts of spans: ``inner`` has pairs of arrays that say where the part of each span begins and ends.

    Starts and ends of the spans themselves are in order; equal bytes have equal hashes wherever they lie.
    """
    out = [np.empty(len(starts), np.uint64) for _ in inner]
    first = 0
    while first < len(starts):
        end = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_BYTES)))
        low = starts[first]
        piece = data[low : ends[end - 1]]
        power, inverse = _power_tables(1 << int(len(piece) + 1).bit_length())
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * power[: len(piece)], out=total[1:])
        for hashes, (begin, stop) in zip(out, inner):
            a, b = begin[first:end] - low, stop[first:end] - low
            hashes[first:end] = mix((total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64))
        first = end
    return out


_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def packed_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of up to 15 bytes packed into two 64-bit numbers with their length, so that only equal spans are equal.

    Returns the numbers, one row a span, and whether a span is short enough; the numbers of longer ones are 0.
    """
    size = ends - starts
    short = size < 16
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    # Every place of the text as a little-endian number of the 8 bytes from there on.
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    keys = np.empty((len(starts), 2), np.uint64)
    keys[:, 0] = eight[starts] & _FIRST_BYTES[np.minimum(size, 8)]
    keys[:, 1] = eight[np.minimum(starts + 8, len(data))] & _FIRST_BYTES[np.clip(size - 8, 0, 7)] | (size.astype(np.uint64) << np.uint64(56))
    keys[~short] = 0
    return keys, short


def character_starts(data: np.ndarray) -> np.ndarray:
    """Whether each byte of UTF-8 text begins a character."""
    return (data & 0xC0) != 0x80


def one_character_less(line: bytes) -> tuple[np.uint64, np.ndarray]:
    """The hash of a text, and its hashes without its first character, without its second, and so on."""
    size, data = len(line), np.frombuffer(line, np.uint8)
    power, inverse = _power_tables(1 << int(size + 1).bit_length())
    total = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:size], out=total[1:])
    starts = np.flatnonzero(character_starts(data))
    ends = np.append(starts, size)[1:]
    rest = total[starts] + (total[-1] - total[ends]) * inverse[ends - starts]
    return mix(total[-1:] + np.uint64(size))[0], mix(rest + (size - ends + starts).astype(np.uint64))


def totals(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` within each run between neighbouring ``offsets``; an empty run has 0."""
    run = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=run[1:], dtype=np.int64)
    return run[offsets[1:]] - run[offsets[:-1]]


def words(data: np.ndarray, offsets: np.ndarray, solid_bytes: bytes = _SOLID) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text.

    A word is a run without white space, or of other bytes that ``solid_bytes``, a table of 256 flags, marks.
    ``offsets`` are those of the texts; a word never reaches over from one text into the next.
    The last array has one entry more than there are texts.
    """
    solid = np.frombuffer(data.tobytes().translate(solid_bytes), bool)
    if not len(solid):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(solid))]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    opens[cut] = solid[cut]
    closes[cut - 1] = solid[cut - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each text, and the number of each text's first one.

    A text with fewer words, but at least one, has a single shingle of all its words.
    """
    n = np.diff(first_word)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    size = len(hashes)
    if not size:
        return np.zeros(0, np.uint64), first
    rolled = hashes.copy()
    for k in range(1, min(width, size)):
        rolled[: size - k] = rolled[: size - k] * _STEP + hashes[k:]
    out = np.empty(first[-1], np.uint64)
    long = n >= width
    # Positions of full shingles: a run of consecutive words from each text's first word.
    at = np.repeat(first_word[:-1][long] - first[:-1][long], count[long])
    slots = np.repeat(long, count)
    out[slots] = rolled[np.flatnonzero(slots) + at]
    for text in np.flatnonzero((n > 0) & ~long):
        total = np.uint64(n[text])
        for h in hashes[first_word[text] : first_word[text + 1]]:
            total = np.uint64((int(total) * int(_STEP) + int(h)) & 0xFFFFFFFFFFFFFFFF)
        out[first[text]] = total
    return mix(out), first

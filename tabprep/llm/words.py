"""Words of whole texts as 64-bit hashes, computed on the text bytes with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All of those are single bytes in UTF-8, so words
are found and hashed on the raw bytes of an Arrow column, without a Python
string per word. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_UP = _powers(_BASE, CHUNK_BYTES + 1)
_DOWN = _powers(_INVERSE, CHUNK_BYTES + 1)


def piece_sums(pieces: list[bytes]) -> np.ndarray:
    """What each piece adds to the hash of a word that begins with it; ``hashes_of_pieces`` puts them together."""
    ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
    data, total = np.frombuffer(b"".join(pieces), np.uint8), np.zeros(ends[-1] + 1, np.uint64)
    np.cumsum(_LOWER_VALUES[data] * _powers(_BASE, len(data) + 1)[:-1], out=total[1:])
    starts = np.append(0, ends[:-1])
    return (total[ends] - total[starts]) * _powers(_INVERSE, len(data) + 1)[starts]


def hashes_of_pieces(sums: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes, as ``words_of`` gives for lower case, of words in pieces of so many bytes; a word begins at each ``first`` piece."""
    if not len(first):
        return np.zeros(0, np.uint64)
    begin = np.cumsum(sizes) - sizes
    place = begin - np.repeat(begin[first], np.diff(first, append=len(sizes)))
    longest = int(place.max())
    up = _UP if longest < len(_UP) else _powers(_BASE, longest + 1)
    return mix(np.add.reduceat(sums * up[place], first) + np.add.reduceat(sizes, first).astype(np.uint64))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, a place of each, and the index of each value among them.

    ``np.unique`` finds the first place, for which it has to sort far more slowly.
    """
    order = np.argsort(values)
    ordered, new = values[order], np.ones(len(values), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    index = np.empty(len(values), np.int64)
    index[order] = np.cumsum(new) - 1
    return ordered[new], order[new], index


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``.

    ``start`` and ``end`` are byte positions in ``data``.
    """

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        low = start[i]
        j = max(i + 1, int(np.searchsorted(end, low + CHUNK_BYTES, side="right")))
        n = int(end[j - 1] - low)
        up, down = (_UP, _DOWN) if n <= CHUNK_BYTES else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values[data[low:low + n]] * up[:n], out=total[1:])
        s, e = start[i:j] - low, end[i:j] - low
        out[i:j] = mix((total[e] - total[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return out


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of an Arrow string array; ``lower`` treats A-Z as a-z."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset:]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    raw = raw[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    inside = np.zeros(len(raw) + 2, dtype=bool)
    np.logical_not(_IS_SPACE[raw], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    cut = bounds[:-1][bounds[:-1] < len(raw)]
    begins[cut] = inside[1:-1][cut]
    ends = inside[1:-1] & ~inside[2:]
    last = bounds[1:][bounds[1:] > 0] - 1
    ends[last] = inside[1:-1][last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = _hash_words(raw, start, end, _LOWER_VALUES if lower else _BYTE_VALUES)
    return Words(raw, np.searchsorted(start, bounds), start, end, hashes)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = 4 * CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``limit`` bytes of text (or binary); a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total, i = np.cumsum(size), 0
        while i < len(size):
            before = total[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(i, j - i)
            i = j


def run_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive words, by its first word."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    # Runs of doubling length are joined, so that each run takes few steps.
    out, done, power, length, at = None, 0, hashes, 1, 0
    while done < k:
        if k & length:
            part = power[at:at + n]
            out = mix(part + _BASE) if out is None else mix(out * _BASE + part)
            at += length
            done += length
        if done < k:
            power = mix(power[:-length] * _INVERSE + power[length:]) if len(power) > length else power
            length *= 2
    return out


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return np.ascontiguousarray(x).view(np.int64)

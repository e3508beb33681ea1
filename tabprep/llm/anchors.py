"""Content-selected anchors: cut texts where their own words say, alike in all copies.

Every window of ``span`` words has one anchor: of the ``k``-word runs inside it,
the one with the smallest hash. Equal windows have the same anchor at the same
place, and neighbouring windows mostly share one, so a corpus has about 13 times
fewer anchors than words. A passage that repeats has anchors that repeat; text
around unrepeated anchors needs no further look.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.words import Words, chunks, run_hashes, signed, words_of

K = 10
_AT_BITS = 28
#: Bits of the table of repeated anchors that is sent to all tasks: 16 MB, whatever the corpus holds.
TABLE_BITS = 27


@dataclass
class Segments:
    """Runs of windows that share an anchor: windows ``first[i]`` to ``last[i]``, by their first word."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    at: np.ndarray
    anchor: np.ndarray


def segments(w: Words, span: int, k: int = K) -> Segments:
    runs = run_hashes(w.hash, k)
    low = np.uint64((1 << _AT_BITS) - 1)
    least = (runs & ~low) | np.arange(len(runs), dtype=np.uint64)
    width, done = span - k + 1, 1
    while done < width and len(least):
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        done += step
    at = (least & low).astype(np.int64)
    start = np.arange(len(at))
    text = np.searchsorted(w.first, start, side="right") - 1
    whole = start + span <= w.first[text + 1] if len(at) else np.zeros(0, bool)
    start, at, text = start[whole], at[whole], text[whole]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    return Segments(text[first], start[first], start[last], at[first], runs[at[first]])


def repeated_anchors(docs: DataFrame, span: int, k: int = K) -> np.ndarray:
    """A bitmap by anchor hash: set for every anchor that occurs more than once, and for few others.

    Its size is fixed. In a corpus with more repeated anchors than bits it lets more segments pass, and stays right.
    """
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            found = segments(words_of(chunk.column("text")), span, k)
            yield pa.RecordBatch.from_arrays([pa.array(signed(found.anchor))], names=["anchor"])

    bit = F.col("anchor").bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    words = (docs.select("text").mapInArrow(anchors, "anchor long").groupBy("anchor").count().where("count > 1")
             .groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.call_function(
                 "shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.int64)
    table[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return table.view(np.uint64)


def may_repeat(table: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    bit = anchor & np.uint64((1 << TABLE_BITS) - 1)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1

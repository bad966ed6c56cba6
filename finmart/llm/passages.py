"""Removal of repeated passages: every byte inside a long enough string that also occurs earlier.

Comparing the strings at every byte position would exchange many times the input.
Instead each string is represented by an anchor inside it: the position whose short
n-gram has the smallest hash. Equal strings have equal anchors at equal places, and
neighbouring strings mostly share theirs, so there is one anchor for some 35 bytes.

1. Anchors whose n-gram occurs once in the corpus are done.
2. Around each other anchor lies the stretch with all its strings. A stretch that equals
   an earlier one, by a 64-bit hash, is a repeat as a whole.
3. Where an n-gram has several different stretches, the first of each goes to the task
   for the n-gram, in document order. There a string is a repeat if it has come before.
4. Repeats become ranges of their document, which are cut out of its text together.

A task keeps the distinct strings of one anchor's stretches at a time, so copies
don't add up in memory.

Defined cases: null, empty and short texts have no repeats; equal rows with equal
doc_id are one document and get the same result; rows that share only the doc_id are
ordered by a hash of their text; rows without doc_id come last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .similar import mix

#: Bytes of a string that counts as repeated, and of the n-grams among which its anchor is chosen.
LENGTH, GRAM = 100, 32
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
#: A number for each byte value, so that hashes of similar strings differ all over.
VALUES = mix(np.arange(1, 257, dtype=np.uint64))
NO_ID = 2**63 - 1


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(max(0, n - 1), base, np.uint64))])[:n]


class Hasher:
    """Hashes of all strings of a length in a text, from one running sum."""

    def __init__(self):
        self.up = self.down = np.ones(0, np.uint64)
        self.sums = np.zeros(1, np.uint64)  # of the last text

    def __call__(self, data: np.ndarray, length: int) -> np.ndarray:
        if len(data) > len(self.up):
            self.up, self.down = (_powers(b, max(len(data), 1 << 17)) for b in (BASE, UNBASE))
        self.sums = sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[data] * self.up[: len(data)])])
        return mix((sums[length:] - sums[:-length]) * self.down[: len(data) - length + 1])

    def parts(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of parts of the last text, of any lengths."""
        return mix((self.sums[ends] - self.sums[begins]) * self.down[begins] + (ends - begins).astype(np.uint64))


def anchors(data: np.ndarray, hasher: Hasher, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor's n-gram, and the first and last start of the strings that it stands for."""
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int)
    hashes, width = hasher(data, gram), length - gram + 1
    best, reach = np.arange(len(hashes)), 1
    while reach < width:  # the leftmost smallest hash among the next `reach` positions
        step = min(reach, width - reach)
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        reach += step
    first = np.flatnonzero(np.diff(best, prepend=-1))
    return hashes[best[first]], first, np.append(first[1:], len(best)) - 1


def _arrays(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(t.as_buffer(), np.uint8) if t.is_valid else np.zeros(0, np.uint8) for t in column)


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for batch in batches:
        for some in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
            found = []
            for data in _arrays(some.column("text")):
                hashes, first, last = anchors(data, hasher)
                found.append((hashes, first, hasher.parts(first, last + LENGTH) if len(first) else hashes))
            sizes = [len(f[0]) for f in found]
            keys = [np.repeat(some.column(c).to_numpy(), sizes) for c in ("doc", "version")]
            hashes, starts, stretches = (np.concatenate([f[i] for f in found]) for i in range(3))
            columns = (hashes.view(np.int64), stretches.view(np.int64), *keys, starts.astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in columns], names=["gram", "same", "doc", "version", "start"])


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches to compare, and without text the ranges that are repeats as a whole, joined where they overlap."""
    hasher = Hasher()
    for batch in batches:
        for some in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
            rows = []
            columns = some.column("doc").to_pylist(), some.column("version").to_pylist(), _arrays(some.column("text")), some.column("starts"), some.column("repeats")
            for doc, version, data, starts, repeats in zip(*columns, strict=True):
                hashes, first, last = anchors(data, hasher)
                for i in np.flatnonzero(np.isin(first, starts.values.to_numpy())):
                    rows.append((hashes[i].view(np.int64), doc, version, first[i], last[i] + LENGTH, data[first[i] : last[i] + LENGTH].tobytes()))
                again = np.flatnonzero(np.isin(first, repeats.values.to_numpy()))
                for run in np.split(again, np.flatnonzero(np.diff(again) > 1) + 1) if len(again) else []:
                    rows.append((hashes[run[0]].view(np.int64), doc, version, first[run[0]], last[run[-1]] + LENGTH, None))
            if rows:
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["gram", "doc", "version", "start", "end", "stretch"])


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated strings, from stretches in the order of gram, document and start."""
    hasher, known, known_gram, last = Hasher(), np.zeros(0, np.uint64), None, None
    for batch in batches:
        whole = batch.filter(batch.column("stretch").is_null())
        if len(whole):
            yield pa.RecordBatch.from_arrays([whole.column(c).cast(pa.int64()) for c in ("doc", "version", "start", "end")], names=["doc", "version", "from", "to"])
        batch = batch.filter(batch.column("stretch").is_valid())
        for some in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
            gram, doc, version, start = keys = [some.column(c).to_numpy() for c in ("gram", "doc", "version", "start")]
            again = np.ones(len(some), bool)  # the same place of an equal row
            for i, k in enumerate(keys):
                again &= np.append(last is not None and last[i] == k[0], k[1:] == k[:-1])
            last = [k[-1] for k in keys]
            stretches = [np.frombuffer(s.as_buffer(), np.uint8) for s in some.column("stretch")]
            counts = np.where(again, 0, [len(s) - LENGTH + 1 for s in stretches])
            if not counts.sum():
                continue
            strings = np.concatenate([hasher(s, LENGTH) for s, n in zip(stretches, counts, strict=True) if n])
            row = np.repeat(np.arange(len(some)), counts)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            distinct, first = np.unique(strings, return_index=True)
            repeat = np.ones(len(strings), bool)
            repeat[first] = False
            if known_gram == gram[0]:
                repeat |= (gram[row] == known_gram) & np.isin(strings, known)
            of_last = distinct[gram[row[first]] == gram[-1]]
            known = np.union1d(known, of_last) if known_gram == gram[-1] else of_last
            known_gram = gram[-1]
            at = np.flatnonzero(repeat)
            if len(at):
                begins = np.append(True, (np.diff(at) > 1) | (np.diff(row[at]) > 0))
                ends = np.append(begins[1:], True)
                r = row[at[begins]]
                ranges = doc[r], version[r], start[r] + offset[at[begins]], start[r] + offset[at[ends]] + LENGTH
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in ranges], names=["doc", "version", "from", "to"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for data, ranges in zip(_arrays(batch.column("text")), batch.column("ranges"), strict=True):
            edges = np.zeros(len(data) + 1, np.int32)
            if ranges.is_valid:
                np.add.at(edges, ranges.values.field("from").to_numpy(), 1)
                np.add.at(edges, ranges.values.field("to").to_numpy(), -1)
            gone = np.cumsum(edges[:-1]) > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            kept.append(data[~gone].tobytes())
        columns = [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the other bytes) of each row of `docs` (doc_id, text).

    A byte goes if a string of `LENGTH` bytes covers it that also starts earlier: in
    a document with a smaller doc_id or further up in the same one.
    """
    key = ["doc", "version"]
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.hash("text").cast("long").alias("version"), F.col("text").cast("string").alias("text"))
    by_document = texts.repartition(*key)  # both joins need the same columns, so it is written once
    found = texts.mapInArrow(_find_anchors, "gram bigint, same bigint, doc bigint, version bigint, start int")
    place = F.struct(*key, "start")
    found = found.withColumn("is_first", F.first(place).over(Window.partitionBy("gram", "same").orderBy(*key, "start")) == place)
    of_gram = Window.partitionBy("gram")
    found = found.withColumn("differ", F.min("same").over(of_gram) < F.max("same").over(of_gram)).where("differ OR NOT is_first")
    starts = lambda condition: F.collect_set(F.when(condition, F.col("start")))
    found = found.groupBy(*key).agg(starts(F.col("is_first")).alias("starts"), starts(~F.col("is_first")).alias("repeats"))
    stretches = by_document.join(found, key).select(*key, "text", "starts", "repeats").mapInArrow(_cut_stretches, "gram bigint, doc bigint, version bigint, start int, end int, stretch binary")
    ordered = stretches.repartition("gram").sortWithinPartitions("gram", *key, "start")
    repeats = ordered.mapInArrow(_find_repeats, "doc bigint, version bigint, `from` bigint, `to` bigint")
    ranges = repeats.groupBy(*key).agg(F.collect_set(F.struct("from", "to")).alias("ranges"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    doc_id = F.nullif("doc", F.lit(NO_ID)).cast(id_type).alias("doc_id")
    return by_document.join(ranges, key, "left").select(doc_id, "text", "ranges").mapInArrow(_cut_out, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")

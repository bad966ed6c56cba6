"""Line deduplication: a line shared by several documents stays only in the first.

Every line is reduced to a key (blanks around it and the case of A-Z don't count)
and the key to a 64-bit hash and a 32-bit fingerprint. Spark groups these and
keeps those that several documents hold. They go into shards of a minimal perfect
hash, which gives each key its own place in plain arrays: fingerprint, number of
documents, and the first document. The index is a few bytes a line, so every task
gets it whole and looks its lines up in the arrays; neither texts nor lines are
joined. An index of more than `MAX_INDEX_BYTES` isn't sent out: then the line
hashes are joined with the repeated ones, with the same result.

Defined cases: a null or empty text is one empty line; rows with the same doc_id
count as one document; rows without doc_id count as one document after all others;
a document keeps its own repeats of a line that it is the first to hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = b" \t\n\x0b\x0c\r"
MIN_CHARS = 10
#: Keys in one shard, built by one task.
SHARD_KEYS = 1 << 17
#: Bytes a key takes in the arrays: fingerprint, count, first document, and about half a byte of hash function.
KEY_BYTES = 17
MAX_INDEX_BYTES = 128 << 20
#: Documents whose lines a task holds at once.
STEP_ROWS = 500
#: Slots for each key on a level of the hash function.
SPREAD = 2
NO_ID = 2**63 - 1
HASHED = "hash bigint, mark bigint, doc bigint"
SHARD = "shard int, level_sizes array<int>, levels binary, marks binary, counts binary, first_docs binary"


def line_key(line: bytes) -> bytes | None:
    """What makes two lines equal; none for a line too short to be dropped."""
    key = line.strip(BLANKS).lower()  # of bytes, this changes A-Z alone
    if len(key) >= 4 * MIN_CHARS or len(key) >= MIN_CHARS and len(key.decode()) >= MIN_CHARS:
        return key
    return None


def _hashes(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64), np.array([zlib.crc32(k) for k in keys], np.uint32)


def _doc_ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time: split lines take several times the room of their text."""
    for batch in batches:
        for i in range(0, len(batch), STEP_ROWS):
            yield batch.slice(i, STEP_ROWS)


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and fingerprint of each document's distinct keys."""
    for batch in _steps(batches):
        keys, owners = [], []
        for doc_id, text in zip(_doc_ids(batch.column("doc_id")), batch.column("text"), strict=True):
            own = {line_key(line) for line in (text.as_py() or "").encode().split(b"\n")} - {None}
            keys += own
            owners += [doc_id] * len(own)
        hashes, marks = _hashes(keys)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(marks.astype(np.int64)), pa.array(owners, pa.int64())], names=["hash", "mark", "doc"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """hash, mark, n_docs and first_doc of each line key that several documents hold."""
    hashed = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_hash_lines, HASHED)
    grouped = hashed.groupBy("hash", "mark").agg(F.count("*").alias("n_docs"), F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
    return grouped.where("first_doc < last_doc").drop("last_doc")


def _slot(hashes: np.ndarray, marks: np.ndarray, level: int, size: int) -> np.ndarray:
    """A key's slot on a level. Hash and fingerprint both count, so no two keys collide on every level."""
    mixed = (hashes + marks * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(2 * level + 0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Gives each of n distinct keys its own number below n; any other key gets one of these numbers or -1.

    On each level a key takes a slot that no other key wants; the others go on to
    the next level. A key's number is the count of taken slots before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels, self.ranks, total = levels, [], 0
        for taken in levels:
            self.ranks.append((np.cumsum(taken) - taken + total).astype(np.int32))
            total += int(taken.sum())

    @classmethod
    def build(cls, hashes: np.ndarray, marks: np.ndarray) -> PerfectHash:
        levels = []
        while len(hashes):
            size = SPREAD * len(hashes)
            slot = _slot(hashes, marks, len(levels), size)
            taken = np.bincount(slot, minlength=size) == 1
            levels.append(taken)
            hashes, marks = hashes[~taken[slot]], marks[~taken[slot]]
        return cls(levels)

    def numbers(self, hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
        out, left = np.full(len(hashes), -1), np.arange(len(hashes))
        for level, (taken, rank) in enumerate(zip(self.levels, self.ranks, strict=True)):
            slot = _slot(hashes[left], marks[left], level, len(taken))
            hit = taken[slot]
            out[left[hit]] = rank[slot[hit]]
            left = left[~hit]
        return out


def _build_shard(group: pa.Table) -> pa.Table:
    """One row with a shard's hash function and, in the order of its numbers, the arrays."""
    column = lambda name, kind: group.column(name).to_numpy().astype(kind)
    hashes, marks = column("hash", np.int64).view(np.uint64), column("mark", np.int64).astype(np.uint64)
    function = PerfectHash.build(hashes, marks)
    order = np.argsort(function.numbers(hashes, marks))
    row = {
        "shard": group.column("shard")[0].as_py(),
        "level_sizes": [len(level) for level in function.levels],
        "levels": b"".join(np.packbits(level).tobytes() for level in function.levels),
        "marks": column("mark", "<u4")[order].tobytes(),
        "counts": column("n_docs", "<u4")[order].tobytes(),
        "first_docs": column("first_doc", "<i8")[order].tobytes(),
    }
    return pa.Table.from_pylist([row], pa.schema([("shard", pa.int32()), ("level_sizes", pa.list_(pa.int32())), *((c, pa.binary()) for c in ("levels", "marks", "counts", "first_docs"))]))


class LineIndex:
    """All shards, as every task holds them."""

    def __init__(self, rows: list[dict], shards: int):
        self.shards, self.parts = shards, {}
        for row in rows:
            levels, start = [], 0
            for size in row["level_sizes"]:
                used = -(-size // 8)
                levels.append(np.unpackbits(np.frombuffer(row["levels"], np.uint8, used, start), count=size).astype(bool))
                start += used
            marks, counts, docs = (np.frombuffer(row[c], t) for c, t in (("marks", "<u4"), ("counts", "<u4"), ("first_docs", "<i8")))
            self.parts[row["shard"]] = PerfectHash(levels), marks, counts, docs

    def is_later(self, hashes: np.ndarray, marks: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Whether each key is one of several documents' and `docs` isn't the first of them."""
        out, shard, marks = np.zeros(len(hashes), bool), hashes.view(np.int64) % self.shards, marks.astype(np.uint64)
        for number, (function, own_marks, counts, first_docs) in self.parts.items():
            here = np.flatnonzero(shard == number)
            place = function.numbers(hashes[here], marks[here])
            out[here] = (place >= 0) & (own_marks[place] == marks[here]) & (counts[place] > 1) & (first_docs[place] != docs[here])
        return out


def _without_lines(docs: DataFrame, is_later: Callable[..., np.ndarray], names: list[str]) -> DataFrame:
    """The columns `names` of `docs`, text without the lines that `is_later` picks, n_lines and n_dropped."""
    fields = [docs.schema[n] for n in names]
    text_at = names.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches):
            ids = _doc_ids(batch.column("doc_id"))
            texts = [(t.as_py() or "").encode().split(b"\n") for t in batch.column("text")]
            places = [(i, k, key) for i, lines in enumerate(texts) for k, line in enumerate(lines) if (key := line_key(line)) is not None]
            hashes, marks = _hashes([key for _, _, key in places])
            doomed = is_later(batch, hashes, marks, np.array([i for i, _, _ in places], np.int64), ids)
            dropped = np.zeros(len(texts), np.int64)
            n_lines = pa.array([len(lines) for lines in texts], pa.int64())
            for p in np.flatnonzero(doomed):
                i, k, _ = places[p]
                texts[i][k] = None
                dropped[i] += 1
            columns = [batch.column(n) for n in names]
            columns[text_at] = pa.array([b"\n".join(x for x in lines if x is not None).decode() for lines in texts], pa.string())
            yield pa.RecordBatch.from_arrays([*columns, n_lines, pa.array(dropped)], names=[*names, "n_lines", "n_dropped"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return docs.mapInArrow(rewrite, f"{schema}, n_lines bigint, n_dropped bigint")


def drop_repeated_lines(docs: DataFrame, max_index_bytes: int = MAX_INDEX_BYTES) -> DataFrame:
    """`docs` (doc_id and text among its columns) without the lines that an earlier document has.

    Lines are equal if their keys are; keys under `MIN_CHARS` characters never
    count. Adds n_lines (before dropping) and n_dropped, replacing columns of
    these names.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    docs = docs.select(*[F.col("text").cast("string").alias("text") if c == "text" else F.col(f"`{c}`") for c in names])
    repeated = repeated_lines(docs).checkpoint()
    n = repeated.count()
    if n * KEY_BYTES <= max_index_bytes:
        shards = max(1, n // SHARD_KEYS)
        built = repeated.withColumn("shard", F.pmod("hash", F.lit(shards)).cast("int")).groupBy("shard").applyInArrow(_build_shard, SHARD)
        rows = docs.sparkSession.sparkContext.broadcast([r.asDict() for r in built.collect()])
        loaded: list[LineIndex] = []

        def look_up(batch, hashes, marks, owners, ids):
            if not loaded:
                loaded.append(LineIndex(rows.value, shards))
            return loaded[0].is_later(hashes, marks, ids[owners])

        return _without_lines(docs, look_up, names)
    held = docs.select("doc_id", "text").mapInArrow(_hash_lines, HASHED)
    later = held.join(repeated, ["hash", "mark"]).where("doc > first_doc").groupBy("doc").agg(F.collect_set(F.struct("hash", "mark")).alias("later"))
    own = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    marked = docs.select(F.struct("*").alias("row"), own.alias("doc")).join(later, "doc", "left").select("row.*", F.col("later").alias("_later"))

    def listed(batch, hashes, marks, owners, ids):
        later = [{(k["hash"], k["mark"]) for k in ks or ()} for ks in batch.column(batch.num_columns - 1).to_pylist()]
        return np.array([(h, m) in later[i] for h, m, i in zip(hashes.view(np.int64).tolist(), marks.tolist(), owners, strict=True)], bool)

    return _without_lines(marked, listed, names)

"""Benchmark decontamination: find test questions and answers inside documents.

Every word of the benchmark becomes one character of a private alphabet, and
all windows of consecutive item words go into one Aho-Corasick automaton. A
document is read once: its words are spelled in the same alphabet (a word
unknown to the benchmark is one fixed character) and the automaton reports
every window in it. As one character is one word, match positions are word
positions, which map back to offsets in the original text.

An automaton holds a bounded number of benchmark words. A larger benchmark is
split into portions, and the documents pass once for each, so memory stays
bounded whatever the benchmark's size.

Defined cases: null and word-free texts have no words and match nothing;
repeated documents each get a row; items with the same text are all reported; an
item without id is searched for but has no id to report;
columns other than the id and the text are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Benchmark words in one automaton: about ten states a word, so some 100 MB in each Python worker.
AUTOMATON_WORDS = 200_000

#: A-Z in lower case; other ASCII characters that are neither letters nor digits become blanks.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
UNKNOWN = "\x00"

FOUND = "array<struct<first:int,last:int,item:bigint>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode().translate(FOLD).split()


def _letter(n: int) -> str:
    """The n-th character of the private alphabet, which leaves out the surrogates."""
    return chr(n + 1 if n < 0xD7FF else n + 0x801)


def build_automaton(items: list[tuple[int, str | None]], window: int) -> tuple[dict[bytes, str], ahocorasick.Automaton | None]:
    """The benchmark's alphabet and the automaton of its windows, each with its length and item ids."""
    alphabet: dict[bytes, str] = {}
    owners: dict[str, set[int]] = {}
    for item, text in items:
        spelled = "".join(alphabet.setdefault(w, _letter(len(alphabet))) for w in words_of(text))
        for i in range(max(1, len(spelled) - window + 1) if spelled else 0):
            owners.setdefault(spelled[i : i + window], set()).add(item)
    if not owners:
        return alphabet, None
    machine = ahocorasick.Automaton()
    for key, ids in owners.items():
        machine.add_word(key, (len(key), tuple(ids)))
    machine.make_automaton()
    return alphabet, machine


def _runs(spelled: str, machine: ahocorasick.Automaton) -> list[dict]:
    """Word ranges covered by windows of each item, overlapping and touching windows merged."""
    open_runs: dict[int, list[int]] = {}
    done = []
    for last, (size, ids) in machine.iter(spelled):
        for item in ids:
            run = open_runs.get(item)
            if run and last - size + 1 <= run[1] + 1:
                run[0], run[1] = min(run[0], last - size + 1), last
            else:
                if run:
                    done.append((*run, item))
                open_runs[item] = [last - size + 1, last]
    done += [(*run, item) for item, run in open_runs.items()]
    return [{"first": a, "last": b, "item": item} for a, b, item in done]


def _scan(docs: DataFrame, items: list[tuple[int, str | None]], window: int) -> DataFrame:
    """`docs` (doc_id, text, found) with the matches of `items` added to `found`."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet, machine = build_automaton(items, window)
        for batch in batches:
            found = batch.column("found").to_pylist()
            if machine:
                for i, text in enumerate(batch.column("text")):
                    found[i] += _runs("".join([alphabet.get(w, UNKNOWN) for w in words_of(text.as_py())]), machine)
            yield batch.set_column(2, batch.schema.field("found"), pa.array(found, batch.schema.field("found").type))

    return docs.mapInArrow(scan, docs.schema)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {"n_words": [], "n_hit": [], "items": [], "spans": []}
        for text, found in zip(batch.column("text"), batch.column("found").to_pylist(), strict=True):
            text = text.as_py() or ""
            folded = text.encode().translate(FOLD)
            rows["n_words"].append(len(folded.split()))
            merged: list[list[int]] = []
            for a, b in sorted((f["first"], f["last"]) for f in found):
                if merged and a <= merged[-1][1] + 1:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            rows["n_hit"].append(sum(b - a + 1 for a, b in merged))
            rows["items"].append(sorted({f["item"] for f in found} - {None}))
            rows["spans"].append(_original_offsets(text, folded, merged) if merged else [])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(rows["n_words"], pa.int64()),
                pa.array(rows["n_hit"], pa.int64()),
                pa.array(rows["items"], pa.list_(pa.int64())),
                pa.array(rows["spans"], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ],
            names=["doc_id", "n_words", "n_hit", "items", "spans"],
        )


def _original_offsets(text: str, folded: bytes, runs: list[list[int]]) -> list[dict]:
    """Character offsets in `text` of word ranges."""
    inside = np.frombuffer(b" " + folded + b" ", np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    raw = np.frombuffer(text.encode(), np.uint8)
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])  # characters begun before each byte
    return [{"start": int(chars[starts[a]]), "end": int(chars[ends[b]])} for a, b in runs]


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """One row per document of `docs` (doc_id, text) with what it shares with `benchmark` (item_id, text).

    A match is `window` consecutive words of an item; an item of fewer words
    matches as a whole. Returns doc_id, n_words, n_hit (words inside matches),
    items (matching item ids, ascending) and spans (matched stretches as
    character offsets in the original text).
    """
    bench = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    most_words = bench.agg(F.sum(F.octet_length("text"))).first()[0] or 0  # a word and its blank take two bytes at least
    portions = max(1, math.ceil(most_words / 2 / automaton_words))
    found = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.lit(None).cast(FOUND).alias("found"))
    found = found.withColumn("found", F.coalesce("found", F.array().cast(FOUND)))
    for k in range(portions):
        part = bench.where(F.pmod(F.xxhash64("text"), F.lit(portions)) == k) if portions > 1 else bench
        found = _scan(found, [tuple(r) for r in part.collect()], window)
        if portions > 1:
            found = found.checkpoint()  # else all automata would be alive in the same task
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(
        _summarise, f"doc_id {id_type}, n_words bigint, n_hit bigint, items array<bigint>, spans array<struct<start:bigint,end:bigint>>"
    )


def leak_digests(leaks: DataFrame) -> DataFrame:
    """Per document: word counts, matching items with a digest of their ids, and the verdict."""
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return leaks.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items", "spans"
    )

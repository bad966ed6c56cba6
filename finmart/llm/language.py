"""Language identification by n-gram filters that answer for all languages at once.

Training counts byte n-grams of words per language and keeps those that make up
a noticeable share of a language's text. They go into bit-sliced Bloom filters:
one table whose slots hold a bit for each language, so ANDing an n-gram's slots
gives every language containing it. A text's n-grams are looked up, the bits
counted per language, the counts corrected for each filter's false positives,
and the highest share of known n-grams decides.

Defined cases: a null text and one without any letter give `und` with score 0,
as does every text when there was nothing to learn from; a text whose n-grams
no language knows gets the first language with score 0; ties go to the first
language in alphabetical order. Whole texts count, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Different labelled texts learned from, for each language.
TRAINING_DOCUMENTS = 2_000
GRAM_SIZES = (3, 4)
#: Least share of a language's n-grams that one n-gram must make up: at most 50,000 of them for a language.
MIN_SHARE = 2e-5
#: An n-gram belongs to a language if it is at least this often as frequent there as in the language where it is most frequent.
MIN_RATIO = 0.1
#: Odd multipliers of the two hash functions.
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Texts with this score are in a known language without a closer look.
CLEAR_SCORE = 0.3
#: Bytes of text in one vectorised step.
STEP = 1 << 20

#: Lower-cased ASCII letters and all non-ASCII bytes; the rest becomes blanks.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


@dataclass(frozen=True)
class LanguageFilters:
    """`slots[i]` holds the languages' bits of slot i, 64 languages to a column."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positives: tuple[float, ...]


def grams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the n-grams packed into integers, and the text each lies in.

    A word counts with a blank on both sides; no n-gram spans two words.
    """
    folded = [b" " + t.translate(LETTERS) + b" " for t in texts]
    data = np.frombuffer(b"".join(folded), np.uint8)
    owner = np.repeat(np.arange(len(folded)), [len(t) for t in folded])
    wide, blank = data.astype(np.uint64), data == 32
    for n in GRAM_SIZES:
        size = max(0, len(data) - n + 1)
        key, inner = np.zeros(size, np.uint64), np.zeros(size, bool)
        for i in range(n):
            key |= wide[i : i + size] << np.uint64(8 * i)
            if 0 < i < n - 1:
                inner |= blank[i : i + size]
        keep = ~inner
        yield key[keep] | np.uint64(n << 56), owner[:size][keep]


def _steps(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about `STEP` bytes together, with the number of the first."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= STEP or i == len(texts) - 1:
            yield start, texts[start : i + 1]
            start, size = i + 1, 0


def _bytes(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        texts = _bytes(batch.column("text"))
        for lang in sorted(set(langs)):
            for _, some in _steps([texts[i] for i in np.flatnonzero(langs == lang)]):
                for keys, _ in grams(some):
                    found, count = np.unique(keys, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(count, pa.int64())], names=["lang", "gram", "n"]
                    )


def _slots_of(keys: np.ndarray, size: int) -> list[np.ndarray]:
    shift = np.uint64(64 - (size.bit_length() - 1))
    return [(keys * np.uint64(p)) >> shift for p in PROBES]


def training_sample(labelled: DataFrame, documents: int) -> tuple[tuple[str, ...], DataFrame]:
    """The languages of `labelled`, and about `documents` different texts of each at most, all if there are fewer.

    Copies count once: the texts are picked by their hash, so all copies of one are in or out together.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    rows = rows.withColumn("hash", F.xxhash64("text"))
    totals = {r["lang"]: r["count"] for r in rows.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not totals:
        return (), rows.select("text", "lang")
    share = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, documents / n))])
    dice = F.pmod("hash", F.lit(1_000_000)) / 1_000_000
    return tuple(sorted(totals)), rows.where(dice < share[F.col("lang")]).dropDuplicates(["lang", "hash"]).select("text", "lang")


def train_filters(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageFilters:
    """Filters learned from `labelled` (text, lang), from about `documents` different texts of each language at most.

    The texts are picked by their hash, so the choice is the same on every run.
    Rows without a text or language are left out.
    """
    languages, sample = training_sample(labelled, documents)
    if not languages:
        return LanguageFilters((), np.zeros((1, 1), np.uint64), ())
    counts = sample.mapInArrow(_count_grams, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist()
    try:
        sums = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
        if not sums:
            return LanguageFilters(languages, np.zeros((1, -(-len(languages) // 64)), np.uint64), (0.0,) * len(languages))
        total = F.create_map(*[F.lit(x) for lang, n in sums.items() for x in (lang, float(n))])
        shares = counts.withColumn("share", F.col("n") / total[F.col("lang")]).where(F.col("share") >= MIN_SHARE)
        top = F.max("share").over(Window.partitionBy("gram"))
        kept = shares.withColumn("top", top).where(F.col("share") >= MIN_RATIO * F.col("top")).select("lang", "gram").toPandas()
    finally:
        counts.unpersist()
    most = int(kept.groupby("lang").size().max())
    size = 1 << max(10, (16 * most - 1).bit_length())
    slots = np.zeros((size, -(-len(languages) // 64)), np.uint64)
    for i, lang in enumerate(languages):
        for slot in _slots_of(kept.loc[kept["lang"] == lang, "gram"].to_numpy(np.int64).view(np.uint64), size):
            slots[slot, i // 64] |= np.uint64(1 << i % 64)
    filled = [float(((slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean()) for i in range(len(languages))]
    return LanguageFilters(languages, slots, tuple(f ** len(PROBES) for f in filled))


def _lookup(keys: np.ndarray, filters: LanguageFilters) -> np.ndarray:
    """The bits of the languages whose filters report each n-gram."""
    first, *others = _slots_of(keys, len(filters.slots))
    bits = filters.slots[first]
    for slot in others:
        bits &= filters.slots[slot]
    return bits


def scores(texts: list[bytes], filters: LanguageFilters) -> np.ndarray:
    """Share of each text's n-grams that each language knows, corrected for false positives."""
    hits, total = np.zeros((len(texts), len(filters.languages))), np.zeros(len(texts))
    for keys, owner in grams(texts):
        bits = _lookup(keys, filters)
        total += np.bincount(owner, minlength=len(texts))
        for i in range(len(filters.languages)):
            known = (bits[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
            hits[:, i] += np.bincount(owner, known, len(texts))
    wrong = np.array(filters.false_positives)
    return np.clip((hits / np.maximum(total, 1)[:, None] - wrong) / (1 - wrong + 1e-12), 0, 1)


def is_known(text: bytes, filters: LanguageFilters) -> bool:
    """Whether some language knows more of a text's different n-grams than false positives explain (four standard deviations)."""
    keys = np.concatenate([np.unique(k) for k, _ in grams([text])])
    bits = _lookup(keys, filters)
    hits = np.array([((bits[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).sum() for i in range(len(filters.languages))], float)
    chance = len(keys) * np.array(filters.false_positives)
    return bool((hits > chance + 4 * np.sqrt(chance)).any())


def _has_letter(text: bytes) -> bool:
    return any(97 <= c <= 122 for c in text[:64].translate(LETTERS)) or any(c.isalpha() for c in text.decode())


def identify_languages(docs: DataFrame, filters: LanguageFilters, only_known: bool = False) -> DataFrame:
    """All columns of `docs` (text among them) followed by lang_pred and score; these two replace columns of the same name.

    With `only_known`, a text whose n-grams no language knows gives `und` too.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    names = [f.name for f in kept]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _bytes(batch.column("text"))
            best, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for start, some in _steps(texts) if filters.languages else ():
                share = scores(some, filters)
                for i, (k, text) in enumerate(zip(share.argmax(1), some, strict=True), start):
                    if _has_letter(text) and (not only_known or share[i - start, k] >= CLEAR_SCORE or is_known(text, filters)):
                        best[i], score[i] = filters.languages[k], share[i - start, k]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(best, pa.string()), pa.array(score)], names=[*names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(*[f"`{n}`" for n in names]).mapInArrow(identify, f"{schema}, lang_pred string, score double")

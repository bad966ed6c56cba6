"""Groups spelling variants: words that differ by one letter, and the far more frequent word each belongs to.

Words are indexed by bit sets, one for each position and letter, with a bit for
every word that has the letter there. Following a word letter by letter, ANDs of
these sets keep track of all words at once: those without a difference so far, and
those with one, for which later letters are looked up in the same position (a
replaced letter) or a shifted one (a letter more or less).

Two words that differ by one letter share the first or the last half of the shorter
one. Each word therefore goes only to the rooms of its halves, and a room compares
all its words. Very common halves are split: a room then indexes a part of the
words and looks up all of them.

Defined cases: a null text has no words; a table without words gives an empty
result; the length of a text or word is not limited.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LETTERS = 7
MIN_OCCURRENCES = 2
#: A word is a variant of a near one that is at least this often as frequent.
VARIANT_RATIO = 10
#: Words of a room, as far as possible.
ROOM = 1 << 16
#: Comparisons made in one step, in 64-bit words of the bit sets.
STEP = 1 << 18
#: Different words that a task counts before it hands them on.
COUNTED = 1 << 19

#: Runs of letters that are long enough; a run of Latin-1 letters never ends inside one.
LETTERS = re.compile(f"[A-Za-zÀ-ÿ]{{{MIN_LETTERS},}}")
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def count_words(docs: DataFrame) -> DataFrame:
    """word and n (occurrences) of the texts of `docs`, lower-cased from A to Z."""

    def flush(words: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                words.update(LETTERS.findall((text.as_py() or b"").translate(LOWER).decode()))
                if len(words) > COUNTED:
                    yield flush(words)
                    words = Counter()
        yield flush(words)

    texts = docs.select(F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """Bit sets of words by position and letter."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words])
        self.width = -(-len(words) // 64)
        letters = np.zeros((len(words), self.lengths.max(initial=0)), np.uint32)
        for row, word in zip(letters, words, strict=True):
            row[: len(word)] = np.frombuffer(word.encode("utf-32-le"), np.uint32)
        self.letters = letters

    def bits(self, members: np.ndarray) -> np.ndarray:
        """Rows of booleans, one for each word, as bit sets."""
        packed = np.zeros((*members.shape[:-1], self.width * 8), np.uint8)
        packed[..., : -(-members.shape[-1] // 8)] = np.packbits(members, axis=-1, bitorder="little")
        return packed.view(np.uint64)

    def having(self, at: int, letters: np.ndarray) -> np.ndarray:
        """For each letter, the words that have it at position `at`."""
        if not 0 <= at < self.letters.shape[1]:
            return np.zeros((len(letters), self.width), np.uint64)
        known, which = np.unique(letters, return_inverse=True)
        return self.bits(self.letters[:, at] == known[:, None])[which]

    def near(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The indexed words one difference away from each of `words` (letters, all of one length).

        Of two such words the shorter one has `size` letters. First those that share
        the first half of these letters, then the others.
        """
        exact = np.repeat(self.bits(np.ones(len(self.lengths), bool))[None], len(words), 0)
        replaced, longer, shorter = (np.zeros_like(exact) for _ in range(3))
        for i, letter in enumerate(words.T):
            if i == size // 2:
                same_start = exact
            here = self.having(i, letter)
            longer = (longer | exact) & self.having(i + 1, letter)
            shorter = shorter & self.having(i - 1, letter) | exact
            replaced = replaced & here | exact & ~here
            exact = exact & here
        one_less, as_long, one_more = (self.bits(self.lengths == words.shape[1] + d) for d in (-1, 0, 1))
        found = shorter & one_less if words.shape[1] > size else replaced & as_long | (longer | exact) & one_more
        return found & same_start, found & ~same_start


def _letters(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _compare(rooms: pd.DataFrame) -> pd.DataFrame:
    """How many words of a room are near each one, and which of them is most frequent."""
    found = [pd.DataFrame({"word": [], "n_near": [], "form": [], "form_n": []}).astype({"word": str, "n_near": "int64", "form": str, "form_n": "int64"})]
    for (size, start), some in rooms.groupby(["size", "start"]):
        own = some[some["indexed"]].sort_values(["n", "word"], ascending=[False, True])  # so the first bit is the best word's
        if own.empty:
            continue
        index, names, counts = PositionIndex(own["word"].tolist()), own["word"].to_numpy(), own["n"].to_numpy()
        for _, asked in some.groupby(some["word"].str.len()):
            words = asked["word"].tolist()
            step = max(1, STEP // index.width)
            for part in (words[i : i + step] for i in range(0, len(words), step)):
                near = index.near(_letters(part), size)[0 if start else 1]
                hit = np.flatnonzero(near.any(1))
                near = near[hit]
                first = (near != 0).argmax(1)
                bits = near[np.arange(len(near)), first]
                best = first * 64 + np.bitwise_count((bits & -bits) - np.uint64(1))
                found.append(pd.DataFrame({"word": np.array(part, object)[hit], "n_near": np.bitwise_count(near).sum(1, dtype=np.int64), "form": names[best], "form_n": counts[best]}))
    return pd.concat(found)


def _rooms(words: DataFrame) -> DataFrame:
    """Each word in the rooms of its halves: as one of a pair's shorter or equal words, and as the longer one."""
    length = F.length("word")
    halves = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("start"))
    half = F.floor(F.col("size") / 2).cast("int")
    shared = F.when(F.col("start"), F.left("word", half)).otherwise(F.right("word", F.col("size") - half))
    n_rooms = max(1, 8 * words.count() // ROOM)
    placed = halves.select("*", F.pmod(F.xxhash64("size", "start", shared), F.lit(n_rooms)).alias("room"))
    parts = placed.groupBy("room").agg(F.greatest(F.lit(1), F.floor(F.count("*") / ROOM)).alias("parts"))
    spread = placed.join(parts, "room").select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    return spread.withColumn("indexed", F.pmod(F.xxhash64("word"), "parts") == F.col("part"))


def _follow(forms: DataFrame) -> DataFrame:
    """word and root: where a chain of forms (word, form) ends. Each round doubles the steps taken."""
    ends = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if ahead.where("moved").isEmpty():
            return ends
        ends = ahead.select("word", "root")


def group_variants(words: DataFrame) -> DataFrame:
    """For each word of `words` (word, n): form, root, n, n_near and form_n.

    n_near counts the words one inserted, deleted or replaced letter away. The most
    frequent of them (the first in code-point order if several are) is the word's
    form if it is `VARIANT_RATIO` times as frequent; form_n is its n. root is where
    the forms lead in the end, the word itself if it has none.
    """
    words = words.select("word", "n").checkpoint()
    near = _rooms(words).groupBy("room", "part").applyInPandas(_compare, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    both = near.withColumn("n", F.lit(None).cast("bigint")).unionByName(words.select("word", "n", F.lit(0).alias("n_near")), allowMissingColumns=True)
    found = both.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    is_variant = -F.col("best.less") >= VARIANT_RATIO * F.col("n")
    found = found.select("word", "n", "n_near", F.when(is_variant, F.col("best.form")).alias("form"), F.when(is_variant, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

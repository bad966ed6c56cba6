"""Join of similar documents: exact Jaccard similarity of word n-grams, by a matrix of token blocks and groups.

A document's set of shingles is dealt into blocks by hash, more blocks than two
similar sets can differ in, so that similar sets have several equal blocks. Whole
blocks rather than single shingles are the matrix's tokens: common phrases then
don't bring unrelated documents together.

1. Equal sets become one set. Sets that have too few blocks in common with others
   to be similar to any are done.
2. The others form groups around the first set of the blocks that they share most;
   large groups are cut into portions of bounded size. Each portion is compared within
   itself and with its group's first set, which completes most families of copies.
3. The matrix has the union of each portion's blocks. It bounds what a member of one
   portion can share with one of another: too few blocks, and no pair can be similar.
   Only portions that qualify, and aren't linked already, are opened and compared.

All comparisons count shared shingles exactly. Families of copies are never
expanded into pairs.

Defined cases: a text with fewer words than a shingle is one shingle; null and
word-free texts have an empty set and link with nothing; repeated rows and rows
with the same doc_id are compared like others; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components

#: Blocks for each shingle in which two similar sets can differ.
SPARE_BLOCKS = 1.25
#: Sizes of sets that share a number of blocks reach from one power of this to the next.
SIZE_STEP = 1.5
#: Shingles of all sets in a portion of a group together, about: what one task holds and compares at once.
PORTION_SHINGLES = 250_000
#: Sets in a portion, about: a task compares all of them by a matrix of sets x sets.
PORTION_SETS = 2_500
#: Rows (sets) and columns (shingles) that are counted at once.
ROWS, COLUMNS = 512, 1024


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Ascending distinct hashes of `words` consecutive words; A-Z count as lower case, ASCII blanks separate words."""
    found = (text or "").encode().lower().split()  # of bytes, both change or split ASCII alone
    if not found:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    n = max(1, len(found) - words + 1)
    joined = np.zeros(n, np.uint64)
    for i in range(min(words, len(found))):
        joined = mix(joined + each[i : i + n] + np.uint64(i + 1))
    return np.unique(joined)


def set_id(tokens: np.ndarray) -> int:
    """One number for a whole set, the same for equal sets."""
    return int(mix(tokens).sum(dtype=np.uint64).view(np.int64))


def _size_class(size: float) -> int:
    return int(np.floor(np.log(max(1, size)) / np.log(SIZE_STEP) + 1e-9))


def blocks(tokens: np.ndarray, similarity: Fraction) -> Iterator[tuple[np.ndarray, int]]:
    """Hashes of a set's blocks, and how many of them any similar set has too.

    Two sets are compared by the blocks of the larger one's size class, so a set
    is dealt out for its own class and, if larger similar sets can fall there,
    for the next. Empty blocks are left out; the count allows for that.
    """
    mixed = mix(tokens + np.uint64(0x632BE59BD9B4E019))
    for size_class in range(_size_class(len(tokens)), _size_class(float(len(tokens) / similarity)) + 1):
        largest = int(SIZE_STEP ** (size_class + 1) + 1)
        differ = int((1 - similarity) / (1 + similarity) * min(2 * largest, len(tokens) + int(len(tokens) / similarity) + 1))
        most = int((1 - similarity) / (1 + similarity) * 2 * largest)
        n = int(SPARE_BLOCKS * most) + 3
        block = mixed % np.uint64(n)
        order = np.argsort(block, kind="stable")
        starts = np.flatnonzero(np.diff(block[order], prepend=np.uint64(n)))
        sums = np.add.reduceat(mix(tokens[order] ^ np.uint64(size_class + 1)), starts)
        own = mix(sums + block[order][starts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size_class))
        need = len(own) - differ
        if need < 1:  # all the blocks that a similar set must share may be empty ones
            own, need = np.append(own, np.uint64(size_class)), 1
        yield own, need


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, number of shingles and set id (null if empty) of each row."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = [], []
            for text in batch.column("text"):
                tokens = shingles(text.as_py(), words)
                sizes.append(len(tokens))
                ids.append(set_id(tokens) if len(tokens) else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())], names=["doc_id", "n_shingles", "set"])

    return docs.mapInArrow(summarise, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, set bigint")


def _cells(docs: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """Each set's blocks; copies within a batch count once."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for some in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                found, sets, needs = [], [], []
                for text in some.column("text"):
                    tokens = shingles(text.as_py(), words)
                    if not len(tokens) or (own := set_id(tokens)) in seen:
                        continue
                    seen.add(own)
                    for hashes, need in blocks(tokens, similarity):
                        found.append(hashes)
                        sets.append(np.full(len(hashes), own))
                        needs.append(np.full(len(hashes), need, np.int32))
                if found:
                    arrays = [np.concatenate(found).view(np.int64), np.concatenate(sets), np.concatenate(needs)]
                    yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["block", "set", "need"])

    return docs.select("text").mapInArrow(deal, "block bigint, set bigint, need int")


def _tokens(docs: DataFrame, words: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                sets = [shingles(t.as_py(), words) for t in some.column("text")]
                yield pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["set", "tokens"])

    return docs.select("text").mapInArrow(read, "set bigint, tokens binary")


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], similarity: Fraction) -> list[tuple[int, int]]:
    """Links between similar `sets` that connect what all links connect, at most one fewer than the sets."""
    sizes = np.array([len(s) for s in sets])
    tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(tokens, return_inverse=True, return_counts=True)
    several = count > 1
    column, owners = (np.cumsum(several) - 1)[column[several[column]]], owners[several[column]]
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    alike = np.zeros((len(sets), -(-len(sets) // 8)), np.uint8)  # a bit for each pair; the counts exist for some rows at a time
    for i in range(0, len(sets), ROWS):
        shared = np.zeros((len(sets[i : i + ROWS]), len(sets)), np.float32)
        for start in range(0, int(several.sum()), COLUMNS):
            here = slice(*np.searchsorted(column, (start, start + COLUMNS)))
            held = np.zeros((len(sets), COLUMNS), np.float32)
            held[owners[here], column[here] - start] = 1
            shared += held[i : i + ROWS] @ held.T
        shared = shared.astype(np.int64)
        alike[i : i + ROWS] = np.packbits(similarity.denominator * shared >= similarity.numerator * (sizes[i : i + ROWS, None] + sizes - shared), axis=1)
    links, left = [], np.ones(len(sets), bool)
    while left.any():
        reached = [int(np.argmax(left))]
        left[reached[0]] = False
        while reached:
            i = reached.pop()
            new = np.flatnonzero(np.unpackbits(alike[i], count=len(sets)).astype(bool) & left)
            left[new] = False
            links += [(int(ids[i]), int(ids[j])) for j in new]
            reached += new.tolist()
    return links


def _compare(rooms: DataFrame, tokens: DataFrame, similarity: Fraction) -> DataFrame:
    """Links (a, b) among the sets of each room (room_a, room_b, set)."""

    def compare(room: pa.Table) -> pa.Table:
        sets = [np.frombuffer(t.as_buffer(), np.uint64) for t in room.column("tokens")]
        links = spanning_links(room.column("set").to_numpy(), sets, similarity)
        return pa.table([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return rooms.join(tokens, "set").groupBy("room_a", "room_b").applyInArrow(compare, "a bigint, b bigint")


def in_portions(sizes: DataFrame) -> DataFrame:
    """The portion of each set (set, leader, n shingles), and as `n` the room it takes there: its shingles, or its part of the sets if that is more."""
    least = -(-PORTION_SHINGLES // PORTION_SETS)
    sizes = sizes.select("set", "leader", F.greatest("n", F.lit(least)).cast("long").alias("n"))
    portions = sizes.groupBy("leader").agg(F.ceil(F.sum("n") / PORTION_SHINGLES).alias("portions"))
    return sizes.join(portions, "leader").select("set", "leader", "n", F.xxhash64("leader", F.pmod(F.xxhash64("set"), "portions")).alias("portion"))


def similar_documents(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of `docs` (doc_id, text).

    Documents link if the Jaccard similarity of their sets of `words`-word shingles
    is at least `similarity`; component_id is the smallest doc_id reachable by links.
    """
    least = Fraction(similarity).limit_denominator(1000)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sets = _sets(docs, words).checkpoint()
    by_block = Window.partitionBy("block")
    cells = _cells(docs, words, least).withColumn("first", F.min("set").over(by_block)).withColumn("last", F.max("set").over(by_block))
    shared = cells.where("first < last").groupBy("block", "set").agg(F.min("need").alias("need"), F.min("first").alias("first"))
    # What the cells of a set have in common makes it a candidate; by far the most sets end here.
    by_set = Window.partitionBy("set")
    shared = shared.withColumn("n", F.count("*").over(by_set)).withColumn("need", F.min("need").over(by_set)).where("n >= need").drop("n").checkpoint()

    stars = shared.groupBy("set", "first").agg(F.count("*").alias("n"))
    leaders = stars.groupBy("set").agg(F.max_by("first", F.struct("n", F.bitwise_not("first"))).alias("leader"))
    sizes = sets.join(leaders, "set").groupBy("set", "leader").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")).checkpoint()
    placed = in_portions(sizes).checkpoint()
    tokens = _tokens(docs.join(sizes.select("doc_id"), "doc_id", "left_semi"), words).dropDuplicates(["set"]).checkpoint()

    room = lambda a, b, member: F.struct(F.col(a).alias("room_a"), F.col(b).alias("room_b"), F.col(member).alias("set"))
    inside = placed.select(F.explode(F.array(room("portion", "portion", "set"), room("portion", "portion", "leader"))).alias("r")).select("r.*").distinct()
    links = _compare(inside, tokens, least).checkpoint()

    found = connected_components(links).withColumnRenamed("node", "set")
    placed = placed.join(found, "set", "left").withColumn("component", F.coalesce("component", "set"))
    unions = shared.join(placed, "set").groupBy("block", "portion").agg(F.min("need").alias("need"))
    about = placed.groupBy("portion").agg(F.sum("n").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    a, b = (unions.select("block", F.col("portion").alias(x), F.col("need").alias(f"need_{x}")) for x in "ab")
    pairs = a.join(b, "block").where("a < b").groupBy("a", "b").agg(F.count("*").alias("n"), F.least(F.min("need_a"), F.min("need_b")).alias("need")).where("n >= need")
    for x in "ab":
        pairs = pairs.join(about.select(F.col("portion").alias(x), F.struct("size", F.col("portion").alias("id")).alias(f"about_{x}"), F.col("low").alias(f"low_{x}"), F.col("high").alias(f"high_{x}")), x)
    pairs = pairs.where("least(low_a, low_b) < greatest(high_a, high_b)")
    pairs = pairs.select(F.greatest("about_a", "about_b").alias("large"), F.least("about_a", "about_b").alias("small")).checkpoint()
    # A large portion meets its small ones together, as many at a time as a task can hold.
    rounds = pairs.groupBy("large").agg(F.ceil(F.sum("small.size") / PORTION_SHINGLES).alias("rounds"))
    met = pairs.join(rounds, "large").select(F.col("large.id").alias("room_a"), F.pmod(F.xxhash64("small.id"), "rounds").alias("room_b"), F.array("large.id", "small.id").alias("both"))
    across = met.select("room_a", "room_b", F.explode("both").alias("portion")).distinct().join(placed.select("portion", "set"), "portion").drop("portion")
    links = links.union(_compare(across, tokens, least))

    found = connected_components(links).withColumnRenamed("node", "set")
    joined = sets.join(found, "set", "left").withColumn("component", F.coalesce("component", "set")).checkpoint()
    smallest = joined.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return joined.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))

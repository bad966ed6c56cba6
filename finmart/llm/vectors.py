"""Near-duplicate vectors, found by a forest of random-projection trees.

Each tree splits the vectors at the median along a random direction, again and
again; vectors near a split go to both sides. Near-duplicates thus meet in a leaf of
some tree almost surely. Within a leaf all cosines are computed in double precision,
so no link is wrong. A pair that meets in several leaves counts in the first only.

The trees' upper splits are fitted on a bounded sample; every vector is then dealt
to its leaves. Vectors that are the same bit for bit are one point with a weight,
and a leaf of more than `ROOM` points is compared in portions, pair by pair of
portions, so no task holds more than that however many near copies there are.

Defined cases: vectors that are null, zero, of another length than most, or that
hold nulls, NaN or infinities link with nothing; rows with the same id are separate
vectors; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components

TREES = 8
#: Vectors that the trees' splits are fitted on.
SAMPLE = 20_000
#: A leaf is split until about this many vectors are expected in it, or `MIN_SAMPLE` of the sample are.
LEAF, MIN_SAMPLE = 1_000, 16
#: Vectors within this distance of a split, along its direction, go to both sides.
SPILL = 0.025
#: Points that one task compares with each other.
ROOM = 6_000
STEP = 1_024


@dataclass(frozen=True)
class Split:
    direction: np.ndarray
    middle: float
    low: Split | int
    high: Split | int


def grow(sample: np.ndarray, least: float, rng: np.random.Generator, leaves: Iterator[int]) -> Split | int:
    """A tree over `sample` whose leaves hold `least` of its vectors or fewer, unless these are too close to part."""
    for _ in range(3 if len(sample) > least else 0):
        direction = rng.standard_normal(sample.shape[1])
        direction /= np.linalg.norm(direction)
        along = sample @ direction
        middle = float(np.median(along))
        low, high = along <= middle + SPILL, along >= middle - SPILL
        if max(low.sum(), high.sum()) < 0.8 * len(sample):
            return Split(direction, middle, grow(sample[low], least, rng, leaves), grow(sample[high], least, rng, leaves))
    return next(leaves)


def leaves_of(tree: Split | int, vectors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Row numbers in each leaf that has any."""
    if not len(rows):
        return
    if isinstance(tree, int):
        yield rows, tree
        return
    along = vectors[rows] @ tree.direction
    yield from leaves_of(tree.low, vectors, rows[along <= tree.middle + SPILL])
    yield from leaves_of(tree.high, vectors, rows[along >= tree.middle - SPILL])


def unit_rows(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Usable vectors scaled to length 1 in double precision, and their row numbers."""
    rows, vectors = [], []
    for i, v in enumerate(column):
        if v.is_valid and len(v.values) == size and not v.values.null_count:
            vectors.append(v.values.to_numpy().astype(np.float64))
            rows.append(i)
    vectors = np.array(vectors).reshape(-1, size)
    with np.errstate(over="ignore", invalid="ignore"):
        vectors = vectors / np.maximum(np.abs(vectors).max(1, initial=0), 1e-300)[:, None]  # so that squares neither overflow nor vanish
        norms = np.linalg.norm(vectors, axis=1)
    good = np.isfinite(norms) & (norms > 0)
    return vectors[good] / norms[good][:, None], np.array(rows, int)[good]


def _met_before(lists: list[np.ndarray], leaf: int) -> np.ndarray:
    """Whether two rows share a leaf with a smaller number than `leaf`."""
    earlier = [x[x < leaf] for x in lists]
    owners = np.repeat(np.arange(len(lists)), [len(x) for x in earlier])
    _, column = np.unique(np.concatenate(earlier), return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    shared = np.zeros((len(lists), len(lists)), bool)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, STEP):
        here = slice(*np.searchsorted(column, (start, start + STEP)))
        held = np.zeros((len(lists), STEP), np.float32)
        held[owners[here], column[here] - start] = 1
        shared |= held @ held.T > 0
    return shared


def _compare(room: pa.Table, cosine: float) -> pa.Table:
    """Number of links that each point has in this room, and links that connect the same points as all do.

    Points of two portions are compared across only: each portion has a room of its own.
    """
    leaf, mixed = room.column("leaf")[0].as_py(), room.column("i")[0].as_py() != room.column("j")[0].as_py()
    points, weights = room.column("point").to_numpy(), room.column("weight").to_numpy()
    portion = room.column("portion").to_numpy()
    vectors = np.frombuffer(b"".join(v.as_py() for v in room.column("vector")), np.float64).reshape(len(points), -1)
    lists = [np.frombuffer(x.as_buffer(), np.int32) for x in room.column("leaves")]
    counts, links = np.zeros(len(points), np.int64), []
    for a in range(0, len(points), STEP):
        for b in range(a, len(points), STEP):
            near = vectors[a : a + STEP] @ vectors[b : b + STEP].T >= cosine
            if mixed:
                near &= portion[a : a + STEP, None] != portion[None, b : b + STEP]
            if a == b:
                near = np.triu(near, 1)
            x, y = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
            if not len(x):
                continue
            both = np.concatenate([x + a, y + b])
            near = near[np.ix_(x, y)]
            near &= ~_met_before([lists[i] for i in both], leaf)[: len(x), len(x) :]
            counts[x + a] += near @ weights[y + b]
            counts[y + b] += weights[x + a] @ near
            links += _forest(near, points[x + a], points[y + b])
    some = np.flatnonzero(counts)
    n = len(some)
    return pa.table(
        [pa.array([*points[some].tolist(), *(p for p, _ in links)], pa.int64()), pa.array([*[None] * n, *(q for _, q in links)], pa.int64()), pa.array([*counts[some].tolist(), *[0] * len(links)], pa.int64())],
        names=["point", "other", "n"],
    )


def _forest(near: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """Links of a two-sided graph that connect what all its links do, without most of the rest."""
    links, left_rows, left_columns = [], near.any(1), np.ones(len(columns), bool)
    for i in range(len(rows)):
        if not left_rows[i]:
            continue
        todo, left_rows[i] = [i], False
        while todo:
            i = todo.pop()
            for j in np.flatnonzero(near[i] & left_columns):
                left_columns[j] = False
                links.append((int(rows[i]), int(columns[j])))
                for k in np.flatnonzero(near[:, j] & left_rows):
                    left_rows[k] = False
                    links.append((int(rows[k]), int(columns[j])))
                    todo.append(int(k))
    return links


def near_duplicates(vectors: DataFrame, cosine: float = 0.95, trees: int = TREES, sample: int = SAMPLE) -> DataFrame:
    """vec_id, n_links, component_id and kept of each row of `vectors` (vec_id, embedding).

    Links join vectors with at least this cosine; component_id is the smallest
    vec_id reachable by links, whose vector alone is kept.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    sizes = rows.where("embedding is not null").groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = (sizes["size"], sizes["count"]) if sizes else (0, 0)

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, good = unit_rows(batch.column("embedding"), size)
            texts, points = [None] * len(batch), [None] * len(batch)
            for i, unit in zip(good, units, strict=True):
                texts[i] = unit.tobytes()
                points[i] = xxhash.xxh64_intdigest(texts[i]) - 2**63
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(points, pa.int64()), pa.array(texts, pa.binary())], names=["vec_id", "point", "vector"])

    scaled = rows.mapInArrow(scale, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, point bigint, vector binary").checkpoint()
    points = scaled.where("point is not null").groupBy("point").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"), F.first("vector").alias("vector")).checkpoint()
    chosen = points.where(F.pmod(F.xxhash64("point"), F.lit(1 << 20)) < F.lit(int(min(1.0, sample / max(1, total)) * (1 << 20)))).select("vector").collect()
    fitted = np.frombuffer(b"".join(r["vector"] for r in chosen), np.float64).reshape(len(chosen), -1) if chosen else np.zeros((0, max(1, size)))
    numbers, rng = iter(range(1 << 31)), np.random.default_rng(0)
    forest = [grow(fitted, max(MIN_SAMPLE, LEAF * len(fitted) / max(1, total)), rng, numbers) for _ in range(trees)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = np.frombuffer(b"".join(v.as_py() for v in batch.column("vector")), np.float64).reshape(len(batch), -1)
            found = [(r, leaf) for tree in forest for r, leaf in leaves_of(tree, units, np.arange(len(batch)))]
            row, leaf = np.concatenate([r for r, _ in found]), np.concatenate([np.full(len(r), x, np.int32) for r, x in found])
            order = np.lexsort((leaf, row))
            row, leaf = row[order], leaf[order]
            lists = [x.tobytes() for x in np.split(leaf, np.flatnonzero(np.diff(row)) + 1)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("point", "weight", "vector")] + [pa.array(lists, pa.binary()), pa.array([np.frombuffer(x, np.int32) for x in lists], pa.list_(pa.int32()))], names=["point", "weight", "vector", "leaves", "in"])

    dealt = points.select("point", "weight", "vector").mapInArrow(deal, "point bigint, weight bigint, vector binary, leaves binary, `in` array<int>")
    placed = dealt.select("point", "weight", "vector", "leaves", F.explode("in").alias("leaf"))
    parts = placed.groupBy("leaf").agg(F.ceil(F.count("*") / (ROOM / 2)).alias("parts"))
    portion = F.pmod(F.xxhash64("point"), F.col("parts"))
    rooms = placed.join(parts.where("parts > 2"), "leaf", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("portion", portion)
    rooms = rooms.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    rooms = rooms.select("point", "weight", "vector", "leaves", "leaf", "portion", F.least("portion", "with").alias("i"), F.greatest("portion", "with").alias("j"))
    found = rooms.groupBy("leaf", "i", "j").applyInArrow(lambda room: _compare(room, cosine), "point bigint, other bigint, n bigint").checkpoint()

    component = connected_components(found.where("other is not null").select("point", "other")).withColumnRenamed("node", "point")
    counts = found.groupBy("point").agg(F.sum("n").alias("n"))
    known = points.select("point", "vec_id", "weight").join(counts, "point", "left").join(component, "point", "left").withColumn("component", F.coalesce("component", "point")).checkpoint()
    least = known.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = known.join(least, "component").select("point", "component_id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    out = scaled.select("vec_id", "point").join(known, "point", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

"""A manifest of a dataset as a Merkle tree, and what becomes of its root when a record is changed.

Every record is a leaf. The leaves of each group (such as a source) are ordered and
hashed in runs of 16 until one node remains, and the groups' nodes are hashed likewise
into one root. Changing a record copies only its ancestors: the new version shares all
other nodes with the old tree.

A task holds one aligned block of 256 nodes, two levels of the tree. Blocks are
summed up level by level, so no group has to fit into a task, and the nodes beside
each block's path come back down the same way. A changed record's version grows
inside its block and goes on through the copies of the block's own ancestors.

Defined cases: an empty table gives an empty manifest; records with the same order
key are ordered by their leaves; a null group is a group of its own and comes first.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir

RUN = 16
#: Levels of the tree that one task builds at once.
LEVELS = 2
BLOCK = RUN**LEVELS

#: For each level from the leaf up: how many nodes of the run come before, and all its other nodes one after the other.
PATH = "array<struct<before:int,siblings:string>>"
DIGEST_CHARS = 64


def record_digest(columns: Sequence[Column]) -> Column:
    """Hash of a record: each value as its UTF-8 length, a colon and its text; null as a dash."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def digest(nodes: Sequence[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def height(n: int) -> int:
    """Levels of a block above its nodes, in a tree that has `n` nodes at that level."""
    levels = 0
    while n > 1 and levels < LEVELS:
        n, levels = -(-n // RUN), levels + 1
    return levels


def build(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes and all levels above them; the last one has a single node."""
    tree = [nodes]
    for _ in range(levels):
        tree.append([digest(tree[-1][i : i + RUN]) for i in range(0, len(tree[-1]), RUN)])
    return tree


def path_of(tree: list[list[str]], i: int) -> list[dict]:
    """What lies beside the way from node `i` to the top."""
    path = []
    for level in tree[:-1]:
        first = i - i % RUN
        path.append({"before": i - first, "siblings": "".join(level[first:i] + level[i + 1 : first + RUN])})
        i //= RUN
    return path


def copied_root(leaf: str, path: list[dict]) -> str:
    """Root of the version that has this leaf: its ancestors are made anew, all their other children are shared."""
    for step in path:
        cut = step["before"] * DIGEST_CHARS
        leaf = digest([step["siblings"][:cut], leaf, step["siblings"][cut:]])
    return leaf


def _top(table: pa.Table) -> pa.Table:
    """One block's nodes (tree, block, place, n, node) become a node of the next level."""
    rows = table.sort_by("place")
    n = rows["n"][0].as_py()
    top = build(rows["node"].to_pylist(), height(n))[-1][0]
    block = rows["block"][0].as_py()
    return pa.table({"tree": rows["tree"][:1], "block": [block // BLOCK], "place": [block], "n": [-(-n // BLOCK)], "node": [top]}, schema=rows.schema)


def _paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Each node of a block with its path to the root, given the path of the block itself."""
    rows = nodes.sort_by("place")
    tree = build(rows["node"].to_pylist(), height(rows["n"][0].as_py()))
    rest = above["path"][0].as_py()
    paths = pa.array([path_of(tree, i) + rest for i in range(len(rows))], pa.list_(pa.struct({"before": pa.int32(), "siblings": pa.string()})))
    return pa.table({"tree": rows["tree"], "place": rows["place"], "subroot": pa.array([above["subroot"][0].as_py()] * len(rows), pa.string()), "path": paths})


def _versions(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The paths of a block's leaves, and the root of the version that each leaf's change makes."""
    rows, paths = nodes.sort_by("place"), _paths(nodes, above)
    changed = rows["changed"].to_pylist()
    roots = [copied_root(leaf, path) for leaf, path in zip(changed, paths["path"].to_pylist(), strict=True)]
    return pa.table({"row": rows["row"], "subroot": paths["subroot"], "path": paths["path"], "version_root": pa.array(roots, pa.string())})


def with_places(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Rows with their block, place (from 0, in ascending order) and number within their tree.

    Rows are sorted over all tasks and stored; only each task's first place in
    each tree is worked out from counts.
    """
    keys = [tree, *order]
    path = new_work_dir(rows.sparkSession, "manifest")
    line = F.monotonically_increasing_id()
    placed = rows.withColumn("_same", line).repartitionByRange(*keys, "_same").sortWithinPartitions(*keys, "_same").drop("_same")
    placed.select("*", F.spark_partition_id().alias("_task"), line.alias("_line")).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path)
    runs = placed.groupBy(F.col(tree).alias("_tree"), F.col("_task").alias("_of")).agg(F.min("_line").alias("_first"), F.count("*").alias("_rows"))
    within = "over (partition by _tree order by _of rows between unbounded preceding and current row)"
    runs = runs.select("_tree", "_of", F.expr(f"sum(_rows) {within} - _rows - _first").alias("_shift"), F.expr("sum(_rows) over (partition by _tree)").alias("n"))
    joined = placed.join(runs, placed[tree].eqNullSafe(runs["_tree"]) & (F.col("_task") == F.col("_of")))
    place = F.col("_line") + F.col("_shift")
    return joined.select(*rows.columns, F.expr(f"(_line + _shift) div {BLOCK}").alias("block"), place.alias("place"), "n")


PATHS = f"tree string, place bigint, subroot string, path {PATH}"
NODES = "tree string, block bigint, place bigint, n bigint, node string"


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of nodes up to the level where each tree has a single block, and what remains of the trees."""
    levels = [nodes.select("tree", "block", "place", "n", "node")]
    while True:
        most = levels[-1].agg(F.max("n")).first()[0] or 0
        levels.append(levels[-1].groupBy("tree", "block").applyInArrow(_top, NODES).checkpoint())
        if most <= BLOCK:
            return levels


def _descend(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the nodes at the lowest of `levels`, from the `paths` of whole trees (as in `PATHS`)."""
    for level in reversed(levels):
        paths = level.groupBy("tree", "block").cogroup(paths.groupBy("tree", "place")).applyInArrow(_paths, PATHS)
    return paths


def manifest(records: DataFrame, tree: str, order: str, leaf: str, changed: str) -> DataFrame:
    """All columns of `records`, then subroot, root, path and version_root; these four replace columns of the same name.

    `tree` names the column of the groups, `order` the one that orders a group's
    records, `leaf` their hashes and `changed` the hashes after a change (or the
    same again). `path` is the proof of a record: what lies beside its way to the
    root. `version_root` is the root after that record's change alone.
    """
    new = ("subroot", "root", "path", "version_root")
    kept = records.select(*[c for c in records.columns if c not in new])
    rows = kept.select(F.struct("*").alias("row"), F.col(tree).cast("string").alias("tree"), F.col(order).alias("_order"), F.col(leaf).alias("node"), F.col(changed).alias("changed"))
    leaves = with_places(rows, "tree", ["_order", "node", "changed"])
    levels = _levels(leaves)
    subroots = levels.pop()
    groups = with_places(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node"), "tree", ["group"])
    upper = _levels(groups)
    root = upper.pop().select(F.col("node").alias("root"))
    start = F.lit(0).cast("bigint").alias("place")
    whole = root.select(F.lit("").alias("tree"), start, F.lit("").alias("subroot"), F.array().cast(PATH).alias("path"))
    ways = _descend(upper, whole).select("place", "path")
    tops = groups.join(ways, "place").select(F.col("group").alias("tree"), start, F.col("node").alias("subroot"), "path")
    blocks = _descend(levels[1:], tops)
    schema = f"row {leaves.schema['row'].dataType.simpleString()}, subroot string, path {PATH}, version_root string"
    versions = leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "place")).applyInArrow(_versions, schema)
    return versions.select("row.*", "subroot", root.scalar().alias("root"), "path", "version_root")

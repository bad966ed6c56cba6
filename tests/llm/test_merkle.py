"""The manifest against a tree built in plain Python from the rule alone."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from finmart.llm import merkle

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()
runs = lambda nodes: [nodes[i : i + 16] for i in range(0, len(nodes), 16)]


def fold(nodes, i, leaf):
    """Root of the nodes, the siblings of node i on its way up, and the root if node i were `leaf`."""
    siblings = ""
    while len(nodes) > 1:
        run, at = runs(nodes)[i // 16], i % 16
        siblings += "".join(run[:at] + run[at + 1 :])
        leaf = H(*run[:at], leaf, *run[at + 1 :])
        nodes, i = [H(*r) for r in runs(nodes)], i // 16
    return nodes[0], siblings, leaf


def expected(records):
    groups = defaultdict(list)
    for key, group, leaf, changed in sorted(records, key=lambda r: (r[0], r[2])):
        groups[group].append((key, leaf, changed))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = [fold([r[1] for r in groups[g]], 0, "")[0] for g in names]
    for g, name in enumerate(names):
        for i, (key, leaf, changed) in enumerate(groups[name]):
            subroot, below, node = fold([r[1] for r in groups[name]], i, changed)
            root, above, version = fold(subroots, g, node)
            yield key, name, leaf, subroot, root, below + above, version


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "a": 16, "é": 17, "z": 300}, {f"s{i}": 1 + i % 3 for i in range(40)} | {"hot": 4_500}])
def test_proofs_and_versions_follow_the_rule(spark, sizes):
    records, key = [], 0
    for group, n in sizes.items():
        for _ in range(n):
            key += 1
            records.append((key, group, H(str(key)), H("changed", str(key)) if key % 5 == 0 else H(str(key))))
    df = spark.createDataFrame(records, "id long, source string, leaf string, changed string").withColumn("path", F.lit("x")).repartition(5)
    out = merkle.manifest(df, "source", "id", "leaf", "changed")
    got = {(r["id"], r["source"], r["leaf"], r["subroot"], r["root"], "".join(s["siblings"] for s in r["path"]), r["version_root"]) for r in out.collect()}
    assert got == set(expected(records))


def test_repeated_records_and_an_empty_table(spark):
    twice = [(None, None, H("x"), H("x"))] * 20 + [(1, None, H("y"), H("z"))]
    df = spark.createDataFrame(twice, "id long, source string, leaf string, changed string")
    rows = merkle.manifest(df, "source", "id", "leaf", "changed").collect()
    assert len(rows) == 21 and len({r["root"] for r in rows}) == 1
    assert [r["id"] for r in rows if r["version_root"] != r["root"]] == [1]
    assert merkle.manifest(df.limit(0), "source", "id", "leaf", "changed").count() == 0


def test_records_differ_where_a_value_is_null_or_moves_to_another_column(spark):
    df = spark.createDataFrame([(None, "-"), ("-", None), ("ab", "c"), ("a", "bc"), ("é", ""), (None, None)], "a string, b string")
    found = [r[0] for r in df.select(merkle.record_digest([F.col("a"), F.col("b")])).collect()]
    assert found == [H("-1:-"), H("1:--"), H("2:ab1:c"), H("1:a2:bc"), H("2:é0:"), H("--")]

"""Plain statements of the rules that the operators must keep, over small lists."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

DOCUMENTS = "doc_id long, text string, n_words string, other string"


def documents(spark, rows):
    """Documents with two columns whose names some operators also use for their own."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCUMENTS)


def components(n, links):
    """The smallest member of each node's component."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def pairs(items, linked):
    return [(a, b) for a, b in combinations(range(len(items)), 2) if linked(items[a], items[b])]


def rows(df, *columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())

"""Repeated lines and passages, similar documents and near-duplicate vectors, against brute force."""

import random

import numpy as np
import pytest

from finmart.llm import lines, passages, similar, vectors
from finmart.llm.components import connected_components

from .helpers import components, documents, pairs, rows


def texts(seed, n):
    """Texts that share lines and stretches, with small changes, and a few odd ones."""
    dice = random.Random(seed)
    base = [" ".join(dice.choice(["Tree", "sea", "é", "on", "RUN", "x1", "a"]) for _ in range(dice.randrange(3, 60))) for _ in range(12)]
    out = []
    for _ in range(n):
        text = "\n".join(dice.choice(base) + dice.choice(["", " ", "\t"]) for _ in range(dice.randrange(1, 5)))
        for _ in range(dice.randrange(3)):
            k = dice.randrange(len(text))
            text = text[:k] + dice.choice("zQ ") + text[k + 1 :]
        out.append(text)
    return [*out, out[0], None, "", " \n ", "a", "ab " * 3000, "ab " * 3000]


@pytest.mark.parametrize("max_index_bytes", [lines.MAX_INDEX_BYTES, 0])
def test_repeated_lines(spark, max_index_bytes):
    docs = [*enumerate(texts(3, 60)), (5, "another row of document five"), (None, texts(3, 1)[0])]
    order = lambda i: lines.NO_ID if i is None else i
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()
    holders = {}
    for i, t in docs:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(order(i))
    expected = []
    for i, t in docs:
        every = (t or "").split("\n")
        kept = [x for x in every if len(holders.get(key(x), ())) < 2 or min(holders[key(x)]) == order(i)]
        expected.append((i, "\n".join(kept), len(every), len(every) - len(kept), "y"))
    out = lines.drop_repeated_lines(documents(spark, docs), max_index_bytes)
    assert rows(out, "doc_id", "text", "n_lines", "n_dropped", "other") == {e: expected.count(e) for e in expected}


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(0).integers(0, 1 << 63, 5000).astype(np.uint64)
    keys[1::2] = keys[::2]  # equal hashes that differ in their fingerprints
    marks = np.arange(5000, dtype=np.uint64)
    assert sorted(lines.PerfectHash.build(keys, marks).numbers(keys, marks)) == list(range(5000))


def test_repeated_passages(spark):
    docs = [*enumerate(texts(4, 40)), (None, texts(4, 1)[0])]
    seen, expected = {}, []
    for i, t in docs:  # in the order of doc_id, nulls last
        data = (t or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 99):
            if seen.setdefault(data[p : p + 100], (i, p)) != (i, p):
                gone[p : p + 100] = [True] * 100
        spans = sum(g and not before for before, g in zip([False, *gone], gone, strict=False))
        expected.append((i, len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone, strict=True) if not g)))
    assert sum(e[2] for e in expected) > 5000
    out = passages.drop_repeated_passages(documents(spark, docs)).collect()
    assert sorted(map(repr, ((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in out))) == sorted(map(repr, expected))


def test_equal_rows_are_one_document(spark):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(90))
    out = passages.drop_repeated_passages(documents(spark, [(1, text), (1, text), (2, text)])).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in out) == [(1, 0), (1, 0), (2, len(text))]


@pytest.mark.parametrize(("words", "similarity", "portion"), [(3, 0.9, 250_000), (2, 0.8, 250_000), (2, 0.8, 100)])
def test_similar_documents(spark, monkeypatch, words, similarity, portion):
    monkeypatch.setattr(similar, "PORTION_SHINGLES", portion)
    found = texts(5, 120)
    dice = random.Random(6)
    long = found[3].split() * 2
    for _ in range(40):  # a family of near copies
        copy = list(long)
        copy[dice.randrange(len(copy))] = str(dice.random())
        found.append(" ".join(copy))
    sets = []
    for t in found:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    linked = lambda a, b: a and b and len(a & b) >= similarity * len(a | b) - 1e-9
    root = components(len(sets), pairs(sets, linked))
    expected = {(i, len(s), root[i]): 1 for i, s in enumerate(sets)}
    out = similar.similar_documents(documents(spark, enumerate(found)), words, similarity)
    assert rows(out, "doc_id", "n_shingles", "component_id") == expected


def test_portions_of_short_texts_hold_few_sets(spark):
    sizes = spark.range(20_000).selectExpr("id as set", "0L as leader", "10L as n")
    portions = [r["count"] for r in similar.in_portions(sizes).groupBy("portion").count().collect()]
    assert sum(portions) == 20_000 and max(portions) < 1.2 * similar.PORTION_SETS


@pytest.mark.parametrize("room", [vectors.ROOM, 20])
def test_near_duplicate_vectors(spark, monkeypatch, room):
    monkeypatch.setattr(vectors, "ROOM", room)
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 16))
    some = [*base, *(base[0] + 0.02 * rng.standard_normal((50, 16))), *(3 * base[1:9]), *base[:5]]
    data = [v.tolist() for v in some] + [None, [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [1.0], [float("inf")] * 16, [1e300] * 16]
    usable = [None if v is None or len(v) != 16 or None in v or not np.isfinite(v).all() or not any(v) else np.array(v) / max(v, key=abs) for v in data]
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    signs = [None if u is None else u * np.sign(max(v, key=abs)) for u, v in zip(usable, data, strict=True)]
    links = pairs(signs, lambda a, b: a is not None and b is not None and cosine(a, b) >= 0.95)
    root = components(len(data), links)
    degree = [sum(i in pair for pair in links) for i in range(len(data))]
    out = vectors.near_duplicates(spark.createDataFrame([(i, v, 1) for i, v in enumerate(data)], "vec_id long, embedding array<double>, point int"))
    assert rows(out, "vec_id", "n_links", "component_id", "kept") == {(i, degree[i], root[i], root[i] == i): 1 for i in range(len(data))}


def test_components_of_chains_stars_and_clashing_names(spark):
    links = [(i, i + 1) for i in range(70)] + [(100, 200 + i) for i in range(50)] + [(-5, 300), (300, 300), (None, 1)]
    out = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "component long, other long")).collect()}
    assert out == {**dict.fromkeys(range(71), 0), 100: 100, **dict.fromkeys(range(200, 250), 100), -5: -5, 300: -5}


def test_empty_tables(spark):
    none = documents(spark, [])
    assert lines.drop_repeated_lines(none).count() == 0
    assert passages.drop_repeated_passages(none).count() == 0
    assert similar.similar_documents(none).count() == 0
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0

"""Spelling variants against comparing every two words."""

import random
from collections import Counter

from finmart.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words):
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 10 * words[w]}
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n, len(near[w]), words.get(form.get(w))


def check(spark, words):
    out = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert out.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(expected(words), key=str)


def test_variants_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(7, 10))): rng.choice([2, 3, 30, 300, 4_000]) for _ in range(900)}
    check(spark, words)


def test_chains_ties_repeated_letters_and_long_words(spark):
    chain = {"aaaaaaaaaa"[:i] + "b": 10**i for i in range(7, 10)}
    check(spark, chain | {"x" * 3000: 5, "x" * 3001: 50, "colours": 2, "coloura": 20, "colourb": 20, "alone": 1, "ÿÿÿÿÿÿÿ": 3, "ÿÿÿÿÿÿ÷": 30})


def test_split_rooms_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(spelling, "ROOM", 16)
    rng = random.Random(6)
    check(spark, {"common" + "".join(rng.choices("abcd", k=rng.randint(1, 4))): rng.choice([2, 50]) for _ in range(150)})


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Élégance! ÉLÉGANCE élégance", None, "", "short words only", "Another another_another ANOTHER1another" * 3, "x" * 100_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert got == Counter({"Élégance": 1, "ÉlÉgance": 1, "élégance": 1, "another": 11, "anotheranother": 2, "x" * 100_000: 1})


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0

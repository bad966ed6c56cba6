"""Scores of the language model: counts by plain Python, probabilities that add up, and better predictions of held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from finmart.llm import perplexity


def words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


def test_counts_and_base_score_follow_the_rule(spark):
    texts = ["The cat sat", "the CAT É é  ran\n", None, "", " \t", "dog " * 50, "the cat sat", "x" * 70_000 + " the"]
    rows = [(i // 2, t, i % 3 != 1, 7) for i, t in enumerate(texts)]
    out = perplexity.score_texts(spark.createDataFrame(rows, "doc_id long, text string, trained boolean, n_tokens int"))
    known = Counter(w for _, t, trained, _ in rows if trained for w in words(t))
    total, floor = sum(known.values()), sum(known.values()) + 0.5 * (len(known) + 1)
    want = [(i, trained, len(words(t)), sum(w in known for w in words(t)), total, round(sum(math.log10((known[w] + 0.5) / floor) for w in words(t)), 6)) for i, t, trained, _ in rows]
    got = [(r["doc_id"], r["trained"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in out.collect()]
    assert sorted(got) == sorted(want)


def test_parent_probabilities_add_up_and_every_pair_has_a_table(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["the", "a", "cat", "dog", "sat", "ran", "mat"], [9, 7, 3, 3, 2, 1, 1], k=30)) for _ in range(40)]
    model, totals = perplexity.train(spark.createDataFrame([(t.encode(),) for t in texts], "text binary"), 4)
    arrays = [perplexity._arrays(r["word"], r["context"], r["n"], r["tables"]) for r in model.collect()]
    word, context, n, tables = (np.concatenate(a) for a in zip(*arrays, strict=True))
    parent = {w: (tables[word == w].sum() - totals.parent_discount) / (perplexity.STRENGTH + totals.tables.sum()) for w in np.unique(word)}
    unseen = (perplexity.STRENGTH + totals.parent_discount * totals.words) / (perplexity.STRENGTH + totals.tables.sum())
    assert sum(parent.values()) + unseen == pytest.approx(1, abs=1e-4)
    assert ((tables >= 1) & (tables <= n)).all()


@pytest.mark.parametrize("customers", [2, 5, 12, 16])
def test_sweeps_reach_the_exact_number_of_tables(customers):
    """Words in one context each, against the exact distribution of their tables."""
    pairs, d, parent_d = 3000, 0.5, 0.4
    fill = np.zeros(perplexity.CONTEXTS)
    fill[7], fill[8] = 4000, 2000
    totals = perplexity.Totals(0, pairs, fill, fill, {}, d, parent_d)
    weight = (perplexity.STRENGTH + d * fill[7]) / (perplexity.STRENGTH + fill.sum())
    chance = np.zeros(400)  # of each number of tables, as customers come in one by one
    chance[1], t = 1, np.arange(400)
    for m in range(1, customers):
        chance = chance * (m - d * t) + np.append(0, (chance * weight * (t - parent_d))[:-1])
        chance /= chance.sum()
    words, context = np.arange(pairs, dtype=np.uint64), np.full(pairs, 7, np.uint16)
    tables = perplexity.seat(words, context, np.full(pairs, customers), totals, 5, sweeps=120)
    assert tables.mean() == pytest.approx((chance * t).sum(), rel=0.03)


def test_all_customers_of_a_frequent_word_get_up():
    """One word: 50,000 customers in one context, few in two others, and one in each of 2,000 more."""
    tables = np.zeros(perplexity.CONTEXTS)
    tables[0] = 1000
    n = np.array([50_000, 40, 3, *[1] * 2000])
    seats = perplexity.Seats(np.random.default_rng(2), np.zeros(len(n), np.uint64), np.arange(len(n)).astype(np.uint16), n, perplexity.Totals(0, 1, tables, tables, {}, 0.5, 0.4))
    for _ in range(5):
        seats.sweep()
        assert np.bincount(seats.owner, seats.size).tolist() == n[:3].tolist()
        assert seats.tables[:3].tolist() == np.bincount(seats.owner).tolist() and seats.of_words.tolist() == [seats.tables.sum()]
    assert seats.tables[0] > 100  # single moves would have opened five at most


def test_held_out_texts_are_predicted_better_than_by_word_counts(spark):
    rng = random.Random(4)
    follow = {w: rng.choices([f"{a}{b}" for a in "bcdfg" for b in ("ab", "el", "in", "or", "us")], k=3) for w in [f"{a}{b}" for a in "bcdfg" for b in ("ab", "el", "in", "or", "us")]}
    follow = {w: follow["b" + w[1:]] for w in follow}  # what follows depends on a word's ending
    rows = []
    for i in range(300):
        text = ["bab"]
        while len(text) < 60:
            text.append(rng.choice(follow[text[-1]]))
        rows.append((i, " ".join(text), i % 5 != 1))
    out = perplexity.score_texts(spark.createDataFrame(rows, "doc_id long, text string, trained boolean")).where("not trained").collect()
    assert sum(r["score"] for r in out) > 0.6 * sum(r["base_score"] for r in out)


def test_a_very_frequent_word_is_scored_in_portions_and_nothing_learned_gives_null(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "BUCKET_BYTES", 10_000)
    rows = [(i, "same " * 500 + f"w{i}", True) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, trained boolean").repartition(8)
    assert {(r["doc_id"], r["n_tokens"], r["n_known"]) for r in perplexity.score_texts(df).collect()} == {(i, 502, 502) for i in range(40)}
    unlearned = perplexity.score_texts(df.selectExpr("doc_id", "text", "false trained")).collect()
    assert {(r["n_known"], r["score"]) for r in unlearned} == {(0, None)}
    assert perplexity.score_texts(df.limit(0)).count() == 0

"""Leak search, url rules, language identification and page texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from finmart.llm import language, leaks, pages, urls

from .helpers import documents, rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("automaton_words", [200_000, 20])
def test_leaks_match_a_plain_search(spark, automaton_words):
    dice = random.Random(1)
    text = lambda n: "".join(dice.choice(["A", "b", "É", "ß1"]) + dice.choice([" ", ", ", "\n", "\x1c", "\u00a0 "]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([2, 3, 5, 8, 12, 1])] + [(6, None), (7, "..."), (4, "A b A b")]
    docs = [(i, text(dice.randrange(60))) for i in range(40)] + [(40, None), (40, ""), (None, "a B"), (41, items[4][1] * 50)]
    window, expected = 4, []
    for doc_id, t in docs:
        words, hit, found = WORD.findall(fold(t)), set(), set()
        for item, s in items:
            own = WORD.findall(fold(s))
            for k in range(max(1, len(own) - window + 1) if own else 0):
                part = own[k : k + window]
                for at in range(len(words) - len(part) + 1):
                    if words[at : at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        found.add(item)
        expected.append((doc_id, len(words), len(hit), tuple(sorted(found))))
    bench = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    out = leaks.find_leaks(documents(spark, docs), bench, window, automaton_words).collect()
    assert sorted(map(repr, ((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in out))) == sorted(map(repr, expected))


def test_leak_spans_are_offsets_in_the_original(spark):
    text = "Ünder: the «Quick» — brown fox, again"
    out = leaks.find_leaks(documents(spark, [(1, text)]), spark.createDataFrame([(1, "«quick» — BROWN")], "item_id long, text string")).first()
    assert [text[s["start"] : s["end"]] for s in out["spans"]] == ["«Quick» — brown"]
    empty = spark.createDataFrame([], "item_id long, text string")
    assert leaks.find_leaks(documents(spark, [(1, text)]), empty).first()["n_hit"] == 0


def test_url_rules_match_a_plain_search(spark):
    dice = random.Random(2)
    listed = [("block", "net", "/"), ("allow", "a.net", "/en"), ("block", "b.a.net", "/en/x"), ("block", "org", ""), (None, None, "/")]
    listed += [("block", f"h{i}.com", "/") for i in range(0, 300, 2)]
    found = ["HTTP://B.A.net/en/xy?q#z", "x://a.net", "x://a.net?/en", "a.net/en", None, "", "://", "x://xa.net/en", "x://o.org#/", "x://h2.com/"]
    found += [f"http://{dice.choice(['www.', ''])}h{dice.randrange(400)}.com/p" for _ in range(400)]
    page = spark.createDataFrame([(i, u, "x") for i, u in enumerate(found)], "page_id long, url string, host string")
    out = {r["page_id"]: r for r in urls.judge_urls(page, spark.createDataFrame(listed, "verdict string, host string, path string")).collect()}
    for i, url in enumerate(found):
        m = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]) if url and "://" in url else None
        host, path = (fold(m[1]), m[2]) if m else ("", "")
        fits = [(len(h), len(p), h + p, v) for v, h, p in listed if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = max(fits)[2:] if fits else (None, "allow")
        assert (out[i]["host"], out[i]["path"], out[i]["rule"], out[i]["verdict"]) == (host, path, rule, verdict), url


def test_cascade_is_exact_where_one_filter_is_not(spark, monkeypatch):
    monkeypatch.setattr(urls, "BITS_PER_KEY", 2)
    keys = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    cascade = urls.build_cascade(keys.where("key % 3 = 0"), keys)
    assert len(cascade) > 2
    assert keys.where(urls.is_listed(F.col("key"), cascade) != (F.col("key") % 3 == 0)).count() == 0


def test_url_rules_may_be_empty(spark):
    rules = spark.createDataFrame([], "verdict string, host string, path string")
    assert urls.judge_urls(spark.createDataFrame([("x://a/",)], "url string"), rules).first()["verdict"] == "allow"


def test_languages_are_told_apart_on_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").withColumn("held", F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2)
    filters = language.train_filters(docs.where("not held"))
    out = language.identify_languages(docs.where("held"), filters)
    right, n = out.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.98


def test_language_of_odd_texts(spark):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "de"), ("x", None)], "text string, lang string")
    odd = spark.createDataFrame([(None, "a"), ("", "b"), ("12 !?", "c"), ("\u0416\u0416", "d"), ("the dog " * 50_000, "e"), ("a", "f")], "text string, score string")
    out = [r["lang_pred"] for r in language.identify_languages(odd, language.train_filters(known)).collect()]
    assert out[:3] == ["und"] * 3 and out[3] in ("en", "fr") and out[4] == "en" and out[5] in ("en", "fr")
    nothing = language.train_filters(known.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(odd, nothing).collect()} == {"und"}


def test_a_language_of_copies_is_learned(spark):
    few, many = [("le chat et le chien", "fr")] * 3000, [(f"the cat and dog {i}", "en") for i in range(3000)]
    known = spark.createDataFrame([*few, *many], "text string, lang string")
    languages, sample = language.training_sample(known, 100)
    drawn = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    assert languages == ("en", "fr") and drawn["fr"] == 1 and 60 < drawn["en"] < 140
    out = language.identify_languages(known.where("lang = 'fr'").limit(1), language.train_filters(known, 100))
    assert out.first()["lang_pred"] == "fr"


# Made-up pages.
PAGE = """<!DOCTYPE html><title>T</title><header><h1>Site</h1></header><nav><a href="/a">Home</a></nav>
<div class="cookie-notice">We use cookies to make this page better for you and for everyone else.</div>
<article><h2>Short&nbsp;title</h2><p>First  <i>para</i>graph &amp; more<br>text.<p>Second one.<script>var x = "</p>";</script>
<form><p>Subscribe to our letter</p></form><section id="comments"><p>A reader's long comment that has quite a few words in it.</p></section>
<p>Last.</article><footer>&copy; us</footer>"""


def test_main_text_of_pages(spark):
    data = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<article><p>cut off <!-- here"), (5, "u", "<p>" + "word " * 100_000)]
    out = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(data, "page_id long, url string, html string")).collect()}
    assert out[1] == "Short title\n\nFirst paragraph & more text.\n\nSecond one.\n\nLast."
    assert out[2] == out[3] == ""
    assert out[4] == "cut off"
    assert len(out[5]) == 5 * 100_000 - 1


BODY = (
    "<p>The harbour was quiet when the first boats came home that morning, and for a while only the gulls took note of the men who tied them up."
    "<p>Nobody on the pier had expected them so early in the year, with the ice still on the river and half of the nets not even mended yet."
)


@pytest.mark.parametrize(
    "page",
    [
        f"<form id='aspnetForm'><nav><a href='/'>Home</a></nav>{BODY}</form>",
        f"<form><div class='content'><article>{BODY}</article></div></form>",
        f"<main><form>{BODY}</form></main>",
        f"<div class='content no-sidebar'><article>{BODY}</article></div>",
        f"<main class='has-header'>{BODY}</main>",
        f"<div class='widget'><main>{BODY}</main></div>",
        f"<head><title>T</title><body>{BODY}",
        f"<article>{BODY}</article><section id='comments'><article>{'A long remark by a reader. ' * 30}</article></section>",
        f"<article>{BODY}<div class='ad'>{'Buy one and get another. ' * 30}</div></article><aside><article>One more story for you to read.</article></aside>",
    ],
)
def test_elements_around_the_main_text_are_no_furniture(page):
    text = pages.main_text(page, pages.train_tree())
    assert text.split("\n\n") == BODY.split("<p>")[1:]


def test_tree_fits_its_labelled_blocks():
    tree = pages.train_tree()
    unseen = pages.labelled_blocks(seed=1)
    assert sum(pages.is_main(tree, r[:-1]) == r[-1] for r in unseen) >= 0.95 * len(unseen)


def test_filters_accept_empty_tables(spark):
    none = documents(spark, [])
    assert rows(leaks.find_leaks(none, none.withColumnRenamed("doc_id", "item_id")), "doc_id") == {}
    assert pages.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_short_and_linked_blocks_between_paragraphs_are_kept():
    tree, long = pages.train_tree(), BODY.split("<p>")[1]
    used, nodes = set(), [tree]
    while nodes:
        node = nodes.pop()
        if node.feature is not None:
            used.add(pages.FEATURES[node.feature])
            nodes += [node.low, node.high]
    assert used & {"words_before", "density_before", "words_after", "density_after", "text_before", "text_after"}
    linked = "<p><a href='x'>See the full report of the harbour board.</a>"
    page = f"<nav><a href='/'>Home</a></nav><h1>Boats come home</h1><p>{long}<h2>The catch</h2><p>Nobody spoke.<ul><li>Four cod<li>Two eels</ul>{linked}<p>{long}<footer>Us</footer>"
    assert pages.main_text(page, tree).split("\n\n") == ["Boats come home", long, "The catch", "Nobody spoke.", "Four cod", "Two eels", "See the full report of the harbour board.", long]
    more = "<ul><li><a href='1'>One more story</a><li><a href='2'>And another</a></ul>"
    assert pages.main_text(f"<article><p>{long}{linked}<p>{long}{more}</article>", tree).split("\n\n") == [long, "See the full report of the harbour board.", long]

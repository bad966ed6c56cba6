import os
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from finmart.llm.packing import choose_cuts, pack_documents

from .helpers import documents


def test_cuts_cost_least():
    rng = np.random.default_rng(0)
    for _ in range(30):
        places = np.cumsum(rng.integers(1, 7, 9))
        penalties = rng.integers(0, 5, 9)
        cost = dict(zip(places.tolist(), penalties.tolist(), strict=True))

        def total(cuts, cost=cost):
            lengths = np.diff([0, *cuts])
            return sum(8 - n + cost[c] for n, c in zip(lengths[:-1], cuts, strict=False)) if max(lengths) <= 8 else np.inf

        best = min(total([*some, int(places[-1])]) for n in range(9) for some in combinations(places[:-1].tolist(), n))
        assert total(choose_cuts(places, penalties, 8)) == best


def test_pieces_hold_every_token_once(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").limit(300)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()} | {-1: None, -2: "", -3: "<|endoftext|> x " * 3, -4: " \n" * 5000, -5: "word " * 30_000}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(documents(spark, texts.items())).orderBy("doc_id", "start").toPandas()
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert own["start"].tolist() == [0, *np.cumsum(own["length"])[:-1]]
        assert set(own["doc_tokens"]) == {len(ids)}
    assert set(pieces["doc_id"]) == set(texts)
    padding = total = 0
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]]
        length = int(own["length"].sum())
        assert length <= 2048
        total += length
        padding += 0 if length & (length - 1) == 0 else 2048 - length
    assert padding < 0.01 * total
    assert pack_documents(documents(spark, [])).count() == 0


def test_long_runs_of_blanks_are_packed(spark):
    text = "a" + " " * 2_000_000 + "b"
    out = pack_documents(documents(spark, [(1, text), (2, "c")])).orderBy("doc_id", "start").toPandas()
    ids = np.frombuffer(b"".join(out[out.doc_id == 1]["ids"]), "<u4")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_pipeline_keeps_clean_documents(spark, odd_dir):
    """Every stage but the last returns the documents' columns, and only what it rejects is gone."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("row", F.lit(1))
    before = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, odd_dir).checkpoint()
        assert after.columns == docs.columns
        assert 0.9 * before.count() < after.count() <= before.count()
        before = after
    assert corpus_pipeline.run(spark, odd_dir).select("doc_id").distinct().count() > 800
    none = docs.limit(0)
    assert [stage(spark, none, odd_dir).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5

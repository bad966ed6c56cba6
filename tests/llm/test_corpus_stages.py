"""What single stages of the corpus pipeline keep and drop."""

import corpus_pipeline
from finmart.session import new_work_dir


def kept(out):
    return sorted(r["doc_id"] for r in out.collect())


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "the cat", None), (2, "ЖЖ", None), (3, "12 !?", None), (4, None, None)], "doc_id long, text string, lang string")
    assert kept(corpus_pipeline.identify_language(spark, docs, "")) == [1, 2]


def test_texts_that_no_language_knows_go(spark):
    learned = [(i, f"the cat and the dog went home on day {i}", "en") for i in range(20)]
    learned += [(20 + i, f"le chat et le chien sont rentr\u00e9s le jour {i}", "fr") for i in range(20)]
    short = [(40, "The dog", None), (41, "home", None), (42, "Le chien!", None)]
    strange = [(50, "\u041a\u043e\u0442 \u0438 \u043f\u0435\u0441", None), (51, "\u4eca\u65e5\u306f\u6674\u308c " * 2000, None), (52, "zqxv kjqz wvxq", None)]
    docs = spark.createDataFrame(learned + short + strange, "doc_id long, text string, lang string")
    assert kept(corpus_pipeline.identify_language(spark, docs, "")) == list(range(43))


def test_short_benchmark_items_need_company(spark):
    folder = new_work_dir(spark, "test-benchmark")
    question, long = "Which city is the capital of France?", "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, "Paris"), (2, question), (3, long), (4, "It is")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    texts = ["We went to Paris by train.", f"Q: {question} A: It is Paris.", f"{question} - It is... PARIS!", f"so {long[:-7]}", long[:-11], None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert kept(corpus_pipeline.drop_leaks(spark, docs, folder)) == [0, 1, 4, 5]

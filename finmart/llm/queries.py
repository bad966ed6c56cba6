"""Jobs over the text tables of a data folder, one function per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from . import language, leaks, lines, packing, pages, passages, perplexity, similar, urls, vectors

#: Rules of the url job: top-level domains, hosts and sections to block or let through.
URL_RULES = """
    SELECT * FROM VALUES
        ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
    AS rules(verdict, host, path)
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    shared_dir(spark)  # operators checkpoint there
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark windows, and which items it leaks."""
    return leaks.leak_digests(leaks.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host, path, the rule that fits it best, and whether it is allowed."""
    return urls.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), spark.sql(URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def is_held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training, by a checksum of its id: one of `folds` equal parts is."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language, learned from the documents that aren't held out."""
    docs = table(spark, data_dir, "documents")
    filters = language.train_filters(docs.where(~is_held_out(F.col("doc_id"))).select("text", "lang"))
    predicted = language.identify_languages(docs.select("doc_id", "text"), filters)
    return predicted.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page, without menus, adverts and other furniture."""
    return pages.extract_text(table(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's pieces in token sequences, with a checksum of their ids."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's lines, how many an earlier document has, and a digest of the rest."""
    kept = lines.drop_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of 3-word shingles and its class of documents that are 90 % alike."""
    return similar.similar_documents(table(spark, data_dir, "documents"), words=3, similarity=0.9)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's number of near-duplicates and the component they form."""
    return vectors.near_duplicates(table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    kept = passages.drop_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability by a language model of the documents that aren't held out, and by word counts."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = perplexity.score_texts(docs.withColumn("trained", ~is_held_out(F.col("doc_id"), folds=5, fold=1)))
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

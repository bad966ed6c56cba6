"""From raw documents to packed token sequences: stages that each read what the one before has kept.

    python -c "import corpus_pipeline as p; p.run(spark, data_dir)"

Every stage takes the documents as a table and `data_dir` for the other tables,
and all but the last return the same columns. Between stages the documents are
written as Parquet to the shared folder, so a lost executor costs one stage's
tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm import language, leaks, lines, packing, similar
from finmart.session import new_work_dir

#: What separates the words of benchmark items: ASCII characters other than letters and digits.
WORD_BREAK = r"[\x00-/:-@\[-`{-\x7F]+"


def text_and_rest(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all columns but the text as the struct `rest`, where no name can clash."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest"))


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in no recognisable language: null texts, texts without letters, and noise or scripts that no labelled text has.

    Without labelled texts to learn from, every text with a letter stays.
    """
    filters = language.train_filters(docs.select("text", "lang"))
    if not filters.slots.any():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(text_and_rest(docs), filters, only_known=True)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(*[F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes out lines that an earlier document has; a document of which nothing is left goes."""
    kept = lines.drop_repeated_lines(text_and_rest(docs)).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return kept.select(*[with_text(docs, c) for c in docs.columns])


def with_text(docs: DataFrame, column: str):
    """A column of the original row, but the new text and its length."""
    if column == "text":
        return F.col("text")
    if column == "n_chars":
        return F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return F.col("rest").getField(column).alias(column)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group that is at least 80 % alike in 5-word shingles."""
    classes = similar.similar_documents(docs, words=5, similarity=0.8)
    later = classes.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in which ten consecutive words come from the benchmark.

    Shorter items, such as one-word answers, are in clean documents too. They
    count only next to others, as a question with its answer.
    """
    rows = docs.select(F.struct("*").alias("doc_id"), "text")  # the whole row is its own id
    found = leaks.find_leaks(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    text = F.col("doc_id").getField("text").cast("string")
    n_words = lambda s: F.size(F.split(F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")), WORD_BREAK))
    return found.where(~F.exists("spans", lambda s: n_words(s) >= 10)).select("doc_id.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into token sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_shared_lines),
    ("similar documents", drop_similar),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents, after all stages."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs

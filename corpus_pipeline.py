"""Turn a table of documents into token ids for training a language model.

``STAGES`` are applied in order; each is written before the next reads it.  All
but the last return the documents that they keep, with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbfleet.llm import decontaminate, jobs, near_duplicates, secrets, sentencepieces, toxicity
from dbfleet.llm.tables import stored, unused


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    key = unused(docs, "dropped_id")
    return docs.join(stored(ids.select(F.col("doc_id").alias(key)), "dropped"), F.col("doc_id") == F.col(key), "left_anti")


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that read like those labelled toxic.  Without labels all
    stay, and so do documents without text."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit_severity(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its
    five-word shingles.  Rows that repeat an id are kept or left out together;
    documents without text or id stay."""
    groups = near_duplicates.near_duplicate_groups(docs, n_words=5, percent=80)
    return _without(docs, groups.where("doc_id != component_id"))


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item, and those
    that consist mostly of shorter items.  A common word that is an item by itself removes
    nothing else.  Rows that repeat an id are kept or left out together; documents without
    text or id stay."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.benchmark_passages(docs, items)
    return _without(docs, found.where((F.col("longest") >= decontaminate.WINDOW) | (2 * F.col("n_hit") > F.col("n_words"))))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; all documents stay, NULL and empty texts as they are."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, packed as 32-bit integers, and their number.  A NULL
    or empty text has the ids for begin and end only."""
    encoded = sentencepieces.encode_texts(docs.select("doc_id", "lang", "source", "text"), jobs.tokenizer_model())
    return encoded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("secrets", redact_secrets),
    ("sentencepieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

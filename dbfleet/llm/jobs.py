"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbfleet.llm import (decontaminate, filter_audit, lexical_search, mixing, near_duplicates, neighbours, passages,
                         personal_data, quality, secrets, sentencepieces, shards, toxicity)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """A model file from ``folder``, by default the one TOKENIZER_DIR names."""
    return sentencepieces.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), n_words=4, percent=85)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt over 24 shards by their id, and where they would lie
    with one shard more."""
    dealt = shards.assign_shards(_table(spark, root, "documents"), [1.0] * 24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents' ids and of the texts decoded
    from them, to compare tokenised copies without moving them."""
    encoded = sentencepieces.encode_texts(_table(spark, root, "documents").select("doc_id", "text"), tokenizer_model(),
                                          decoded="decoded")
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items' digest."""
    found = decontaminate.benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
                        "contaminated")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in all documents: how many of the common kinds, and where."""
    found = secrets.find_secrets(_table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in secrets.BASE_KINDS],
                        F.sha2(F.encode(secrets.span_list(base), "UTF-8"), 256).alias("base_sha256"),
                        secrets.span_list(F.col("secrets")).alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: how much of each checked kind, and where."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["checked"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in personal_data.CHECKED],
                        F.sha2(F.encode(secrets.span_list(base), "UTF-8"), 256).alias("base_sha256"),
                        secrets.span_list(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return passages.repeated_passages(_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest others of every hundredth embedding."""
    return neighbours.nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of all documents, ranked as the labelled ones are.

    A quarter of the documents, by a checksum of their id, is kept from the fit
    to measure it on."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    ranking = quality.fit_ranking(docs, _table(spark, root, "labels").where(~held_out))
    return quality.score_quality(docs, ranking).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.CUT).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How severely toxic each document is, as learned from the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return toxicity.grade_toxicity(docs, toxicity.fit_severity(docs, _table(spark, root, "labels")))


def item_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    return lexical_search.search_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix that weighs its sources 1, 2, 3, 1 ..."""
    mix = mixing.mix_sources(_table(spark, root, "documents"), 3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def text_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source, in every order they can run in."""
    return filter_audit.audit_text_filters(_table(spark, root, "documents"), _table(spark, root, "labels"))

"""Each stage of the corpus pipeline, and operators on tables with awkward columns.

All texts and credentials below are invented."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dbfleet.llm import near_duplicates, secrets, shards


def _prose(seed, n=80):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(10**6)}" for _ in range(n))


AWKWARD = ("_id", "_kinds", "secrets", "label", "row_key", "dropped_key", "component_id", "found")


@pytest.fixture(scope="module")
def make(spark):
    """Documents with further columns whose names the stages might use themselves."""

    def documents(texts, ids=None):
        rows = [(i, t, "en", "s", len(t or "")) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
        return df.withColumns({c: F.lit(c) for c in AWKWARD})

    return documents


def _kept(df, docs):
    assert df.columns == docs.columns
    return sorted(str((r.doc_id, r.text)) for r in df.collect())


def test_one_id_of_each_group_stays(spark, make):
    one, two = _prose(1), _prose(2)
    docs = make([one, one, one + " end", two, two, None, None, "", two], [7, 7, 3, 9, 8, 1, 1, 2, None])
    out = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert _kept(out, docs) == _kept(make([one + " end", two, two, None, None, ""], [3, 8, None, 1, 1, 2]), docs)


def test_only_copied_passages_contaminate(spark, make, tmp_path):
    item = _prose(5, 30)
    spark.createDataFrame([(1, item), (2, "the"), (3, "short answer here")], "item_id int, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    some = " ".join(item.split()[4:14])
    texts = [f"{_prose(6)} {some} {_prose(7)}", f"the end of the {_prose(8)}", "Short answer here!", f"{_prose(9)} short answer here", None, ""]
    docs = make(texts, [0, 1, 2, 3, None, 5])
    out = corpus_pipeline.drop_contaminated_documents(spark, docs, str(tmp_path))
    assert {r.text for r in out.collect()} == {texts[1], texts[3], None, ""} and out.columns == docs.columns


def test_toxic_documents_go(spark, make, tmp_path):
    texts = [_prose(i) + (" nitwit blockhead" if i % 3 == 0 else "") for i in range(240)] + [None, ""]
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(0, 240, 2)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs = make(texts)
    out = corpus_pipeline.drop_toxic_documents(spark, docs, str(tmp_path))
    assert {r.doc_id for r in out.collect()} == {i for i in range(242) if i % 3 or i >= 240} and out.columns == docs.columns


def test_credentials_are_replaced_and_other_columns_stay(spark, make):
    docs = make(["my token = abcdef123 end", None, "", "plain"])
    out = corpus_pipeline.redact_secrets(spark, docs, "").orderBy("doc_id")
    assert [r.text for r in out.collect()] == ["my [secret] end", None, "", "plain"] and out.columns == docs.columns
    assert {tuple(r) for r in out.select(*AWKWARD).collect()} == {AWKWARD}
    assert secrets.find_secrets(docs).where(F.size("secrets") > 0).count() == 1


def test_the_pipeline_encodes_what_is_left(spark, data_root):
    out = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    before = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).count()
    assert out.columns == ["doc_id", "lang", "source", "n_tokens", "ids"] and 0.5 * before < out.count() < before


def test_shards_do_not_depend_on_the_width_of_the_id(spark):
    docs = spark.range(300).withColumn("text", F.lit("x"))
    shard = lambda df: {(r.doc_id, r.shard) for r in shards.assign_shards(df, [1.0] * 5, id_column="id").collect()}
    assert shard(docs) == shard(docs.withColumn("id", F.col("id").cast("int")))


def test_similarities_of_half_or_less_are_refused(make):
    with pytest.raises(ValueError):
        near_duplicates.near_duplicate_groups(make(["a"]), 1, 50)

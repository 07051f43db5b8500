"""The stages from documents to packed sequences. All texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from podium.llm.jobs import keep_mix, keep_one_copy, keep_one_near_copy, keep_quality, pack_documents

from .test_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose and junk with their labels, each text twice, and near copies with a few other words."""
    path = tmp_path_factory.mktemp("landing")
    good = [prose(150, s) for s in range(60)]
    junk = ["$$$ ### !!! " * (20 + s % 7) + str(s) for s in range(60)]
    near = [t + " altogether different ending" for t in good[:10]]
    texts = [*good, *junk, *good, *near]
    rows = [(k, t, ("en", None)[k % 2], ("a", "b", None)[k % 3], len(t)) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(t in good)) for k, t in enumerate(texts[:120])]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_every_stage_works_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = keep_quality(spark, docs, folder).select("doc_id").collect()
    assert {r.doc_id for r in good} == {*range(60), *range(120, 190)}
    once = keep_one_copy(spark, docs.where("doc_id < 60 or doc_id >= 120"), folder)
    assert {r.doc_id for r in once.collect()} == {*range(60), *range(180, 190)}
    assert {r.doc_id for r in keep_one_near_copy(spark, once, folder).collect()} == {*range(60)}
    packed = corpus_pipeline.run(spark, folder)
    drawn = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert drawn and drawn <= {*range(60)}
    places = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert places.where("used <> end or used > 1024").isEmpty()


def test_stages_return_the_columns_of_documents_and_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 0")
    for stage in (keep_quality, keep_one_copy, keep_one_near_copy, keep_mix):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.isEmpty()
    assert pack_documents(spark, docs, folder).isEmpty()

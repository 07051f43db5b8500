"""From landed documents to packed training sequences.

Each stage reads what the stage before it kept and returns documents with the
same columns; the last returns their token pieces with a place in a sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.llm import jobs
from podium.operators.sizing import materialize
from podium.session import join_path

STAGES = [
    ("quality", jobs.keep_quality),
    ("exact copies", jobs.keep_one_copy),
    ("near copies", jobs.keep_one_near_copy),
    ("mixture", jobs.keep_mix),
    ("packing", jobs.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a landing folder, writing each one's result."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

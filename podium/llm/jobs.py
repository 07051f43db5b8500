"""The operators of this package applied to the whole tables of a landing folder.

Every job takes a session and the folder and returns a DataFrame. Tokenizer
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_written, materialize
from ..session import join_path
from .exact_dedup import mark_copies, without_space
from .hard_negatives import hard_negatives
from .jaccard_join import near_duplicates
from .mixing import mix, text_form
from .packing import pack, token_pieces
from .passages import repeated_passages
from .quality import score_quality
from .sequence_files import read_documents, write_sequences
from .surrogates import replace_personal_data
from .token_alignment import align_tokens
from .token_counts import count_tokens
from .vector_links import link_vectors
from .web_archive import read_archives, write_archives

CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 1024
#: Column for a stage's own row numbers.
ROW = "_row_of_stage"


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    if spark.sparkContext.master.startswith("local"):
        # the Python workers of a local session import this library from where the session did
        spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(join_path(folder, f"{table}.parquet"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold() -> Column:
    """A third of the documents, chosen by id, is fold 1, which no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counts = count_tokens(_read(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def sequence_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to files of equal-length sequences; each one's place and checksum as read back."""
    docs = _read(spark, folder, "documents")
    files = write_sequences(docs, _tokenizer("word_bpe_49k.json"), end_id=1)
    return read_documents(files, docs.schema["doc_id"].dataType.simpleString())


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data and secrets replaced by surrogates; without SURROGATE_KEY other ones in each run."""
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex()
    return replace_personal_data(_read(spark, folder, "documents"), key)


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal embeddings with the same label."""
    return link_vectors(_read(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its calibrated probability and whether the sample holds it."""
    return _mixed(_read(spark, folder, "documents")).select(
        "doc_id", "source", "lang", F.col("mix_tokens").alias("n_tokens"),
        F.col("mix_probability").alias("probability"), F.col("mix_drawn").alias("drawn"),
    )


def _mixed(docs: DataFrame) -> DataFrame:
    dimensions = {"source": F.col("source"), "language": F.col("lang"), "topic": text_form(F.col("text"))}
    return mix(docs, dimensions)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a third of the labels is held out."""
    return _scored(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def _scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    scores = score_quality(docs, labels, learn=_fold() == 0, calibrate=_fold() == 2)
    return scores.select(
        "doc_id", (_fold() == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces packed into sequences."""
    return _packed(_read(spark, folder, "documents"))


def _packed(docs: DataFrame) -> DataFrame:
    return pack(token_pieces(docs, _tokenizer("byte_bpe_50k.json"), end_id=2, limit=SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with others, by place."""
    return repeated_passages(_read(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document by similarity of its word shingles."""
    return near_duplicates(_read(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every group of equal texts, with the digest of the normalised text."""
    docs = _read(spark, folder, "documents")
    digest = F.sha2(without_space(F.col("text")), 256)
    return mark_copies(docs.withColumn("text_sha256", digest), carry=["text_sha256"])


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual these matches are."""
    docs = _read(spark, folder, "documents")
    aligned, _ = align_tokens(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    return aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives; every page's record as read back, by page."""
    files = write_archives(_read(spark, folder, "pages"), id_prefix="urn:page:")
    page = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) AS BIGINT)")
    return read_archives(files, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri",
    )


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; a seventh of the labels is shifted by one to confuse similar rows."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(_read(spark, folder, "embeddings"), anchor=F.col("vec_id") % 100 == 0, label=label)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number ``ROW``, as ids may be null or repeat: the number of its file and its place there."""
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias(ROW))
    except AnalysisException:  # these rows are not as they lie in files
        return _keyed(materialize(docs, "documents"))
    paths = sorted(row[0] for row in placed.select("_file").distinct().collect())
    files = docs.sparkSession.createDataFrame([(path, k << 40) for k, path in enumerate(paths)], "_file string, _first long")
    return placed.join(F.broadcast(files), "_file").withColumn(ROW, F.col("_first") + F.col(ROW)).drop("_file", "_first")


def _rank() -> Column:
    """Of several rows the one with the smallest id comes first, and one without id last."""
    return F.struct(F.col("doc_id").isNull().alias("_unnamed"), "doc_id", ROW)


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    rows = broadcast_written(materialize(dropped.select(ROW), "dropped"))
    return keyed.join(rows, ROW, "left_anti").drop(ROW)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that the quality score rejects."""
    keyed = _keyed(docs)
    labels = _read(spark, folder, "labels").select("doc_id", "quality").join(keyed.select("doc_id", ROW), "doc_id")
    scores = score_quality(keyed, labels, learn=_fold() == 0, calibrate=_fold() == 2, id_col=ROW)
    return _without(keyed, scores.where("score < 0.5"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    keyed = _keyed(docs)
    marks = mark_copies(keyed.withColumn("_rank", _rank()), id_col="_rank")
    return _without(keyed, marks.where("not kept").select(f"_rank.{ROW}"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one row of each group of near copies."""
    keyed = _keyed(docs)
    linked = near_duplicates(keyed, id_col=ROW).where("n_links > 0").select(ROW, "class_id")
    members = materialize(linked.join(keyed.select(ROW, "doc_id"), ROW), "members")
    kept = members.groupBy("class_id").agg(F.min(_rank()).alias("_best")).select(f"_best.{ROW}")
    return _without(keyed, members.join(kept, ROW, "left_anti"))


def keep_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a sample with the wanted token shares draws from ``docs``."""
    return _mixed(docs).where("mix_drawn").select(*docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token pieces of ``docs`` packed into sequences."""
    return _packed(docs)

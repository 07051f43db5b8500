"""Streaming jobs over entry lines: deduplication, medal tally, participation
counts and validation with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..domain import EXCLUDED_CODES
from ..functions.expressions import medal_label
from ..plans.entries import broken_rules
from ..session import join_path
from ..sources.schemas import ATHLETE_EVENTS
from .sinks import BatchLog, latest_per_key

ALL_BUT_LINE = [f.name for f in ATHLETE_EVENTS.fields if f.name != "line_no"]
# Lines equal in these count once in the tallies (measurements may differ).
TALLY_KEY = [c for c in ALL_BUT_LINE if c not in ("Height", "Weight")]


def read_entry_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      files_per_batch: int | None = None) -> DataFrame:
    """Entry lines landing in ``folder`` as a stream, with the declared schema."""
    reader = spark.readStream.format("parquet").schema(ATHLETE_EVENTS).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(spark: SparkSession, query_builder, checkpoint: str) -> None:
    """Run a stream until it is drained, with its state on the executors' disks instead of in their memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)  # a stream copies the settings when it starts
    try:
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    q.awaitTermination()


def _counted_lines(lines: DataFrame) -> DataFrame:
    """Each line once per tally key, unknown, refugee and code-less lines left out."""
    kept = lines.filter(F.col("NOC").isNotNull() & ~F.col("NOC").isin(EXCLUDED_CODES))
    return kept.dropDuplicates(TALLY_KEY)


TALLY_SCHEMA = T.StructType([
    T.StructField("NOC", T.StringType()),
    T.StructField("entries", T.LongType()),
    T.StructField("gold", T.LongType()),
    T.StructField("silver", T.LongType()),
    T.StructField("bronze", T.LongType()),
])


def medal_tally(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Run the medal tally over the stream ``lines`` until it is drained; return the tally.

    Repeated lines count once (streaming deduplication state), the tally is
    a stateful aggregation in update mode, and each batch's updated rows are
    committed once under its batch id.
    """
    m = medal_label("Medal")
    tally = _counted_lines(lines).groupBy("NOC").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(m == "Gold").alias("gold"),
        F.count_if(m == "Silver").alias("silver"),
        F.count_if(m == "Bronze").alias("bronze"),
    )
    log = BatchLog(spark, root, "medal_tally")
    _run(spark, tally.writeStream.outputMode("update").foreachBatch(lambda df, bid: log.append(bid, df)),
         join_path(root, "_checkpoint", "medal_tally"))
    return latest_per_key(log.read_all(TALLY_SCHEMA), ["NOC"])


COUNTS_SCHEMA = T.StructType([
    T.StructField("NOC", T.StringType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("nbr_partic_femmes", T.LongType()),
    T.StructField("nbr_partic_hommes", T.LongType()),
])


def participation_counts(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Running female and male line counts per (NOC, Year); repeats count once."""
    rows = _counted_lines(lines).filter(F.col("Year").isNotNull() & F.col("Sex").isin("F", "M"))
    counts = rows.groupBy("NOC", "Year").agg(
        F.count_if(F.col("Sex") == "F").alias("nbr_partic_femmes"),
        F.count_if(F.col("Sex") == "M").alias("nbr_partic_hommes"),
    )
    log = BatchLog(spark, root, "participation_counts")
    _run(spark, counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: log.append(bid, df)),
         join_path(root, "_checkpoint", "participation_counts"))
    return latest_per_key(log.read_all(COUNTS_SCHEMA), ["NOC", "Year"])


QUARANTINE_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("rule", T.StringType())])


def quarantine(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Validate streaming lines: failing (line, rule) rows to the quarantine table,
    passing lines unchanged to the accepted table. Returns the quarantine table."""
    bad = BatchLog(spark, root, "quarantine")
    good = BatchLog(spark, root, "accepted")

    def sink(df: DataFrame, bid: int) -> None:
        checked = broken_rules(df).persist()
        bad.append(bid, checked.select("line_no", F.explode("broken").alias("rule")))
        good.append(bid, checked.filter(F.size("broken") == 0).drop("broken"))
        checked.unpersist()

    _run(spark, lines.writeStream.foreachBatch(sink), join_path(root, "_checkpoint", "quarantine"))
    return bad.read_all(QUARANTINE_SCHEMA).drop("__batch")


def accepted_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines the quarantine job passed on."""
    return BatchLog(spark, root, "accepted").read_all(ATHLETE_EVENTS).drop("__batch")


def first_seen_lines(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Append each distinct line once, as first seen (smallest line_no); returns the table.

    The stream keeps, per distinct line content, its smallest line_no and the
    first and latest batch times it was seen (stateful aggregation, update
    mode). A group whose first and latest batch time are this batch's is new
    and is appended; later repeats only refresh state. Batch times are fixed
    per batch and replayed unchanged after a restart.
    """
    seen = lines.withColumn("__ts", F.current_timestamp()).groupBy(*ALL_BUT_LINE).agg(
        F.min("line_no").alias("line_no"),
        F.min("__ts").alias("__first"),
        F.max("__ts").alias("__last"),
    )
    log = BatchLog(spark, root, "first_seen")

    def sink(df: DataFrame, bid: int) -> None:
        log.append(bid, df.filter(F.col("__first") == F.col("__last")).select(*ALL_BUT_LINE, "line_no"))

    _run(spark, seen.writeStream.outputMode("update").foreachBatch(sink), join_path(root, "_checkpoint", "first_seen"))
    cols = [f.name for f in ATHLETE_EVENTS.fields]
    return log.read_all(ATHLETE_EVENTS).select(*cols)

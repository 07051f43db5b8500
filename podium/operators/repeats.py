"""Telling apart the rows that may have repeats from those that have none.

Finding repeats by grouping shuffles every row in full. Here only a digest of
each row is shuffled. Digests that occur more than once are marked in a
bitmap of at most 32 MB, against which the rows are then tested where they
are. Marked rows still have to be compared: others may share their digest, or
its place in the bitmap. A row without a mark has no repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .aggregates import keep_first
from .sizing import materialize

MAX_PLACES = 2**28
#: Places in the bitmap for each repeated digest, so that few other rows share one.
PLACES_EACH = 64


def mark_repeats(df: DataFrame, cols: Sequence[str], mark: str, max_places: int = MAX_PLACES) -> DataFrame:
    """``df`` with a column ``mark``: false where no other row equals a row in ``cols`` (nulls equal), true where one may."""
    digest = F.xxhash64(*cols)
    repeated = materialize(df.groupBy(digest.alias("digest")).agg(F.count("*").alias("n")).where("n > 1").select("digest"), "repeated")
    places = F.lit(min(max_places, PLACES_EACH * repeated.count() + 1))
    marks = repeated.select(F.pmod("digest", places).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("__stretch")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bytes")
    )
    # a row finds its bit in a list of numbers without copying the whole stretch, as it would from bytes
    number = lambda i: F.conv(F.hex(F.substring("bytes", i * 4 + 1, F.lit(4))), 16, 10).cast("bigint")
    marks = marks.select("__stretch", F.transform(F.sequence(F.lit(0), (F.length("bytes") / 4).cast("int") - 1), number).alias("__marks"))
    place = F.pmod(digest, places)
    bit = F.bitmap_bit_position(place)
    # the first of a number's four bytes holds its highest bits
    in_number = (bit % 32).bitwiseXOR(F.lit(24)).cast("int")
    tested = df.withColumn("__at", F.bitmap_bucket_number(place)).join(F.broadcast(marks), F.col("__at") == F.col("__stretch"), "left")
    found = F.getbit(F.get("__marks", F.shiftright(bit, 5).cast("int")), in_number) == 1
    return tested.select(*df.columns, F.coalesce(found, F.lit(False)).alias(mark))


def split_repeats(df: DataFrame, cols: Sequence[str], max_places: int = MAX_PLACES) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that no other row equals in ``cols`` (nulls equal), and those that may have repeats."""
    marked = mark_repeats(df, cols, "__repeat", max_places)
    return marked.where("not __repeat").drop("__repeat"), marked.where("__repeat").drop("__repeat")


def drop_repeats(df: DataFrame, cols: Sequence[str], order: str) -> DataFrame:
    """Equal to ``keep_first``, but only rows that may have repeats are shuffled in full."""
    single, others = split_repeats(df, cols)
    return single.select(*cols, order).unionByName(keep_first(others, cols, order))

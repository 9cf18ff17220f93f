"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.sources import files


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and Spark
    knows the table's size when it plans joins.
    """
    path = files.new_workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Bits in which ``marked`` notes the wanted keys; bounds what it sends to every task.
_MARKS = 1 << 24


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_MARKS))


def marked(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Add the boolean ``_wanted``: false only where ``key`` is in no row of ``wanted``, which has that column too.

    Every key sets one of a fixed number of bits, so rows that a join would
    drop can be told before their texts are shuffled. A few others stay; the
    join itself has to follow.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_place").bitwiseAND(63).cast("int"))
    places = wanted.select(_place(key).alias("_place"))
    bits = F.broadcast(places.groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits")))
    found = rows.join(bits, F.shiftright(_place(key), 6) == F.col("_word"), "left")
    hit = F.getbit("_bits", _place(key).bitwiseAND(63).cast("int")) == 1
    return found.withColumn("_wanted", F.coalesce(hit, F.lit(False))).drop("_word", "_bits")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")

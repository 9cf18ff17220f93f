"""CSV export of result tables (used for the hand-labelled setups)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# RFC 4180 style quoting: quotes are doubled, and whitespace is written as is.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def export_csv(df: DataFrame, path: str) -> bool:
    """Write ``df`` as CSV with a header; write nothing at all when it has no rows.

    Returns whether a folder was written. Timestamps carry their UTC offset
    and microseconds, so they read back as the same instants.
    """
    if df.isEmpty():
        return False
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return True


# On reading, a quoted empty field first becomes this marker so that it is not
# taken for NULL (an unquoted empty field); string columns then map it to ''.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``export_csv`` with an explicit schema."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"}
    opts["emptyValue"] = _EMPTY_MARK
    df = spark.read.schema(schema).options(**opts).option("multiLine", "true").option("mode", "FAILFAST").csv(path)
    cols = [
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)

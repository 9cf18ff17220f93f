"""Readers for the input tables, always with an explicit schema.

A table is addressed by a folder ``tables_dir`` holding ``<name>.parquet``
(a file or a folder of part files). Landed vendor pages can also be read from
JSON lines or CSV with the same raw schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.schema import LANDED_SCHEMA, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named input table with its declared schema, columns in declared order."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_landed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed bar pages from ``path`` (file, folder or glob) with the raw schema.

    ``fmt`` is ``parquet``, ``json`` (JSON lines, optionally gzip-compressed) or ``csv``.
    """
    reader = spark.read.schema(LANDED_SCHEMA)
    if fmt == "parquet":
        df = reader.parquet(path)
    elif fmt == "json":
        df = reader.option("mode", "PERMISSIVE").json(path)
    elif fmt == "csv":
        df = reader.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported landed format: {fmt}")
    return df.select(*[F.col(f.name) for f in LANDED_SCHEMA.fields])

"""The three raw input tables, read with declared schemas.

``borrowers``      one row per borrower: id, 17 anonymised features, label
``contact_links``  one row per delivered link record (a bag, never de-duplicated)
``split_masks``    mask membership (train / valid / test) of labelled borrowers
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BORROWERS_SCHEMA = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

CONTACT_LINKS_SCHEMA = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("edge_type", T.IntegerType()),
    T.StructField("edge_timestamp", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SPLIT_MASKS_SCHEMA = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("mask", T.StringType()),
])

SCHEMAS = {
    "borrowers": BORROWERS_SCHEMA,
    "contact_links": CONTACT_LINKS_SCHEMA,
    "split_masks": SPLIT_MASKS_SCHEMA,
}

# Relation codes documented for contact links, and the obfuscated day range.
EDGE_TYPE_MIN, EDGE_TYPE_MAX = 0, 11
DAY_MIN, DAY_MAX = 1, 821
# Day 1 starts at 2025-01-01 00:00:00 UTC (epoch seconds).
DAY_ONE_EPOCH_SECONDS = 1735689600


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "borrowers")


def read_contact_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_links")


def read_split_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "split_masks")


@dataclass(frozen=True)
class RawTables:
    borrowers: DataFrame
    contact_links: DataFrame
    split_masks: DataFrame


def read_all(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(
        read_borrowers(spark, data_dir),
        read_contact_links(spark, data_dir),
        read_split_masks(spark, data_dir),
    )

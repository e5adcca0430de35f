"""Readers for the tables the library works on, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridelens import schema as S


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType, format: str = "parquet", **options) -> DataFrame:
    """Scan ``path`` with ``schema`` (no inference) and return its columns in schema order."""
    df = spark.read.schema(schema).format(format).options(**options).load(path)
    return df.select(*schema.fieldNames())


def read_trips(spark: SparkSession, path: str, format: str = "parquet", **options) -> DataFrame:
    """Every trip row exactly as stored, with the eleven declared trip columns."""
    return read_table(spark, path, S.TRIPS, format, **options)


def read_arrivals(spark: SparkSession, path: str, format: str = "parquet", **options) -> DataFrame:
    return read_table(spark, path, S.ARRIVALS, format, **options)


def read_trip_documents(spark: SparkSession, path: str, format: str = "parquet", **options) -> DataFrame:
    return read_table(spark, path, S.TRIP_DOCUMENTS, format, **options)


def read_hour_counters(spark: SparkSession, path: str, format: str = "parquet", **options) -> DataFrame:
    return read_table(spark, path, S.HOUR_COUNTERS, format, **options)


def read_zone_counters(spark: SparkSession, path: str, format: str = "parquet", **options) -> DataFrame:
    return read_table(spark, path, S.ZONE_COUNTERS, format, **options)


def read_api_requests(spark: SparkSession, path: str, format: str = "parquet", **options) -> DataFrame:
    return read_table(spark, path, S.API_REQUESTS, format, **options)

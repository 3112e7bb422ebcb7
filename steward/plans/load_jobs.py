"""Loads that lay out or serialise a table and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from steward.session import fresh_path
from steward.sources.readers import read_documents, read_table
from steward.sources.sinks import write_documents_overwrite, write_partitioned


def temperature_day_partitions(spark: SparkSession, data_dir: str, grain: str = "day") -> DataFrame:
    """Readings laid out in one folder per UTC day (or ISO week, or month) of event time, read back.

    Reading declares the partition column as text, so '20240101' stays text, and a
    filter on it reads only the matching folders.
    """
    t = read_table(spark, data_dir, "equipment_temperature")
    path = fresh_path(spark, f"equipment_temperature_by_{grain}")
    write_partitioned(t, path, "trigger_time", grain, partition_col=grain)
    schema = StructType(t.schema.fields + [StructField(grain, StringType(), True)])
    return spark.read.schema(schema).parquet(path)


TEMPERATURE_DAY_PARTITIONS_SQL = """
SELECT *, strftime(timezone('UTC', trigger_time), '%Y%m%d') AS day FROM equipment_temperature
"""

COACH_SCHEMA = ("coach_id bigint, school_code int, name string, gender string, id_card string, phone string, "
                "position_name string, teach_types string, hire_date string, "
                "certificates array<struct<type_name:string,grade_name:string,grade:string>>, gmt_modify timestamp")


def coaches_document_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coach records written as a nested JSON document collection and read back with the declared schema."""
    coaches = read_table(spark, data_dir, "coaches")
    collection = fresh_path(spark, "coaches_documents")
    write_documents_overwrite(coaches, collection, fmt="json")
    return read_documents(spark, collection, fmt="json", schema=COACH_SCHEMA,
                          options={"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})

"""Which fields each source delivers, day by day, and with which types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.json import is_object, variant_type
from txnflow.functions.time import utc_day
from txnflow.schema import RECORD_FIELDS
from txnflow.sources.files import csv_line_counts, jsonl_values
from txnflow.sources.rest import elements
from txnflow.streaming.decode import record_messages

KEYS = ["source", "day", "field", "value_type"]


def json_type(value: Column) -> Column:
    """string, number, boolean, object, array or null, for a member of a JSON object."""
    t = F.coalesce(variant_type(value), F.lit("VOID"))
    return (
        F.when(t == "VOID", "null").when(t == "STRING", "string").when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array").otherwise("number")
    )


def object_fields(objects: DataFrame, source: str, day: Column) -> DataFrame:
    """How many of the JSON objects in ``_v`` have each field with each type, or miss a record field."""
    members = objects.select(day.alias("day"), F.try_variant_get("_v", "$", "map<string,variant>").alias("_m"))
    present = members.select("day", F.explode("_m").alias("field", "_value")).select("day", "field", json_type(F.col("_value")).alias("value_type"))
    lacking = F.array_except(F.array(*map(F.lit, RECORD_FIELDS)), F.map_keys("_m"))
    missing = members.select("day", F.explode(lacking).alias("field"), F.lit("missing").alias("value_type"))
    return present.union(missing).select(F.lit(source).alias("source"), *KEYS[1:]).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("records"))


def csv_fields(file_lines: DataFrame) -> DataFrame:
    """The same for CSV lines: each name in a file's header is a text field of all its lines."""
    files = csv_line_counts(file_lines)
    present = F.transform(F.array_distinct("names"), lambda n: F.struct(n.alias("field"), F.lit("string").alias("value_type")))
    lacking = F.transform(F.array_except(F.array(*map(F.lit, RECORD_FIELDS)), "names"), lambda n: F.struct(n.alias("field"), F.lit("missing").alias("value_type")))
    fields = files.select(F.lit("files").alias("source"), F.col("landing_dt").alias("day"), F.inline(F.concat(present, lacking)), "records")
    return fields.select(*KEYS, "records")


def source_schema_drift(rest_pulls: DataFrame, file_lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Records per source, day, field and type of value; ``missing`` counts records that lack a record field.

    Records that ingestion would reject count too.  ``known`` tells the record's own fields.
    """
    objects = lambda df: df.where(is_object(F.col("_v")))
    found = [
        object_fields(objects(elements(rest_pulls).withColumnRenamed("_e", "_v")), "api", F.col("landing_dt")),
        object_fields(objects(jsonl_values(file_lines)), "files", F.col("landing_dt")),
        csv_fields(file_lines),
        object_fields(record_messages(messages), "kafka", utc_day("kafka_ts")),
    ]
    rows = found[0].union(found[1]).union(found[2]).union(found[3]).groupBy(*KEYS).agg(F.sum("records").alias("records"))
    return rows.select(*KEYS, F.col("field").isin(RECORD_FIELDS).alias("known"), "records")

"""Flattening every field of the weather bodies, including those the star ignores.

The fields present are found by one distributed aggregate,
``schema_of_variant_agg`` over the bodies parsed as VARIANT.  Known fields
keep the order the service writes them in; any further field is appended,
so a new field in the payload adds a column and removes none.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.operators.reshape import flatten_structs
from starflow.plans.star_jobs import polls_path
from starflow.schemas import CONDITION, COORD
from starflow.sources.polls import poll_outcome, read_polls

# Every field this weather service is known to send, in body order.
FULL_WEATHER_PAYLOAD = T.StructType([
    T.StructField("coord", COORD),
    T.StructField("weather", T.ArrayType(CONDITION)),
    T.StructField("base", T.StringType()),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()), T.StructField("feels_like", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()), T.StructField("temp_max", T.DoubleType()),
        T.StructField("pressure", T.LongType()), T.StructField("humidity", T.LongType()),
        T.StructField("sea_level", T.LongType()), T.StructField("grnd_level", T.LongType())])),
    T.StructField("visibility", T.LongType()),
    T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType()),
                                        T.StructField("deg", T.LongType())])),
    T.StructField("clouds", T.StructType([T.StructField("all", T.LongType())])),
    T.StructField("rain", T.StructType([T.StructField("1h", T.DoubleType())])),
    T.StructField("dt", T.LongType()),
    T.StructField("sys", T.StructType([T.StructField("country", T.StringType()),
                                       T.StructField("sunrise", T.LongType()),
                                       T.StructField("sunset", T.LongType())])),
    T.StructField("timezone", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("cod", T.LongType()),
])


def variant_schema_to_spark(spark: SparkSession, text: str) -> T.DataType:
    """A ``schema_of_variant`` type string as a Spark type: objects become
    structs, decimals doubles, and values of mixed type JSON text."""
    ddl = re.sub(r"\bOBJECT<", "STRUCT<", text)
    ddl = re.sub(r"\bDECIMAL\(\d+,\s*\d+\)", "DOUBLE", ddl)
    ddl = re.sub(r"\bVARIANT\b", "STRING", ddl)
    return T.DataType.fromDDL(ddl)


def widen(declared: T.DataType, found: T.DataType | None) -> T.DataType:
    """``declared`` with the fields of ``found`` it lacks appended, recursively."""
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        extra = {f.name: f for f in found.fields}
        fields = [T.StructField(f.name, widen(f.dataType, extra.get(f.name) and extra[f.name].dataType))
                  for f in declared.fields]
        known = set(declared.fieldNames())
        fields += [f for f in found.fields if f.name not in known]
        return T.StructType(fields)
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return T.ArrayType(widen(declared.elementType, found.elementType))
    return declared


def flatten_weather_all_fields(polls: DataFrame) -> DataFrame:
    """Every field of each complete poll's weather body, named by its path;
    arrays stay whole and times stay epoch seconds."""
    spark = polls.sparkSession
    ok = poll_outcome(polls).filter(F.col("reason").isNull()).select("poll_id", "weather_body") \
        .dropDuplicates(["poll_id"])
    found_text = ok.agg(F.schema_of_variant_agg(F.parse_json("weather_body"))).first()[0]
    found = variant_schema_to_spark(spark, found_text) if found_text else None
    schema = widen(FULL_WEATHER_PAYLOAD, found)
    parsed = ok.select("poll_id", F.from_json("weather_body", schema).alias("w"))
    return flatten_structs(parsed.select("poll_id", "w.*"))


def flatten_weather_all_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All weather body fields of every complete poll, flattened by path."""
    return flatten_weather_all_fields(read_polls(spark, polls_path(data_dir)))

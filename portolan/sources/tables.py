"""Declared schemas of the landed tables and a reader that never infers types."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _B, _TS, _D = (T.StringType(), T.LongType(), T.IntegerType(),
                           T.BooleanType(), T.TimestampType(), T.DateType())


def _f(name, dtype):
    return T.StructField(name, dtype, True)


RESOURCE = T.StructType([_f("id", _S), _f("name", _S), _f("url", _S),
                         _f("datastore_active", _B)])
KV = T.StructType([_f("key", _S), _f("value", _S)])
NAMED = T.StructType([_f("name", _S)])

SCHEMAS: dict[str, T.StructType] = {
    "packages": T.StructType([
        _f("package_id", _S), _f("name", _S), _f("type", _S), _f("private", _B),
        _f("state", _S), _f("title", _S), _f("url", _S), _f("notes", _S),
        _f("detailed_info", _S), _f("is_featured", _S), _f("organization", NAMED),
        _f("extras", T.ArrayType(KV)), _f("resources", T.ArrayType(RESOURCE)),
        _f("tags", T.ArrayType(NAMED)), _f("metadata_modified", _TS), _f("ord", _L),
        _f("page_count", _L), _f("scanned_at", _TS)]),
    "responses": T.StructType([
        _f("key", _S), _f("endpoint", _S), _f("url", _S), _f("rank", _I),
        _f("attempt", _I), _f("status", _I), _f("content_type", _S), _f("body", _S),
        _f("fetched_at", _TS)]),
    "repo_snapshots": T.StructType([
        _f("tstamp", _D), _f("repository_name", _S), _f("url", _S),
        _f("forks_count", _L), _f("total_releases", _L), _f("latest_release", _S),
        _f("release_date", _S), _f("stars", _L), _f("open_issues", _L),
        _f("contributors_count", _L), _f("discussions", _B), _f("landed_at", _TS)]),
    "portal_snapshots": T.StructType([
        _f("tstamp", _TS), _f("name", _S), _f("url", _S), _f("num_datasets", _L),
        _f("num_groups", _L), _f("num_organizations", _L), _f("ckan_version", _S),
        _f("extensions", T.ArrayType(_S)), _f("landed_at", _TS)]),
    "seed_urls": T.StructType([_f("ord", _L), _f("url", _S)]),
    "translations": T.StructType([_f("text", _S), _f("source_lang", _S),
                                  _f("translated", _S)]),
    "featured_requests": T.StructType([_f("dataset_url", _S), _f("is_featured", _S)]),
    "badge_requests": T.StructType([_f("url", _S)]),
    "pages": T.StructType([_f("page_id", _L), _f("url", _S), _f("html", _S)]),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


# Layout for the landed answer table at scale: partitioned by endpoint and
# fetch day, so the endpoint and day filters of every job prune whole folders.
RESPONSES_PARTITIONS = ["endpoint", "fetched_day"]


def land_responses(responses: DataFrame, path: str, spread: int = 32) -> None:
    """Write landed answers partitioned by endpoint and UTC fetch day.  Rows of
    one (endpoint, day) folder are spread over ``spread`` writers by a hash of
    the entity, so a weekly run day of one endpoint is never one task."""
    from pyspark.sql import functions as F
    salt = F.pmod(F.xxhash64("key", "url", "attempt"), F.lit(spread))
    (responses.withColumn("fetched_day", F.to_date("fetched_at"))
     .repartition("endpoint", "fetched_day", salt)
     .write.mode("append").partitionBy(*RESPONSES_PARTITIONS).parquet(path))


def read_landed_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read answers written by ``land_responses`` with the declared columns."""
    return spark.read.parquet(path).select(*[f.name for f in SCHEMAS["responses"].fields])

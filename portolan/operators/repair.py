"""Present addresses of repositories that were renamed, moved or re-cased.

Each repository's latest answer names it as its host does now, which points
either to itself or to another name.  Chains of such pointers are followed by
doubling: after n joins every name has moved 2^n steps on, so a long chain
costs a few joins of the moved repositories alone, never a walk on one machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions.answers import is_json_object, parsed, vget
from portolan.functions.urls import is_blank, repo_full_name

REPO_BASE = "https://github.com/"


def latest_names(responses: DataFrame) -> DataFrame:
    """(``repo`` in lower case, ``seen``: time and present full name) from each repository's latest usable answer."""
    v = parsed("body")
    name = F.when(F.schema_of_variant(vget(v, "$.full_name", "variant")) == "STRING", vget(v, "$.full_name", "string"))
    usable = (F.col("endpoint") == "repo") & (F.col("status") == 200) & is_json_object("body")
    return (responses.where(usable)
            .select(F.lower("key").alias("repo"), F.struct("fetched_at", F.when(~is_blank(name), name).alias("full_name")).alias("seen"))
            .groupBy("repo").agg(F.max(F.when(F.col("seen.full_name").isNotNull(), F.col("seen"))).alias("seen"))
            .where(F.col("seen").isNotNull()))


def present_names(names: DataFrame, work: str) -> DataFrame:
    """(``repo``, ``present``): the last full name on each repository's chain of pointers.

    A chain that comes back to itself ends at the name its most recent answer
    gives.  Each doubling is written below ``work``, so that neither the plan nor
    the work lost with an executor grows with the number of joins."""
    spark = names.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(work, name))
        return spark.read.schema(df.schema).parquet(os.path.join(work, name))

    target = F.lower("seen.full_name")
    names = written(names, "names")
    settled = names.where(target == F.col("repo")).select("repo", F.col("seen.full_name").alias("own"))
    steps = written(names.where(target != F.col("repo")).select(
        "repo", target.alias("at"), F.col("seen.full_name").alias("last"), F.col("seen").alias("newest")), "steps0")
    ahead = [F.col("repo").alias("at"), F.col("at").alias("next"), F.col("last").alias("next_last"), F.col("newest").alias("next_newest")]
    for i in range(steps.count().bit_length()):
        if steps.join(steps.select(ahead[0]), "at", "left_semi").isEmpty():
            break
        steps = written(steps.join(steps.select(*ahead), "at", "left").select(
            "repo", F.coalesce("next", "at").alias("at"), F.coalesce("next_last", "last").alias("last"),
            F.greatest("newest", "next_newest").alias("newest")), f"steps{i + 1}")
    # What still moves now stands inside a cycle and has seen all of it.
    moved = (steps.join(steps.select(ahead[0], ahead[3]), "at", "left")
             .join(settled.withColumnRenamed("repo", "at"), "at", "left")
             .select("repo", F.coalesce("next_newest.full_name", "own", "last").alias("present")))
    return settled.select("repo", F.col("own").alias("present")).unionByName(moved)


def repair_links(repos: DataFrame, present: DataFrame) -> DataFrame:
    """Each repository link beside its present address, and how the two differ.

    ``current`` links are right as they are, ``respelled`` ones differ in writing
    alone, ``moved`` ones name another repository, and of ``unknown`` ones no
    answer tells."""
    links = repos.where(F.col("github_url").isNotNull()).withColumn("repo", F.lower(repo_full_name("github_url")))
    url = F.concat(F.lit(REPO_BASE), F.col("present"))
    outcome = (F.when(F.col("present").isNull(), "unknown").when(url == F.col("github_url"), "current")
               .when(F.lower("present") != F.col("repo"), "moved").otherwise("respelled"))
    return links.join(present, "repo", "left").select(
        "package_id", "name", "github_url", url.alias("present_url"), outcome.alias("outcome"))

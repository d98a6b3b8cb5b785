"""URL filter: host rules first, a character language model for the rest.

Two smoothed variable-order Markov models are counted over the URLs that the
rules accept and reject.  A URL without a rule is judged by the difference of
its log-likelihoods under the two, per character, against a threshold that is
calibrated on rule-decided URLs left out of the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.columns import let
from portolan.llm.tables import saved

#: (host and path prefix, verdict); a rule holds for the host and its subdomains.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(F.regexp_extract(rest, r"(?s)^[^?#]*", 0), F.lit(""))
    slash = F.instr(rest, "/")
    host = F.when(slash > 0, rest.substr(F.lit(1), slash - 1)).otherwise(rest)
    path = F.when(slash > 0, rest.substr(slash, F.length(rest))).otherwise("")
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(text: Column, order: int) -> Column:
    """Each character of ``text`` behind its ``order`` predecessors (padded in front), one string each."""
    chars = F.concat(F.array_repeat(F.lit("\x02"), order), F.split(F.concat(text, F.lit("\x03")), ""))
    return let(F.filter(chars, lambda c: c != ""), lambda c: F.transform(
        F.sequence(F.lit(1), F.size(c) - order), lambda i: F.array_join(F.slice(c, i, order + 1), "")))


def gram_scores(counts: DataFrame, order: int, weight: float = 2.0) -> DataFrame:
    """Log-likelihood ratio (accepted to rejected) of each gram's last character.

    ``counts`` has gram, good and bad.  An estimate of order k leans on that
    of order k - 1 as if it had been seen ``weight`` times; order 0 leans on
    an even spread over 256 characters.
    """
    scored = counts.select("gram", F.lit(1 / 256).alias("p_good"), F.lit(1 / 256).alias("p_bad"))
    for k in range(order + 1):
        seen = counts.groupBy(F.substring("gram", order + 1 - k, k + 1).alias("s")).agg(
            F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        context = counts.groupBy(F.substring("gram", order + 1 - k, k).alias("c")).agg(
            F.sum("good").alias("of_good"), F.sum("bad").alias("of_bad"))
        seen = seen.withColumn("c", F.substring("s", 1, k)).join(context, "c").drop("c")
        scored = (scored.withColumn("s", F.substring("gram", order + 1 - k, k + 1)).join(seen, "s").select(
            "gram", *[((F.col(x) + weight * F.col(f"p_{x}")) / (F.col(f"of_{x}") + weight)).alias(f"p_{x}")
                      for x in ("good", "bad")]))
    return scored.select("gram", F.log(F.col("p_good") / F.col("p_bad")).alias("ratio"))


def _threshold(scores: DataFrame) -> float:
    """The cut with the fewest errors per class on held-out scores; 0 if a class is missing.

    Scores are counted in steps of 0.01 between -20 and 20, so at most 4,001
    rows reach the caller however many URLs there are.
    """
    step = F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "score")), 2)
    bins = sorted((r.step, r.good, r.bad) for r in scores.groupBy(step.alias("step")).agg(
        F.sum((F.col("verdict") == "allow").cast("int")).alias("good"),
        F.sum((F.col("verdict") == "block").cast("int")).alias("bad")).collect())
    good, bad = sum(b[1] for b in bins), sum(b[2] for b in bins)
    if not good or not bad:
        return 0.0
    best, cut, below_good, below_bad = 1.0, bins[0][0], 0, 0
    for i, (at, g, b) in enumerate(bins):
        below_good, below_bad = below_good + g, below_bad + b
        error = below_good / good + 1 - below_bad / bad
        if error < best:
            best, cut = error, (at + bins[min(i + 1, len(bins) - 1)][0]) / 2
    return float(cut)


def filter_urls(spark: SparkSession, pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES,
                order: int = 4) -> DataFrame:
    """Each row's id, host, path, rule, verdict (allow or block) and score.

    The verdict is that of the longest fitting rule, else allow if the
    model's score reaches the calibrated threshold.  The score is null where
    a rule decides.  Equal URLs get equal verdicts; a null or empty URL has no
    evidence beyond its end mark and is judged by that.  One URL in ten of
    those that rules decide calibrates the threshold and is not counted.
    """
    host, path = split_url(F.col(url_col))
    judged = (pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
              .withColumn("r", matching_rule(F.col("host"), F.col("path"), rules)))
    # One row per distinct address: a popular one is scored once.
    texts = saved(spark, judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.first("r").alias("r"))
                  .withColumn("text", F.concat("host", "path"))
                  .withColumn("role", F.when(F.col("r").isNull(), "judge").when(F.crc32("text") % 10 == 0, "calibrate")
                              .otherwise("count")), "urls")
    grams = texts.select("host", "path", "role", "n", "r.verdict", F.explode(_grams(F.col("text"), order)).alias("gram"))
    learned = F.col("role") == "count"
    counts = saved(spark, grams.groupBy("gram").agg(*[
        F.sum(F.when(learned & (F.col("verdict") == v), F.col("n")).otherwise(0)).alias(name)
        for v, name in (("allow", "good"), ("block", "bad"))]), "urls")
    ratios = gram_scores(counts, order)
    scores = saved(spark, grams.where(~learned).join(ratios, "gram").groupBy("host", "path", "role", "verdict")
                   .agg(F.avg("ratio").alias("score")), "urls")
    cut = _threshold(scores.where("role = 'calibrate'"))
    scores = scores.where("role = 'judge'").select("host", "path", "score")
    return judged.join(scores, ["host", "path"], "left").select(
        id_col, "host", "path", "r.rule",
        F.coalesce("r.verdict", F.when(F.col("score") >= cut, "allow").otherwise("block")).alias("verdict"), "score")


def filter_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return filter_urls(spark, spark.read.parquet(f"{sf_dir}/pages.parquet"))

"""Language identification trained with Spark on labelled texts.

A multinomial naive Bayes model over word and character-trigram features.
Training is two aggregates (feature counts per language and totals); scoring
is an explode, a join to the feature table and a per-text sum, so both grow
with the data on the cluster.  Texts are scored once per distinct normalized
text (trimmed, lower-cased), which also makes the answer independent of case
and edge white space.

A small profile of very common function words per language seeds the counts,
so a language with few labelled rows is still recognised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions import vocab

# Common function words of each language, used as prior counts.
SEED_WORDS = {
    "en": "the of and to in is for on with by from that this are at as be an or it we our about",
    "es": "el la los las de del y en que para por con un una es al se su sobre desde entre",
    "fr": "le la les de des du et en un une pour sur dans avec est au aux par sans sous qui",
    "de": "der die das den dem des und in ist mit von zu auf für nicht ein eine über unter zwischen",
    "fi": "ja on ei se että oli ovat kanssa mutta tai myös kun joka sekä tämä vuonna",
    "it": "il lo la gli le di del della e in per con su tra un una che non sono senza sotto",
    "pt": "o a os as de do da dos das e em um uma para com por não sem sob no na",
    "nl": "de het een van en in op voor met te is aan zijn niet zonder onder tussen",
}
SEED_WEIGHT = 3.0
MIN_CHARS = 10


def normalized(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def features(norm: Column) -> Column:
    """Word features and padded character trigrams of a normalized text."""
    words = F.filter(F.split(norm, r"[^\p{L}]+"), lambda w: w != "")
    word_f = F.transform(words, lambda w: F.concat(F.lit("w:"), w))
    padded = F.transform(words, lambda w: F.concat(F.lit(" "), w, F.lit(" ")))
    grams = F.flatten(F.transform(padded, lambda p: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(p) - 2, F.lit(1))),
        lambda i: F.concat(F.lit("c:"), F.substring(p, i, 3)))))
    return F.concat(word_f, grams)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "source_lang") -> DataFrame:
    """Feature table: one row per feature with a log-probability per language,
    plus a row with feature null holding the unseen-feature log-probabilities."""
    langs = vocab.LANGUAGES
    spark = labelled.sparkSession
    seed = spark.createDataFrame(
        [(lang, "w:" + w, SEED_WEIGHT) for lang, ws in SEED_WORDS.items() for w in ws.split()],
        "lang string, feature string, n double")
    obs = (labelled.where(F.col(label_col).isin(*langs))
           .select(F.col(label_col).alias("lang"),
                   F.explode(features(normalized(F.col(text_col)))).alias("feature"))
           .groupBy("lang", "feature").agg(F.count(F.lit(1)).cast("double").alias("n")))
    counts = obs.unionByName(seed).groupBy("feature").pivot("lang", langs).agg(F.sum("n")).na.fill(0.0)
    totals = counts.agg(*[F.sum(l).alias(l) for l in langs], F.count(F.lit(1)).alias("v"))
    j = counts.crossJoin(F.broadcast(totals.select(*[F.col(l).alias(f"t_{l}") for l in langs], "v")))
    model = j.select("feature", *[F.log((F.col(l) + 1.0) / (F.col(f"t_{l}") + F.col("v"))).alias(l)
                                  for l in langs])
    unseen = totals.select(F.lit(None).cast("string").alias("feature"),
                           *[F.log(1.0 / (F.col(l) + F.col("v"))).alias(l) for l in langs])
    return model.unionByName(unseen)


def score(texts: DataFrame, model: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``lang``, ``probability`` and ``runner_up`` to every row; null when the
    trimmed text is shorter than ten characters."""
    langs = vocab.LANGUAGES
    norm = normalized(F.col(text_col))
    keyed = texts.withColumn("_norm", norm)
    # Features travel with a short key, never with the text itself.
    key = F.when(F.length("_norm") >= MIN_CHARS, F.sha2("_norm", 256))
    keyed = keyed.withColumn("_key", key)
    distinct = keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.first("_norm").alias("_norm"))
    feats = (distinct.select("_key", F.explode(features(F.col("_norm"))).alias("feature"))
             .groupBy("_key", "feature").agg(F.count("*").alias("_n")))
    known = model.where(F.col("feature").isNotNull())
    unseen = model.where(F.col("feature").isNull()).select(*[F.col(l).alias(f"u_{l}") for l in langs])
    scored = (feats.join(known, "feature", "left").crossJoin(F.broadcast(unseen))
              .groupBy("_key")
              .agg(*[F.sum(F.col("_n") * F.coalesce(F.col(l), F.col(f"u_{l}"))).alias(l) for l in langs]))
    arr = F.array(*[F.struct(F.col(l).alias("ll"), F.lit(l).alias("lang")) for l in langs])
    ranked = F.reverse(F.array_sort(arr))
    best, second = F.get(ranked, 0), F.get(ranked, 1)
    denom = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.exp(x["ll"] - best["ll"]))
    labelled = scored.select(
        "_key", best["lang"].alias("lang"), (F.lit(1.0) / denom).alias("probability"),
        second["lang"].alias("_second"),
        (F.exp(second["ll"] - best["ll"]) / denom).alias("_second_p"))
    runner = F.when(F.col("_second_p") > 0.01, F.col("_second"))
    return (keyed.join(labelled, "_key", "left")
            .withColumn("runner_up", runner)
            .drop("_norm", "_key", "_second", "_second_p"))


def detect_language(translations: DataFrame) -> DataFrame:
    """Label every translation request with a language and a confidence, using a
    model trained on the requests' own labels."""
    model = train(translations)
    return score(translations, model).select("text", "source_lang", "lang", "probability")


def holdout_accuracy(labelled: DataFrame, buckets: int = 5) -> DataFrame:
    """Cross-validated accuracy on rows of at least 40 characters: rows are split
    by a hash of their normalized text, so a text never meets its own copy."""
    fold = F.pmod(F.xxhash64(normalized(F.col("text"))), F.lit(buckets))
    data = labelled.withColumn("_fold", fold)
    parts = []
    for k in range(buckets):
        model = train(data.where(F.col("_fold") != k))
        test = data.where((F.col("_fold") == k) & (F.length(normalized(F.col("text"))) >= 40))
        parts.append(score(test, model).select("source_lang", "lang"))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.agg(F.count(F.lit(1)).alias("n"),
                    F.avg((F.col("lang") == F.col("source_lang")).cast("double")).alias("accuracy"))


__all__ = ["train", "score", "detect_language", "holdout_accuracy", "features"]

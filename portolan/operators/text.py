"""Titles and descriptions of portals, from landed status answers and pages.

HTML is parsed in ``mapInPandas`` tasks (the standard library parser), only
for the pages that can still decide a result; everything else is built-in
expressions, first-by-order aggregates and joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions import html as H
from portolan.functions import text as T
from portolan.functions import vocab
from portolan.functions.answers import first_by, is_json_object, parsed, vget
from portolan.functions.urls import is_blank, site_key, trim_ws
from portolan.operators import language


def _ordered() -> list[Column]:
    return [F.col("rank"), F.col("attempt"), F.col("fetched_at"), F.xxhash64("body")]


def keyed_seeds(seeds: DataFrame) -> DataFrame:
    return seeds.withColumn("key", site_key("url"))


def _html_map(kind: str):
    metas = list(vocab.TITLE_META)
    containers = list(vocab.ABOUT_CONTAINERS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if kind == "title":
                out = [H.page_title(x, metas) for x in b["body"]]
            else:
                out = [H.about_paragraphs(x, containers) for x in b["body"]]
            yield pd.DataFrame({"key": b["key"], "rank": b["rank"], "attempt": b["attempt"],
                                "fetched_at": b["fetched_at"], "text": out})
    return run


_HTML_OUT = "key string, rank int, attempt int, fetched_at timestamp, text string"


def api_titles(responses: DataFrame) -> DataFrame:
    """Per key: title and locale of the first status answer (by rank) with a
    non-empty site title, read under ``result`` or at the top level."""
    v = parsed("body")
    res = vget(v, "$.result", "variant")
    res_obj = F.startswith(F.coalesce(F.to_json(res), F.lit("")), F.lit("{"))
    title = F.when(res_obj, vget(res, "$.site_title", "string")).otherwise(
        vget(v, "$.site_title", "string"))
    locale = F.when(res_obj, vget(res, "$.locale_default", "string")).otherwise(
        vget(v, "$.locale_default", "string"))
    rows = (responses.where((F.col("endpoint") == "status") & (F.col("status") == 200)
                            & is_json_object("body"))
            .select("key", "rank", "attempt", "fetched_at", "body",
                    trim_ws(title).alias("title"), locale.alias("locale")))
    # Answers without a title sort last and are dropped after the aggregate, so
    # the body is parsed once (a filter here would be pushed below the parse
    # and parse every body twice).
    empty = F.coalesce(F.col("title") == "", F.lit(True))
    best = first_by(rows, ["key"], [empty] + _ordered(),
                    {"empty": empty, "title": F.col("title"), "locale": F.col("locale")})
    return best.where(~F.col("empty")).drop("empty")


def _first_pages(responses: DataFrame, endpoint: str, keys: DataFrame) -> DataFrame:
    pages = responses.where((F.col("endpoint") == endpoint) & (F.col("status") == 200))
    return pages.join(keys, "key", "left_semi")


def extract_page_titles(seeds: DataFrame, responses: DataFrame) -> DataFrame:
    """Raw title and locale per seed, from status answers, else the home page."""
    seeds_k = keyed_seeds(seeds)
    keys = seeds_k.select("key").where(F.col("key") != "").distinct()
    api = api_titles(responses.join(keys, "key", "left_semi"))
    need = keys.join(api.select("key"), "key", "left_anti")
    home = first_by(_first_pages(responses, "home", need), ["key"], _ordered(),
                    {"rank": F.col("rank"), "attempt": F.col("attempt"),
                     "fetched_at": F.col("fetched_at"), "body": F.col("body")})
    home_t = home.mapInPandas(_html_map("title"), _HTML_OUT).select(
        "key", F.col("text").alias("html_title"))
    j = seeds_k.join(api, "key", "left").join(home_t, "key", "left")
    title = F.coalesce(F.col("title"), F.col("html_title"))
    source = F.when(F.col("title").isNotNull(), F.lit("api")).when(
        F.col("html_title").isNotNull(), F.lit("html"))
    return j.select("ord", title.alias("title"),
                    F.when(F.col("title").isNotNull(), F.col("locale")).alias("locale"),
                    source.alias("source"))


def extract_about_text(seeds: DataFrame, responses: DataFrame) -> DataFrame:
    """Descriptive paragraphs per seed from the first about page yielding text."""
    seeds_k = keyed_seeds(seeds)
    keys = seeds_k.select("key").where(F.col("key") != "").distinct()
    pages = _first_pages(responses, "about", keys).select("key", "rank", "attempt",
                                                           "fetched_at", "body")
    texts = pages.mapInPandas(_html_map("about"), _HTML_OUT).where(F.col("text").isNotNull())
    best = first_by(texts, ["key"], [F.col("rank"), F.col("attempt"), F.col("fetched_at"),
                                     F.col("text")], {"about_text": F.col("text")})
    return seeds_k.join(best, "key", "left").select("ord", "about_text")


def slugify_titles(titles: DataFrame) -> DataFrame:
    return titles.select("ord", "title", T.slugify(F.col("title")).alias("name"))


def flag_default_titles(titles: DataFrame) -> DataFrame:
    return titles.select("ord", "title", T.is_default_title(F.col("title")).alias("is_default"))


def flag_default_descriptions(about: DataFrame) -> DataFrame:
    return about.select("ord", T.is_default_description(F.col("about_text")).alias("is_default"))


def format_bilingual(translations: DataFrame) -> DataFrame:
    return translations.select("text", "source_lang",
                               T.bilingual("text", "source_lang", "translated").alias("description"))


def translation_answers(translations: DataFrame) -> DataFrame:
    """One answer per trimmed source text: the smallest non-null translation and
    its source language."""
    ok = translations.where(F.col("translated").isNotNull()).withColumn(
        "_src", trim_ws(F.col("text")))
    return first_by(ok, ["_src"], [F.col("translated"), F.col("source_lang")],
                    {"translated": trim_ws(F.col("translated")),
                     "answer_lang": F.col("source_lang")})


def flag_non_english(titles: DataFrame, translations: DataFrame) -> DataFrame:
    """Per title: the character, accent, stop-word and detector tests and their OR."""
    model = language.train(translations)
    scored = language.score(titles, model, "title")
    return scored.select(
        "ord", "title",
        T.non_english_by_text(F.col("title")).alias("by_text"),
        F.col("lang").alias("detected_lang"), F.col("probability"),
        T.non_english(F.col("title"), F.col("lang"), F.col("probability"),
                      F.col("runner_up")).alias("is_non_english"))


def _title_rows(titles: DataFrame, model: DataFrame) -> DataFrame:
    """Titles need translating when the locale names another language, else when
    the non-English tests say so."""
    t = language.score(titles, model, "title")
    locale = F.lower(F.coalesce(F.col("locale"), F.lit("")))
    by_locale = (locale != "") & ~locale.startswith("en")
    need = F.when(is_blank(F.col("title")), F.lit(False)).when(by_locale, F.lit(True)).otherwise(
        T.non_english(F.col("title"), F.col("lang"), F.col("probability"), F.col("runner_up")))
    return t.select("ord", F.lit("title").alias("field"), F.col("title").alias("text"),
                    need.alias("needs_translation"),
                    F.when(by_locale, F.split(locale, "[-_]").getItem(0)).otherwise(
                        F.col("lang")).alias("source_lang"))


def _description_rows(about: DataFrame, model: DataFrame) -> DataFrame:
    """Descriptions need translating when the detector says non-English above 0.7."""
    d = language.score(about, model, "about_text")
    need = F.coalesce((F.col("lang") != "en") & (F.col("probability") > 0.7), F.lit(False))
    return d.select("ord", F.lit("description").alias("field"),
                    F.col("about_text").alias("text"), need.alias("needs_translation"),
                    F.col("lang").alias("source_lang"))


def _join_answers(rows: DataFrame, translations: DataFrame) -> DataFrame:
    j = rows.withColumn("_src", trim_ws(F.col("text"))).join(
        translation_answers(translations), "_src", "left")
    translated = F.when(F.col("needs_translation"), F.col("translated"))
    return j.select(
        "ord", "field", "text", "needs_translation", "source_lang",
        translated.alias("translated"),
        (F.col("needs_translation") & translated.isNull()).alias("untranslated"))


def attach_translations(titles: DataFrame, about: DataFrame, translations: DataFrame) -> DataFrame:
    """Rows (ord, field) for titles and descriptions: whether each needs a
    translation, the joined answer, and whether it stays untranslated."""
    model = language.train(translations)
    rows = _title_rows(titles, model).unionByName(_description_rows(about, model))
    return _join_answers(rows, translations)


def resolve_site_titles(seeds: DataFrame, responses: DataFrame, translations: DataFrame,
                        titles: DataFrame | None = None, model: DataFrame | None = None) -> DataFrame:
    """Readable English title and URL-friendly name per seed portal.

    A translated title reads ``English (original)``; a missing or placeholder
    title falls back to the address without scheme or trailing slashes."""
    titles = titles if titles is not None else extract_page_titles(seeds, responses)
    model = model if model is not None else language.train(translations)
    att = _join_answers(_title_rows(titles, model), translations)
    j = (seeds.join(titles, "ord", "left")
         .join(att.select("ord", "translated"), "ord", "left"))
    raw = trim_ws(F.col("title"))
    key = site_key("url")
    bare = F.regexp_replace(F.regexp_replace(F.col("_key"), r"^https?://", ""), "/+$", "")
    staged = j.select("ord", "url", key.alias("_key"), raw.alias("_raw"), F.col("translated"))
    shown = F.coalesce(F.col("translated"), F.col("_raw"))
    final = F.when(F.col("translated").isNotNull(),
                   F.concat(F.col("translated"), F.lit(" ("), F.col("_raw"), F.lit(")"))).otherwise(F.col("_raw"))
    good = F.col("_raw").isNotNull() & (F.col("_raw") != "") & ~T.is_default_title(shown)
    title = F.when(F.col("_key") == "", F.lit("")).when(good, final).otherwise(bare)
    titled = staged.select("ord", "url", "_key", title.alias("title"), bare.alias("_bare"))
    name = F.when(F.col("_key") == "", F.lit("")).otherwise(
        F.coalesce(T.slugify(F.col("title")), T.slugify(F.col("_bare"))))
    return titled.select("ord", "url", "title", name.alias("name"))


def resolve_descriptions(seeds: DataFrame, responses: DataFrame, translations: DataFrame,
                         about: DataFrame | None = None, model: DataFrame | None = None) -> DataFrame:
    """Detailed description per seed: about text over 100 characters, translated
    when the detector is sure it is not English, laid out bilingually, and
    dropped when it is stock software text."""
    about = about if about is not None else extract_about_text(seeds, responses)
    model = model if model is not None else language.train(translations)
    long_about = about.where(F.length("about_text") > 100)
    att = _join_answers(_description_rows(long_about, model), translations)
    j = seeds.join(about, "ord", "left").join(
        att.select("ord", "translated", "source_lang"), "ord", "left")
    text = F.col("about_text")
    was = F.col("translated").isNotNull()
    desc = (F.when(text.isNull() | (F.length(text) <= 100), F.lit(None).cast("string"))
            .when(was & T.is_default_description(F.col("translated")), F.lit(None).cast("string"))
            .when(was, T.bilingual(text, F.col("source_lang"), F.col("translated")))
            .when(T.is_default_description(text), F.lit(None).cast("string"))
            .otherwise(text))
    return j.select("ord", "url", desc.alias("detailed_description"))

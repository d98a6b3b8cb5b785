"""Column functions that read places out of hosts and free text.

The country table is small and fixed (about 250 ISO codes), so it is applied
as a literal map inside the projection rather than as a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from portolan.functions import vocab
from portolan.functions.urls import is_blank, trim_ws


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _null_s() -> Column:
    return F.lit(None).cast("string")


def country_map() -> Column:
    pairs = []
    for code, name in vocab.iso_countries():
        pairs += [F.lit(code), F.lit(name)]
    return F.create_map(*pairs)


def tld_of(host) -> Column:
    """Last dot-separated label of a host, port removed; null for generic
    suffixes and for an empty host."""
    h = _c(host)
    last = F.regexp_extract(F.regexp_replace(h, r":[^:]*$", ""), r"([^.]*)$", 1)
    return F.when((h.isNull()) | (h == "") | last.isin(*vocab.GENERIC_TLDS) | (last == ""),
                  _null_s()).otherwise(last)


def country_code_of(tld) -> Column:
    up = F.upper(_c(tld))
    return F.when(F.try_element_at(country_map(), up).isNotNull(), up)


def country_name_of(code) -> Column:
    return F.try_element_at(country_map(), _c(code))


def place_from_host(host) -> Column:
    """``City, State`` for ``<city><st>.gov`` hosts of six US states, else the
    first known city name contained in the host, capitalized; else null."""
    h = F.regexp_replace(_c(host), r"^www\.", "")
    states = "|".join(s for s, _ in vocab.US_STATES)
    m = F.regexp_extract(h, r"([a-z]+)(" + states + r")\.gov", 0)
    city = F.regexp_extract(h, r"([a-z]+)(?:" + states + r")\.gov", 1)
    st = F.regexp_extract(h, r"[a-z]+(" + states + r")\.gov", 1)
    state_name = F.create_map(*[x for s, n in vocab.US_STATES for x in (F.lit(s), F.lit(n))])
    us = F.concat(F.upper(F.substring(city, 1, 1)), F.substring(city, 2, 1 << 20), F.lit(", "),
                  F.try_element_at(state_name, st))
    cities = None
    for name in vocab.CITIES:
        val = F.lit(name[0].upper() + name[1:])
        cities = F.when(h.contains(name), val) if cities is None else cities.when(h.contains(name), val)
    return F.when(h.isNull() | (h == ""), _null_s()).when(m != "", us).otherwise(cities)


def normalize_region(c) -> Column:
    """An allowed region (after trimming) is kept; else the first ordered
    substring hit of the lower-cased text; else (and for blank)
    ``Global / Uncertain``."""
    c = trim_ws(_c(c))
    low = F.lower(c)
    expr = F.when(c.isin(*vocab.REGIONS), c)
    for sub, region in vocab.REGION_SUBSTRINGS:
        expr = expr.when(low.contains(sub), F.lit(region))
    return F.when(is_blank(c), F.lit(vocab.UNCERTAIN_REGION)).otherwise(
        expr.otherwise(F.lit(vocab.UNCERTAIN_REGION)))


def is_broad_location(c) -> Column:
    """True for blank text, a continent or region name, or text naming a broad
    keyword; case and edge spaces are ignored."""
    c = _c(c)
    t = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    kw = reduce(lambda a, b: a | b, [t.contains(k) for k in vocab.BROAD_KEYWORDS])
    return F.when(is_blank(c), F.lit(True)).otherwise(t.isin(*vocab.BROAD_LOCATIONS) | kw)

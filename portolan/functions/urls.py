"""Column functions for portal, repository and catalog addresses.

Everything here is a built-in Spark expression, so it runs inside
whole-stage codegen and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (Java's \s misses a no-break space without (?U)).
_EDGE_WS = r"(?U)^\s+|\s+$"
_SCHEME_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Trim Unicode white space (tabs, newlines, no-break spaces) at both ends."""
    return F.regexp_replace(_c(c), _EDGE_WS, "")


def is_blank(c) -> Column:
    """True for null or all-white-space text."""
    c = _c(c)
    return c.isNull() | ~c.rlike(r"(?U)\S")


def add_scheme(c) -> Column:
    """Prefix ``https://`` unless the text starts with lower-case http:// or https://."""
    c = _c(c)
    return F.when(c.startswith("http://") | c.startswith("https://"), c).otherwise(
        F.concat(F.lit("https://"), c))


def strip_trailing_slashes(c) -> Column:
    return F.regexp_replace(_c(c), "/+$", "")


def site_key(c) -> Column:
    """The key a portal is fetched under: trimmed, scheme added, trailing slashes
    removed.  Blank (or null) input gives empty text."""
    t = trim_ws(_c(c))
    return F.when(is_blank(t), F.lit("")).otherwise(strip_trailing_slashes(add_scheme(t)))


def clean_url(c) -> Column:
    """Catalog-side cleaning: trimmed, scheme added, needs a non-empty authority,
    keeps trailing slashes.  Blank or hostless input gives null."""
    t = trim_ws(_c(c))
    p = add_scheme(t)
    authority = F.regexp_extract(p, r"//([^/?#]*)", 1)
    return F.when(is_blank(t) | (authority == ""), F.lit(None).cast("string")).otherwise(p)


def host_of(c) -> Column:
    """Lower-cased authority (port kept) of the trimmed url; empty text when the url
    has no ``scheme://`` part."""
    return F.lower(F.regexp_extract(trim_ws(_c(c)), _SCHEME_AUTHORITY, 1))


def repo_full_name(c) -> Column:
    """``owner/repo`` from a repository URL: the last two path segments after
    trimming white space and trailing slashes."""
    return F.substring_index(strip_trailing_slashes(trim_ws(_c(c))), "/", -2)


# A repository link: scheme, github.com/, owner and name of letters, digits,
# `_`, `.`, `-`, and an optional slash; case is ignored.
REPO_LINK = r"(?i)(https?://github\.com/[A-Za-z0-9_.\-]+/[A-Za-z0-9_.\-]+/?)"


def repo_link(c) -> Column:
    """First repository link in a text, with trailing slashes then one ``.git``
    stripped and a lower-case ``http://github.com`` upgraded to https; else null."""
    m = F.regexp_extract(F.coalesce(_c(c), F.lit("")), REPO_LINK, 1)
    m = F.regexp_replace(F.regexp_replace(m, "/+$", ""), r"\.git$", "")
    m = F.regexp_replace(m, "^http://github\\.com", "https://github.com")
    return F.when(m == "", F.lit(None).cast("string")).otherwise(m)

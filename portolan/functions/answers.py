"""Column functions over landed remote answers (the ``responses`` table).

Bodies are parsed with ``try_parse_json`` into VARIANT, which is null for
truncated JSON, HTML challenge pages and other non-JSON text, so a bad body
never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from portolan.functions import vocab


def parsed(body="body") -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(b)


def is_json(body="body") -> Column:
    return parsed(body).isNotNull()


def is_json_object(body="body") -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return F.regexp_like(F.coalesce(b, F.lit("")), F.lit(r"^\s*\{")) & parsed(b).isNotNull()


def vget(v: Column, path: str, dtype: str) -> Column:
    """Typed field of a variant; null when absent or of another type."""
    return F.try_variant_get(v, path, dtype)


def success(v: Column) -> Column:
    return vget(v, "$.success", "boolean")


def is_action(endpoint="endpoint") -> Column:
    e = F.col(endpoint) if isinstance(endpoint, str) else endpoint
    return e.isin(*vocab.ACTION_ENDPOINTS)


def list_len(v: Column, path: str = "$.result") -> Column:
    """Length of a JSON list at ``path``, else null."""
    return F.size(vget(v, path, "array<variant>"))


def first_by(df, keys: list[str], order: list[Column], payload: dict[str, Column]):
    """Per ``keys``, the payload of the row smallest in ``order``.

    Written as ``min`` over a struct led by the ordering keys: a declarative
    aggregate that Spark combines map-side before the shuffle, so even a key
    holding a large share of all rows reaches the exchange as one row per task."""
    st = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                  *[c.alias(n) for n, c in payload.items()])
    return (df.groupBy(*keys).agg(F.min(st).alias("_m"))
            .select(*keys, *[F.col("_m")[n].alias(n) for n in payload]))


def model_content(body="body") -> Column:
    """First choice's message content of a model answer, NUL characters removed."""
    v = parsed(body)
    content = vget(v, "$.choices[0].message.content", "string")
    return F.replace(content, F.lit("\u0000"), F.lit(""))

"""Repository manifest files (YAML) read into typed columns.

YAML has no Spark reader, so bodies are parsed by an Arrow-batched pandas
UDF.  Scalars are read as text: only ``null``/``~``/empty resolve to null,
so an unquoted version such as ``2.10`` stays ``2.10`` instead of becoming
the number 2.1.
"""

from __future__ import annotations

import pandas as pd
import yaml
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

SCALAR_FIELDS = ["title", "notes", "detailed_info", "publisher", "extension_type", "license",
                 "contact_name", "contact_email", "url", "organization_url"]
LIST_FIELDS = ["tags", "ckan_version"]

MANIFEST_TYPE = T.StructType(
    [T.StructField("ok", T.BooleanType()), T.StructField("is_mapping", T.BooleanType())]
    + [T.StructField(f, T.StringType()) for f in SCALAR_FIELDS]
    + [T.StructField(f, T.ArrayType(T.StringType())) for f in LIST_FIELDS])


class _TextLoader(yaml.SafeLoader):
    """Safe loader whose only implicit type is null: numbers, booleans and
    dates stay as written."""


_TextLoader.yaml_implicit_resolvers = {
    k: [(tag, rx) for tag, rx in v if tag == "tag:yaml.org,2002:null"]
    for k, v in yaml.SafeLoader.yaml_implicit_resolvers.items()
}


def _text(v):
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        return yaml.safe_dump(v, default_flow_style=True).strip()
    return str(v)


def parse_manifest(body: str | None) -> dict:
    """Parse one manifest body; ``ok`` is false when it is not valid YAML."""
    out = {"ok": False, "is_mapping": False}
    out.update({f: None for f in SCALAR_FIELDS + LIST_FIELDS})
    if body is None:
        return out
    try:
        doc = yaml.load(body.replace("\x00", ""), Loader=_TextLoader)
    except Exception:
        return out
    out["ok"] = True
    if isinstance(doc, dict):
        out["is_mapping"] = True
        for f in SCALAR_FIELDS:
            out[f] = _text(doc.get(f))
        for f in LIST_FIELDS:
            v = doc.get(f)
            out[f] = [_text(x) for x in v] if isinstance(v, list) else None
    return out


@pandas_udf(MANIFEST_TYPE)
def manifest_struct(body: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([parse_manifest(b) for b in body],
                        columns=["ok", "is_mapping"] + SCALAR_FIELDS + LIST_FIELDS)


def parsed_manifest(body: Column) -> Column:
    return manifest_struct(body)


def yaml_parses(body: Column) -> Column:
    return manifest_struct(body)["ok"]

"""Stage tables at the edges: header CSV files, column conformance and run stamps.

Inside a job every stage is a DataFrame; CSV is only for exchanging stage
files with other tools.  Files are read with a declared schema (never
inferred) and written as one header file in a fixed column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.session import path_exists

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
               "encoding": "UTF-8", "mode": "PERMISSIVE",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


WRITE_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                 "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class StageError(ValueError):
    """A stage file or table that a job must not use."""


def conform_columns(df: DataFrame, required: list[str], order: list[str]) -> DataFrame:
    """Fail when required columns are missing; add missing ordered columns as
    null text; put ``order`` first and keep the rest in input order."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise StageError(f"missing required columns: {', '.join(missing)}")
    cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in order]
    rest = [F.col(c) for c in df.columns if c not in order]
    return df.select(*cols, *rest)


URL_COLUMNS = ["URL", "url", "URLs", "repository_url", "github_url"]


def pick_url_column(df: DataFrame, candidates: list[str] = URL_COLUMNS) -> DataFrame:
    """Rename the first existing candidate column (exact case) to ``url``."""
    for c in candidates:
        if c in df.columns:
            return df.withColumnRenamed(c, "url") if c != "url" else df
    raise StageError(f"no URL column; looked for {', '.join(candidates)}")


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` holds something other than white space."""
    return df.where(F.col(column).rlike(r"(?U)\S"))


FORMATS = {"date", "iso", "epoch", "readable"}


def stamp_snapshot(df: DataFrame, run_time: str, column: str = "tstamp", fmt: str = "date") -> DataFrame:
    """Put one UTC run time, as text in format ``fmt``, first on every row."""
    if fmt not in FORMATS:
        raise StageError(f"unknown time format {fmt!r}; use one of {sorted(FORMATS)}")
    ts = F.lit(run_time).cast("timestamp")
    if fmt == "date":
        v = F.date_format(ts, "yyyy-MM-dd")
    elif fmt == "iso":
        frac = F.unix_micros(ts) % 1000000
        v = F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
                     F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
                     .otherwise(F.lit("")), F.lit("+00:00"))
    elif fmt == "epoch":
        v = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1000000)).cast("decimal(20,6)").cast("string")
    else:
        v = F.date_format(ts, "yyyy-MM-dd HH:mm:ss 'UTC'")
    return df.select(v.alias(column), *[F.col(c) for c in df.columns if c != column])


def read_stage_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV stage file; short rows give nulls; a file whose first
    line does not name the schema's first column is rejected."""
    header = spark.read.text(path).limit(1).collect()
    if not header:
        raise StageError(f"{path}: empty file, no header line")
    first = header[0][0].lstrip("﻿").split(",")[0].strip().strip('"')
    if first != schema.fields[0].name:
        raise StageError(f"{path}: no header line (first cell {first!r})")
    raw = spark.read.options(**CSV_OPTIONS).csv(path, schema=_text_schema(spark, path))
    return raw.select(*[(F.col(f.name) if isinstance(f.dataType, T.StringType)
                         else F.col(f.name).cast(f.dataType)).alias(f.name) for f in schema.fields])


def _text_schema(spark: SparkSession, path: str) -> T.StructType:
    line = spark.read.text(path).limit(1).collect()[0][0].lstrip("﻿")
    names = [c.strip('"') for c in line.split(",")]
    seen, out = set(), []
    for i, n in enumerate(names):
        n = n if n.strip() and n not in seen else f"_c{i}"
        seen.add(n)
        out.append(T.StructField(n, T.StringType()))
    return T.StructType(out)


def write_stage_csv(df: DataFrame, path: str, columns: list[str], order_by: str = "ord") -> bool:
    """Write ``columns`` as one header CSV file in ``order_by`` order; an empty
    stage writes nothing.  Returns whether a file was written."""
    if df.select(columns[0]).isEmpty():
        return False
    (df.select(*columns).orderBy(order_by).coalesce(1)
     .write.mode("overwrite").options(**WRITE_OPTIONS)
     .csv(path))
    return True


def single_csv_file(spark: SparkSession, folder: str) -> str | None:
    """The one part file of a folder written by ``write_stage_csv``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("part-") and name.endswith(".csv"):
            return st.getPath().toString()
    return None


def read_history_csv(spark: SparkSession, path: str | None, content_type: str | None,
                     schema: T.StructType, array_cols=("extensions",)) -> DataFrame:
    """Load a history kept as a landed CSV file: an HTML answer is rejected, no
    file is an empty history.  Array columns hold JSON array text."""
    if content_type is not None and "html" in content_type.lower():
        raise StageError("history answer is an HTML page, not CSV")
    if path is None or not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.options(**CSV_OPTIONS).csv(path, schema=text_schema)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name in array_cols:
            c = F.from_json(c, f.dataType)
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)

"""Analytics over the portal and repository snapshot histories.

Every report first reduces the history to one row per (entity, snapshot) or
per entity with a ``max`` over a struct ordered by the tie-break columns.
That is a partial-then-final aggregate, so an entity holding a large share
of all rows (a flaky portal landed many times) is combined map-side before
the shuffle.  Window functions only run after that reduction, over at most
one row per entity and week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.collect import answer_kind

PORTAL_COLUMNS = ["tstamp", "name", "num_datasets", "num_groups", "num_organizations",
                  "ckan_version", "extensions"]


def portal_url(c="url") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, "/+$", "")


def reachable() -> Column:
    """A snapshot is unreachable when it has no version and zero datasets."""
    return ~(F.col("ckan_version").isNull() & (F.col("num_datasets") == 0))


def latest_per(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    st = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                  *[F.col(c).alias(c) for c in cols])
    return df.groupBy(*keys).agg(F.max(st).alias("_m")).select(*keys, *[F.col(f"_m.{c}").alias(c) for c in cols])


def latest_portal_state(snapshots: DataFrame) -> DataFrame:
    """The latest snapshot of every portal, reachable or not."""
    s = snapshots.withColumn("portal_url", portal_url("url"))
    latest = latest_per(s, ["portal_url"], ["tstamp", "landed_at"], PORTAL_COLUMNS)
    return latest.select("portal_url", *PORTAL_COLUMNS, reachable().alias("reachable"))


def latest_reachable(snapshots: DataFrame) -> DataFrame:
    s = snapshots.withColumn("portal_url", portal_url("url")).where(reachable())
    return latest_per(s, ["portal_url"], ["tstamp", "landed_at"], PORTAL_COLUMNS)


def extension_adoption(snapshots: DataFrame) -> DataFrame:
    """Portals running each plug-in, by their latest reachable snapshot."""
    latest = latest_reachable(snapshots)
    n = latest.agg(F.count(F.lit(1)).alias("_total"))
    per = (latest.select("portal_url", F.explode(F.array_distinct("extensions")).alias("extension"))
           .groupBy("extension").agg(F.count(F.lit(1)).alias("n_portals")))
    return per.crossJoin(n).select("extension", "n_portals",
                                   (F.col("n_portals") / F.col("_total")).alias("share"))


def ckan_version_distribution(snapshots: DataFrame) -> DataFrame:
    latest = latest_reachable(snapshots)
    n = latest.agg(F.count(F.lit(1)).alias("_total"))
    per = latest.groupBy("ckan_version").agg(F.count(F.lit(1)).alias("n_portals"))
    return per.crossJoin(n).select("ckan_version", "n_portals",
                                   (F.col("n_portals") / F.col("_total")).alias("share"))


def portal_growth_trends(snapshots: DataFrame) -> DataFrame:
    """Dataset count change between consecutive reachable snapshots per portal."""
    s = snapshots.withColumn("portal_url", portal_url("url")).where(reachable())
    kept = latest_per(s, ["portal_url", "tstamp"], ["landed_at"], ["num_datasets"])
    w = Window.partitionBy("portal_url").orderBy("tstamp")
    return kept.select("portal_url", "tstamp", "num_datasets",
                       F.lag("tstamp").over(w).alias("prev_tstamp"),
                       (F.col("num_datasets") - F.lag("num_datasets").over(w)).alias("dataset_delta"))


def sunday_week(ts) -> Column:
    """The date of the most recent Sunday (a Sunday is its own week)."""
    d = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_sub(d, F.dayofweek(d) - 1)


def weekly_portal_totals(snapshots: DataFrame) -> DataFrame:
    s = (snapshots.withColumn("portal_url", portal_url("url"))
         .withColumn("week", sunday_week("tstamp")))
    per = latest_per(s, ["week", "portal_url"], ["tstamp", "landed_at"],
                     ["ckan_version", "num_datasets"])
    up = F.col("ckan_version").isNotNull() | (F.col("num_datasets") > 0)
    return per.groupBy("week").agg(
        F.count(F.lit(1)).alias("portals"), F.count_if(up).alias("reachable"),
        F.coalesce(F.sum(F.when(up, F.col("num_datasets"))), F.lit(0)).cast("bigint").alias("total_datasets"))


def approx_extension_reach(snapshots: DataFrame, bits: int = 14) -> DataFrame:
    """Estimated distinct portals listing each plug-in per week (a
    HyperLogLog sketch of 2 ** ``bits`` registers, exact for small counts)."""
    s = (snapshots.where(reachable())
         .select(sunday_week("tstamp").alias("week"), portal_url("url").alias("portal_url"),
                 F.explode("extensions").alias("extension")))
    return (s.groupBy("week", "extension")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("portal_url", bits)).cast("double").alias("est_portals")))


def repo_growth_trends(snapshots: DataFrame) -> DataFrame:
    """Star and fork changes between a repository's consecutive snapshots."""
    kept = latest_per(snapshots, ["repository_name", "tstamp"], ["landed_at"], ["stars", "forks_count"])
    w = Window.partitionBy("repository_name").orderBy("tstamp")
    prev = F.lag("tstamp").over(w)
    return kept.select(
        "repository_name", "tstamp", "stars", "forks_count", prev.alias("prev_tstamp"),
        F.datediff(F.col("tstamp"), prev).cast("int").alias("days_since_prev"),
        (F.col("stars") - F.lag("stars").over(w)).alias("star_delta"),
        (F.col("forks_count") - F.lag("forks_count").over(w)).alias("fork_delta"))


def top_starred_extensions(snapshots: DataFrame, k: int = 20) -> DataFrame:
    """The k most-starred repositories at their latest snapshot.  A global
    ordering over one row per repository; the limit is the report itself."""
    latest = latest_per(snapshots, ["repository_name"], ["tstamp", "landed_at"], ["tstamp", "stars"])
    ranked = latest.where(F.col("stars").isNotNull()).orderBy(
        F.col("stars").desc(), F.col("repository_name").asc()).limit(k)
    w = Window.orderBy(F.col("stars").desc(), F.col("repository_name").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "repository_name",
                         "tstamp", "stars")


def extension_release_age(snapshots: DataFrame) -> DataFrame:
    """Days from each repository's latest release to its latest snapshot, to
    spot plug-ins that are no longer maintained; null without a dated release."""
    from portolan.operators.history import typed_release_date
    latest = latest_per(snapshots, ["repository_name"], ["tstamp", "landed_at"],
                        ["tstamp", "latest_release", "release_date"])
    released = typed_release_date("release_date")
    return latest.select("repository_name", "tstamp", "latest_release", released.alias("release_date"),
                         F.datediff("tstamp", released).cast("int").alias("days_since_release"))


def portal_outages(snapshots: DataFrame) -> DataFrame:
    """Portals whose latest weekly snapshots are unreachable: how many runs in a
    row, since when, and when they last answered (null if never).  Snapshots
    are first reduced to one per portal and time, so the window below sees at
    most one row per portal and run."""
    s = snapshots.withColumn("portal_url", portal_url("url"))
    kept = latest_per(s, ["portal_url", "tstamp"], ["landed_at"], ["ckan_version", "num_datasets"])
    w = Window.partitionBy("portal_url")
    up = reachable()
    marked = kept.select("portal_url", "tstamp", up.alias("_up"),
                         F.max(F.when(up, F.col("tstamp"))).over(w).alias("last_reachable"))
    down = marked.where(~F.col("_up") & (F.col("last_reachable").isNull()
                                         | (F.col("tstamp") > F.col("last_reachable"))))
    return down.groupBy("portal_url").agg(
        F.max("tstamp").alias("last_seen"), F.max("last_reachable").alias("last_reachable"),
        F.min("tstamp").alias("down_since"), F.count(F.lit(1)).alias("unreachable_runs"))


CALL_OUTCOMES = ["ok", "no_answer", "http_error", "challenge", "bad_json", "api_error"]


def collection_health(responses: DataFrame) -> DataFrame:
    """Per UTC day and endpoint: distinct calls by outcome, entities asked and entities answered.

    Rows that are equal in every column are one call.  Bodies are compared by
    digest, so none is shuffled; the calls of an entity are counted before
    those of its endpoint, so no distinct count runs over a whole day."""
    call = [F.to_date("fetched_at").alias("day"), F.col("endpoint"), F.col("key"), answer_kind().alias("kind")]
    rest = [F.col(c) for c in ["url", "rank", "attempt", "status", "content_type", "fetched_at"]]
    calls = responses.select(*call, *rest, F.sha2("body", 256).alias("body")).distinct()
    entities = calls.groupBy("day", "endpoint", "key").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in CALL_OUTCOMES])
    total = sum((F.col(k) for k in CALL_OUTCOMES), F.lit(0))
    return (entities.withColumn("calls", total).groupBy("day", "endpoint").agg(
        *[F.sum(c).alias(c) for c in ["calls", *CALL_OUTCOMES]],
        F.count("*").alias("entities"), F.count_if(F.col("ok") > 0).alias("answered"))
        .withColumn("answered_share", F.col("answered") / F.col("entities")))


def portal_release_lag(snapshots: DataFrame) -> DataFrame:
    """Each portal's release line by its latest reachable snapshot, and how many lines in use are newer.

    Lines are ordered by their two numbers.  The window ranks the distinct
    lines alone, of which there are few at any number of portals."""
    s = snapshots.withColumn("portal_url", portal_url("url")).where(reachable())
    latest = latest_per(s, ["portal_url"], ["tstamp", "landed_at", "url"], ["tstamp", "ckan_version", "num_datasets"])
    number = [F.regexp_extract("ckan_version", r"^(\d+)\.(\d+)", i).try_cast("long") for i in (1, 2)]
    lined = latest.select("*", number[0].alias("major"), number[1].alias("minor")).where("major is not null and minor is not null")
    newest = Window.orderBy(F.desc("major"), F.desc("minor"))
    lines = lined.select("major", "minor").distinct().withColumn("lines_behind", F.row_number().over(newest).cast("long") - 1)
    return lined.join(lines, ["major", "minor"]).select(
        "portal_url", "ckan_version", F.concat_ws(".", "major", "minor").alias("release_line"), "lines_behind",
        "num_datasets", "tstamp")


def extension_version_support(synced: DataFrame, portals: DataFrame) -> DataFrame:
    """The release lines each extension's manifest names, the portals on one of them, and the newer lines in use.

    ``synced`` has the manifest patches, ``portals`` the rows of
    ``portal_release_lag``.  The lines in use, a handful at any number of
    portals, travel as one row with their counts."""
    def line(version: Column) -> Column:
        major, minor = [F.regexp_extract(version, r"^(\d+)\.(\d+)", i).try_cast("long") for i in (1, 2)]
        return F.when(major.isNotNull() & minor.isNotNull(), F.struct(major.alias("major"), minor.alias("minor")))

    per_line = portals.groupBy(line(F.col("release_line")).alias("line")).agg(F.count("*").alias("n"))
    in_use = per_line.agg(F.collect_list(F.struct("line", "n")).alias("in_use"), F.coalesce(F.sum("n"), F.lit(0)).alias("all"))
    versions = F.from_json("patch", "ckan_version array<string>")["ckan_version"]
    lines = F.array_distinct(F.filter(F.transform(versions, line), lambda x: x.isNotNull()))
    named = synced.select("package_id", "name", F.sort_array(lines, asc=False).alias("lines")).where(F.size("lines") > 0)
    running = F.filter("in_use", lambda u: F.array_contains(F.col("lines"), u["line"]))
    total = F.aggregate(running, F.lit(0).cast("long"), lambda n, u: n + u["n"])
    newer = F.filter("in_use", lambda u: u["line"] > F.get("lines", F.lit(0)))
    return named.crossJoin(F.broadcast(in_use)).select(
        "package_id", "name", F.transform("lines", lambda x: F.concat_ws(".", x["major"], x["minor"])).alias("supported_lines"),
        total.alias("portals"), F.try_divide(total.cast("double"), F.col("all").cast("double")).alias("share"),
        F.size(newer).cast("long").alias("lines_behind"))


def _week(c) -> Column:
    """The Sunday on or before a date or time."""
    day = F.to_date(c)
    return F.date_sub(day, F.dayofweek(day) - 1)


def _weekly_changes(rows: DataFrame, entity: Column, order: list[str], value: str, names: tuple[str, str]) -> DataFrame:
    """Per week, how many entities reported first and by how much the sum of all last known values changed."""
    latest = latest_per(rows.withColumn("entity", entity).withColumn("week", _week("tstamp")), ["entity", "week"], order, [value])
    before = F.lag(value).over(Window.partitionBy("entity").orderBy("week"))
    first = F.row_number().over(Window.partitionBy("entity").orderBy("week")) == 1
    changes = latest.select("week", first.alias("first"), (F.col(value) - F.coalesce(before, F.lit(0))).alias("change"))
    return changes.groupBy("week").agg(F.count_if("first").alias(names[0]), F.sum("change").alias(names[1]))


def weekly_growth(portal_snapshots: DataFrame, repo_snapshots: DataFrame) -> DataFrame:
    """Portals, datasets, repositories and stars per week, each by its last known value.

    Every entity adds the difference to its own last value in the weeks it
    reports; running totals over the weeks give the sums, so no row is repeated
    for the weeks in between."""
    portals = _weekly_changes(portal_snapshots.where(reachable()), portal_url("url"), ["tstamp", "landed_at", "url"],
                              "num_datasets", ("portals", "datasets"))
    repos = _weekly_changes(repo_snapshots.where("stars is not null"), F.lower("repository_name"),
                            ["tstamp", "landed_at", "repository_name"], "stars", ("repositories", "stars"))
    span = (portal_snapshots.select(_week("tstamp").alias("week")).union(repo_snapshots.select(_week("tstamp")))
            .agg(F.min("week").alias("a"), F.max("week").alias("b")).where("a is not null"))
    weeks = span.select(F.explode(F.sequence("a", "b", F.expr("interval 7 days"))).alias("week"))
    so_far = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return weeks.join(portals, "week", "left").join(repos, "week", "left").select(
        "week", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ["portals", "datasets", "repositories", "stars"]])

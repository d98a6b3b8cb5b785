"""Named jobs: read the landed tables under a root folder and run one query.

Every job takes ``(spark, root)`` plus keyword parameters with defaults and
returns a DataFrame.  Jobs that write (histories, catalog versions, the
outbox) write below a fresh run folder inside the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions import vocab
from portolan.functions.urls import clean_url, site_key
from portolan.operators import catalog as C
from portolan.operators import classify as K
from portolan.operators import collect as X
from portolan.operators import discover as D
from portolan.operators import geo as G
from portolan.operators import history as H
from portolan.operators import language as L
from portolan.operators import manifests as M
from portolan.operators import reports as R
from portolan.operators import text as TX
from portolan.session import run_dir
from portolan.sources.tables import read_table

# Default run parameters: the last weekly run day of the landed answers, a
# landing time that splits the snapshot files into history and batch, and the
# end of the first location pass.
RUN_DAY = "2025-12-28"
LOAD_CUT = "2025-07-01 00:00:00"
FIRST_PASS_END = "2025-12-30 00:00:00"
RUN_TIME = "2026-01-04 02:00:00"
FIRST_N = 25
DONE_BEFORE = 40
HISTORY_RESOURCE = "export"


def _t(spark, root, name):
    return read_table(spark, root, name)


# ---------------------------------------------------------------- seeds, urls

def first_n_seeds(spark: SparkSession, root: str, n: int | None = FIRST_N) -> DataFrame:
    """The first ``n`` seed portals in input order (all when ``n`` is None, none for 0)."""
    seeds = _t(spark, root, "seed_urls")
    if n is None:
        return seeds
    return seeds.orderBy("ord").limit(n)


def normalize_site_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each seed address cleaned (scheme added, host required) and normalized (trailing slashes removed)."""
    return _t(spark, root, "seed_urls").select(
        "ord", clean_url("url").alias("clean_url"), site_key("url").alias("normalized_url"))


def pending_enrichment_rows(spark: SparkSession, root: str, done_before: int = DONE_BEFORE) -> DataFrame:
    """Seed rows still to enrich when rows before ``done_before`` were written:
    each address once, blank rows each once."""
    from portolan.operators.lookup import pending_rows
    return pending_rows(_t(spark, root, "seed_urls"), done_before)


def conform_stage_columns(spark: SparkSession, root: str, required=("url",),
                          order=("ord", "url", "title", "name")) -> DataFrame:
    """The seed table checked for required columns, missing optional ones added
    as null text, columns ordered."""
    from portolan.sources.stage import conform_columns
    return conform_columns(_t(spark, root, "seed_urls"), list(required), list(order))


def stamp_snapshot(spark: SparkSession, root: str, run_time: str = RUN_TIME, column: str = "tstamp",
                   fmt: str = "date") -> DataFrame:
    """The seed table with one run time, in the chosen text format, as its first column."""
    from portolan.sources.stage import stamp_snapshot as stamp
    return stamp(_t(spark, root, "seed_urls"), run_time, column, fmt)


def plan_portal_requests(spark: SparkSession, root: str) -> DataFrame:
    """Ranked candidate addresses to fetch for every seed portal: actions, status paths, about pages, home."""
    return X.plan_portal_requests(_t(spark, root, "seed_urls"))


# ------------------------------------------------------------ classification

def classify_sites(spark: SparkSession, root: str) -> DataFrame:
    """Sector and confidence of each seed portal from its host name alone."""
    return K.classify_sites(_t(spark, root, "seed_urls"))


def sector_summary(spark: SparkSession, root: str) -> DataFrame:
    """Seed portals per sector with their mean confidence."""
    return K.sector_summary(classify_sites(spark, root))


def sector_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Seed portals per sector and country named by the country-code domain."""
    seeds = _t(spark, root, "seed_urls")
    return K.sector_by_country(K.classify_sites(seeds), G.country_from_tld(seeds))


def score_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Each seed host's score against every sector vocabulary it matches."""
    return K.score_hosts(_t(spark, root, "seed_urls"))


def top_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Each seed host's three best-scoring sectors."""
    return K.top_sectors(_t(spark, root, "seed_urls"))


def fallback_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Every fallback sector rule evaluated on every seed host on its own."""
    return K.fallback_sectors(_t(spark, root, "seed_urls"))


# ------------------------------------------------------------------- places

def country_from_tld(spark: SparkSession, root: str) -> DataFrame:
    """The country named by each seed portal's top-level domain."""
    return G.country_from_tld(_t(spark, root, "seed_urls"))


def place_from_host(spark: SparkSession, root: str) -> DataFrame:
    """A city, or a US city and state, guessed from each seed portal's host name."""
    return G.place_from_host(_t(spark, root, "seed_urls"))


def parse_location_answers(spark: SparkSession, root: str) -> DataFrame:
    """Location, region, place and country out of every landed model answer."""
    return G.parse_location_answers(_t(spark, root, "responses"))


def normalize_regions(spark: SparkSession, root: str) -> DataFrame:
    """Every raw region text of the model answers mapped onto the eight allowed regions."""
    return G.normalize_regions(_t(spark, root, "responses"))


def resolve_locations(spark: SparkSession, root: str) -> DataFrame:
    """Each seed portal's location from its first helpful model answer, with an error when none helps."""
    return G.resolve_locations(_t(spark, root, "seed_urls"), _t(spark, root, "responses"))


def retry_failed_locations(spark: SparkSession, root: str,
                           first_pass_end: str = FIRST_PASS_END) -> DataFrame:
    """Location resolution run again, from later answers, only for rows whose first pass failed."""
    seeds, responses = _t(spark, root, "seed_urls"), _t(spark, root, "responses")
    first = G.resolve_locations(seeds, responses, until=first_pass_end)
    return G.retry_failed_locations(first, seeds, responses, after=first_pass_end)


def flag_broad_locations(spark: SparkSession, root: str) -> DataFrame:
    """Resolved location texts flagged when too broad to geocode."""
    return G.flag_broad_locations(resolve_locations(spark, root))


def location_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many portals got a location, how many failed, how many have a country."""
    return G.location_coverage(resolve_locations(spark, root))


def region_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Portals per region with their share, largest first."""
    return G.region_distribution(resolve_locations(spark, root))


def parse_geocodes(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates read from every landed geocoder answer of either provider."""
    return G.parse_geocodes(_t(spark, root, "responses"))


def geocode_sites(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates for each located portal, or the reason it has none."""
    out = G.geocode_sites(resolve_locations(spark, root), _t(spark, root, "responses"))
    return out.drop("provider_error")


def geocode_report(spark: SparkSession, root: str) -> DataFrame:
    """Geocoding outcomes and the success rate, provider errors counted apart."""
    return G.geocode_report(G.geocode_sites(resolve_locations(spark, root), _t(spark, root, "responses")))


def build_location_requests(spark: SparkSession, root: str) -> DataFrame:
    """One location question per portal that has an address, title or description to ask about."""
    seeds, responses = _t(spark, root, "seed_urls"), _t(spark, root, "responses")
    return G.build_location_requests(seeds, TX.extract_page_titles(seeds, responses),
                                     TX.extract_about_text(seeds, responses))


# --------------------------------------------------------------------- text

def extract_page_titles(spark: SparkSession, root: str) -> DataFrame:
    """Each seed portal's raw title and locale from status answers, else its home page."""
    return TX.extract_page_titles(_t(spark, root, "seed_urls"), _t(spark, root, "responses"))


def extract_about_text(spark: SparkSession, root: str) -> DataFrame:
    """The descriptive paragraphs of each seed portal's first about page that has any."""
    return TX.extract_about_text(_t(spark, root, "seed_urls"), _t(spark, root, "responses"))


def slugify_titles(spark: SparkSession, root: str) -> DataFrame:
    """A lower-case ASCII hyphenated name for each raw page title."""
    return TX.slugify_titles(extract_page_titles(spark, root))


def flag_default_titles(spark: SparkSession, root: str) -> DataFrame:
    """Raw page titles flagged when they are placeholders rather than names."""
    return TX.flag_default_titles(extract_page_titles(spark, root))


def flag_default_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """About texts flagged when empty, too short or stock software text."""
    return TX.flag_default_descriptions(extract_about_text(spark, root))


def format_bilingual(spark: SparkSession, root: str) -> DataFrame:
    """Each translated text laid out as translation, source-language note and original."""
    return TX.format_bilingual(_t(spark, root, "translations"))


def detect_language(spark: SparkSession, root: str) -> DataFrame:
    """Language and confidence of every translation request, by a model trained on their labels."""
    return L.detect_language(_t(spark, root, "translations"))


def flag_non_english(spark: SparkSession, root: str) -> DataFrame:
    """Page titles tested for being non-English by characters, accents, stop words and the model."""
    return TX.flag_non_english(extract_page_titles(spark, root), _t(spark, root, "translations"))


def attach_translations(spark: SparkSession, root: str) -> DataFrame:
    """Titles and descriptions that need translating, with the joined translation answers."""
    seeds, responses = _t(spark, root, "seed_urls"), _t(spark, root, "responses")
    return TX.attach_translations(TX.extract_page_titles(seeds, responses),
                                  TX.extract_about_text(seeds, responses),
                                  _t(spark, root, "translations"))


def resolve_site_titles(spark: SparkSession, root: str) -> DataFrame:
    """A readable English title and a URL-friendly name for each seed portal."""
    return TX.resolve_site_titles(_t(spark, root, "seed_urls"), _t(spark, root, "responses"),
                                  _t(spark, root, "translations"))


def resolve_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """A detailed, translated and stock-text-free description for each seed portal."""
    return TX.resolve_descriptions(_t(spark, root, "seed_urls"), _t(spark, root, "responses"),
                                   _t(spark, root, "translations"))


# ------------------------------------------------------------------ answers

def unwrap_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every landed answer labelled usable or by failure kind, with the result of usable ones."""
    return X.unwrap_responses(_t(spark, root, "responses"))


def first_usable_answers(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and endpoint the earliest usable answer; failed action calls are final."""
    return X.first_usable_answers(_t(spark, root, "responses"))


def profile_portals(spark: SparkSession, root: str) -> DataFrame:
    """Version, texts, contact, locale, plug-ins and three counts per seed portal."""
    return X.profile_portals(_t(spark, root, "seed_urls"), _t(spark, root, "responses"))


def parse_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Per repository the first branch whose manifest parsed, with its fields."""
    return M.parse_manifests(_t(spark, root, "responses"))


def plan_manifest_requests(spark: SparkSession, root: str,
                           file_name: str = M.DEFAULT_MANIFEST_FILE) -> DataFrame:
    """Ranked raw manifest addresses (main, then master) per extension package."""
    return M.plan_manifest_requests(_t(spark, root, "packages"), file_name)


def sync_manifests(spark: SparkSession, root: str, file_name: str = M.DEFAULT_MANIFEST_FILE) -> DataFrame:
    """Manifest fields overlaid on each extension's record: outcome and sparse patch per package."""
    return M.sync_manifests(_t(spark, root, "packages"), _t(spark, root, "responses"), file_name)


def outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts, shares and package names per outcome of a manifest sync."""
    return M.outcome_summary(sync_manifests(spark, root))


# ------------------------------------------------------------------ catalog

def catalog_counts(spark: SparkSession, root: str) -> DataFrame:
    """Public catalog packages per type."""
    return D.catalog_counts(_t(spark, root, "packages"))


def discover_extension_repos(spark: SparkSession, root: str,
                             base: str = vocab.DEFAULT_CATALOG_BASE) -> DataFrame:
    """Each public extension's repository link and catalog page address."""
    return D.discover_extension_repos(_t(spark, root, "packages"), base)


def discover_site_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each public portal package's visit address."""
    return D.discover_site_urls(_t(spark, root, "packages"))


def url_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Packages, packages with a link, and the percentage, for extensions and portals."""
    return D.url_coverage(_t(spark, root, "packages"))


def shared_repositories(spark: SparkSession, root: str) -> DataFrame:
    """Repository links several extensions point to, and the one package patches reach."""
    return D.shared_repositories(discover_extension_repos(spark, root))


def catalog_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Package type and name read from the catalog addresses of featured-flag requests."""
    return C.catalog_slugs(_t(spark, root, "featured_requests"))


def set_featured_flags(spark: SparkSession, root: str) -> DataFrame:
    """Featured-flag requests validated and resolved to packages, with old and new values."""
    catalog = D.catalog_packages(_t(spark, root, "packages"), public_only=False,
                                 columns=["type", "name", "is_featured"])
    return C.set_featured_flags(_t(spark, root, "featured_requests"), catalog)


def prepend_badges(spark: SparkSession, root: str, badge: str = vocab.DEFAULT_BADGE) -> DataFrame:
    """The badge put before the detailed text of every requested package, idempotently."""
    catalog = D.catalog_packages(_t(spark, root, "packages"), public_only=False,
                                 columns=["name", "detailed_info"])
    return C.prepend_badges(_t(spark, root, "badge_requests"), catalog, badge)


def resolve_package_refs(spark: SparkSession, root: str, refs: str = "all") -> DataFrame:
    """Package names or catalog addresses (or all) resolved against the catalog."""
    return C.resolve_package_refs(D.catalog_packages(_t(spark, root, "packages"), columns=["name"]), refs)


def find_history_resources(spark: SparkSession, root: str, wanted: str = HISTORY_RESOURCE) -> DataFrame:
    """Per package the first resource holding the named history."""
    catalog = D.catalog_packages(_t(spark, root, "packages"), public_only=False, columns=["resources"])
    return C.find_history_resources(catalog, wanted)


def _day_metrics(spark, root, day):
    return _t(spark, root, "repo_snapshots").where(F.col("tstamp") == F.lit(day).cast("date"))


def patch_extension_catalog(spark: SparkSession, root: str, day: str = RUN_DAY,
                            base: str = vocab.DEFAULT_CATALOG_BASE) -> DataFrame:
    """Sparse metric patches for extensions from one snapshot day's repository metrics."""
    patches, _ = C.patch_extension_catalog(discover_extension_repos(spark, root, base),
                                           _day_metrics(spark, root, day))
    return patches


def unmatched_metrics(spark: SparkSession, root: str, day: str = RUN_DAY) -> DataFrame:
    """One snapshot day's repository metrics that match no catalog extension."""
    return C.unmatched_metrics(discover_extension_repos(spark, root), _day_metrics(spark, root, day))


def apply_catalog_patches(spark: SparkSession, root: str, run_id: str = "patched") -> DataFrame:
    """Every snapshot day's extension patches applied in (tstamp, landed_at)
    order, written as a new catalog version (never over the one being read)."""
    repos = discover_extension_repos(spark, root)
    patches = C.dated_patches(repos, _t(spark, root, "repo_snapshots"))
    catalog = D.catalog_packages(_t(spark, root, "packages"), "extension", columns=["name"])
    merged, _ = C.apply_patches(catalog, patches, C.EXTENSION_PATCH_FIELDS, ["tstamp", "landed_at"])
    version = os.path.join(run_dir(spark, "apply_catalog_patches"), "catalog", "versions", run_id)
    merged.write.mode("overwrite").parquet(version)
    return spark.read.parquet(version)


def patch_site_catalog(spark: SparkSession, root: str, day: str = RUN_DAY) -> DataFrame:
    """Sparse count patches for portal packages from one day's portal snapshots."""
    stats = _t(spark, root, "portal_snapshots").where(F.to_date("tstamp") == F.lit(day).cast("date"))
    sites = D.catalog_packages(_t(spark, root, "packages"), "site", columns=["name"])
    patches, _ = C.patch_site_catalog(sites, stats)
    return patches


# ------------------------------------------------------------ snapshots

def collect_portal_stats(spark: SparkSession, root: str, day: str = RUN_DAY) -> DataFrame:
    """One run day's counts, version and plug-ins per discovered portal."""
    sites = discover_site_urls(spark, root)
    return X.collect_portal_stats(sites, _t(spark, root, "responses"), day).orderBy("ord").select(
        "tstamp", "name", "url", "num_datasets", "num_groups", "num_organizations",
        "ckan_version", "extensions", "reachable")


def portal_totals(spark: SparkSession, root: str, day: str = RUN_DAY) -> DataFrame:
    """Sites, sites with data, and summed counts of one portal stats run."""
    return X.portal_totals(collect_portal_stats(spark, root, day))


def collect_repo_metrics(spark: SparkSession, root: str, day: str = RUN_DAY) -> DataFrame:
    """One run day's repository snapshot rows from landed repository answers."""
    keys = D.repo_keys(discover_extension_repos(spark, root))
    return X.collect_repo_metrics(keys, _t(spark, root, "responses"), day)


def latest_portal_state(spark: SparkSession, root: str) -> DataFrame:
    """The latest snapshot of every portal, with a reachable flag."""
    return R.latest_portal_state(_t(spark, root, "portal_snapshots"))


def extension_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Portals running each plug-in, by their latest reachable snapshot."""
    return R.extension_adoption(_t(spark, root, "portal_snapshots"))


def ckan_version_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Portals per software version, by their latest reachable snapshot."""
    return R.ckan_version_distribution(_t(spark, root, "portal_snapshots"))


def portal_growth_trends(spark: SparkSession, root: str) -> DataFrame:
    """Dataset count change between consecutive reachable snapshots of each portal."""
    return R.portal_growth_trends(_t(spark, root, "portal_snapshots"))


def weekly_portal_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per weekly run: portals reported, reachable portals and their datasets."""
    return R.weekly_portal_totals(_t(spark, root, "portal_snapshots"))


def approx_extension_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct portals listing each plug-in per week."""
    return R.approx_extension_reach(_t(spark, root, "portal_snapshots"))


def repo_growth_trends(spark: SparkSession, root: str) -> DataFrame:
    """Star and fork changes between consecutive snapshots of each repository."""
    return R.repo_growth_trends(_t(spark, root, "repo_snapshots"))


def top_starred_extensions(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most-starred repositories at their latest snapshot."""
    return R.top_starred_extensions(_t(spark, root, "repo_snapshots"), k)


def extension_release_age(spark: SparkSession, root: str) -> DataFrame:
    """Days from each repository's latest release to its latest snapshot."""
    return R.extension_release_age(_t(spark, root, "repo_snapshots"))


def portal_outages(spark: SparkSession, root: str) -> DataFrame:
    """Portals whose latest snapshots are unreachable, with how many runs and since when."""
    return R.portal_outages(_t(spark, root, "portal_snapshots"))


def encode_records(spark: SparkSession, root: str) -> DataFrame:
    """Every portal snapshot row as a JSON record without null members."""
    return H.encode_records(_t(spark, root, "portal_snapshots"))


def infer_store_types(spark: SparkSession, root: str) -> DataFrame:
    """The datastore type chosen for each repository snapshot column."""
    return H.infer_store_types(_t(spark, root, "repo_snapshots"))


# ------------------------------------------------------------ histories

def split_new_history_rows(spark: SparkSession, root: str, cut: str = LOAD_CUT) -> DataFrame:
    """Batch rows marked new or already in the history, by repository and date."""
    snaps = _t(spark, root, "repo_snapshots")
    return H.split_new_rows(H.landed_from(snaps, cut), H.landed_before(snaps, cut))


def load_report(spark: SparkSession, root: str, cut: str = LOAD_CUT) -> DataFrame:
    """Existing, new, duplicate and total rows of one keyed history load."""
    snaps = _t(spark, root, "repo_snapshots")
    history = H.landed_before(snaps, cut)
    return H.load_report(H.split_new_rows(H.landed_from(snaps, cut), history), history)


def append_history(spark: SparkSession, root: str, cut: str = LOAD_CUT) -> DataFrame:
    """A snapshot batch appended to a date-partitioned history without a key check."""
    snaps = _t(spark, root, "repo_snapshots")
    path = run_dir(spark, "append_history") + "/history"
    H.append_history(spark, H.landed_before(snaps, cut), path)
    return H.append_history(spark, H.landed_from(snaps, cut), path)


def append_repo_history(spark: SparkSession, root: str, cut: str = LOAD_CUT) -> DataFrame:
    """The typed repository history created or extended with only unseen keys."""
    snaps = _t(spark, root, "repo_snapshots")
    path = run_dir(spark, "append_repo_history") + "/history"
    H.keyed_append(spark, H.landed_before(snaps, cut), path)
    after, _ = H.keyed_append(spark, H.landed_from(snaps, cut), path)
    return after


def rewrite_site_history(spark: SparkSession, root: str, cut: str = LOAD_CUT,
                         run_id: str = "rewrite") -> DataFrame:
    """The portal history rewritten as old plus new rows, switched only after a count check."""
    snaps = _t(spark, root, "portal_snapshots")
    written, _ = H.rewrite_history(spark, H.landed_before(snaps, cut), H.landed_from(snaps, cut),
                                   run_dir(spark, "rewrite_site_history"), run_id)
    return written.select(*snaps.columns)


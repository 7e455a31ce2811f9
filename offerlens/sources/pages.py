"""Fetched listing pages: envelope checks, record explosion and the latest page per slot.

A page row holds one fetched response (JSON envelope or HTML).  JSON pages are
parsed once into a VARIANT; records are the elements of the list under the
dialect's key, exploded with their 0-based position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Envelope key holding the record list, per JSON dialect.
ENVELOPE_KEYS = {"flat": "body", "base": "response", "sale": "response"}
JSON_DIALECTS = list(ENVELOPE_KEYS)

# The latest successful page of every page slot, in SQL over feed_pages.
LATEST_LISTING_PAGES_SQL = """
WITH ok AS (
  SELECT lower(trim(provider)) AS provider, dialect, region, page_no, page_id, fetched_at
  FROM feed_pages WHERE http_status = 200 AND body IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY provider, dialect, region, page_no
                               ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM ok)
SELECT provider, dialect, region, page_no, page_id, fetched_at FROM ranked WHERE rn = 1
"""

# Envelope check of every JSON page, in SQL over feed_pages.
PAGE_ENVELOPES_SQL = """
WITH p AS (
  SELECT page_id, lower(trim(provider)) AS provider, dialect, http_status, body,
         CASE dialect WHEN 'flat' THEN '$.body' ELSE '$.response' END AS list_path
  FROM feed_pages WHERE dialect IN ('flat', 'base', 'sale')),
checked AS (
  SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 OR body IS NULL THEN 'fetch_failed'
                 WHEN NOT json_valid(body) THEN 'not_json'
                 WHEN json_type(body, list_path) IS NULL THEN 'missing_key'
                 WHEN json_type(body, list_path) <> 'ARRAY' THEN 'not_a_list' END AS reason
  FROM p)
SELECT page_id, provider, dialect, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN CAST(json_array_length(body, list_path) AS INTEGER) END AS n_records
FROM checked
"""

PAGE_COLUMNS = ["page_id", "provider", "dialect", "region", "page_no", "fetched_at",
                "received_at", "http_status", "body"]


def read_feed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Scan stored listing pages (one row per fetch)."""
    return spark.read.parquet(path).select(*PAGE_COLUMNS)


def clean_provider(c: Column) -> Column:
    return F.lower(F.trim(c))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def _by_dialect(dialect: Column, pick) -> Column:
    """One expression per JSON dialect, chosen by the page's dialect."""
    expr = None
    for name, key in ENVELOPE_KEYS.items():
        branch = pick(f"$.{key}")
        expr = F.when(dialect == name, branch) if expr is None else expr.when(dialect == name, branch)
    return expr


def envelope_checks(pages: DataFrame) -> DataFrame:
    """Parse each JSON page once and attach ``valid``, ``reason`` and the record list.

    Reasons, checked in order: ``fetch_failed`` (status not 200 or no body),
    ``not_json``, ``missing_key`` (no list key for the dialect), ``not_a_list``.
    The record list is read straight from the parsed page by its path, so
    each record is a variant of its own and not a slice of the whole page.
    """
    fetched = (F.col("http_status") == 200) & F.col("body").isNotNull()
    parsed = pages.where(F.col("dialect").isin(*JSON_DIALECTS)).select(
        "*", F.when(fetched, F.try_parse_json(F.col("body"))).alias("doc"))
    dialect = F.col("dialect")
    has_key = _by_dialect(dialect, lambda path: F.variant_get(F.col("doc"), path, "variant").isNotNull())
    records = _by_dialect(dialect, lambda path: F.try_variant_get(F.col("doc"), path, "array<variant>"))
    checked = parsed.select(*pages.columns, F.coalesce(fetched, F.lit(False)).alias("_fetched"),
                            F.col("doc").isNotNull().alias("_json"), F.coalesce(has_key, F.lit(False)).alias("_key"),
                            records.alias("records"))
    reason = (F.when(~F.col("_fetched"), F.lit("fetch_failed"))
              .when(~F.col("_json"), F.lit("not_json"))
              .when(~F.col("_key"), F.lit("missing_key"))
              .when(F.col("records").isNull(), F.lit("not_a_list")))
    # ``records`` is non-NULL exactly when every check passes.
    return (checked.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .drop("_fetched", "_json", "_key"))


def validate_envelopes(pages: DataFrame) -> DataFrame:
    """One row per JSON page: valid flag, reason and record count."""
    checked = envelope_checks(pages)
    return checked.select(
        "page_id", clean_provider(F.col("provider")).alias("provider"), "dialect", "valid", "reason",
        F.when(F.col("valid"), F.size("records")).cast("int").alias("n_records"))


def exploded_records(pages: DataFrame) -> DataFrame:
    """One row per record of each valid JSON page, the record kept as a VARIANT ``rec``."""
    # Invalid pages carry a NULL record list, which explodes to no rows; a filter
    # here would be pushed below the parse and repeat it for every condition.
    # Records stay in the task that parsed their page: no shuffle is needed.
    checked = envelope_checks(pages)
    return checked.select(
        "page_id", clean_provider(F.col("provider")).alias("provider"), "dialect", "fetched_at",
        F.posexplode("records").alias("pos", "rec"))


def page_records(pages: DataFrame) -> DataFrame:
    """Every record of the JSON pages, and one row without record for each page that has none.

    ``page_refusal`` says why a page can't be read, NULL if it can.
    """
    return envelope_checks(pages).select(
        "page_id", clean_provider(F.col("provider")).alias("provider"), "dialect", "region", "page_no", "fetched_at",
        F.col("reason").alias("page_refusal"), F.posexplode_outer("records").alias("pos", "rec"))


def explode_json_feed(pages: DataFrame) -> DataFrame:
    """One row per record with the record as JSON text."""
    return exploded_records(pages).select(
        "page_id", F.col("pos").cast("int").alias("pos"), "provider", "dialect", "fetched_at",
        F.to_json("rec").alias("record"))


def latest_listing_pages(pages: DataFrame) -> DataFrame:
    """The most recently fetched successful page of every page slot.

    A slot is (provider, dialect, region, page_no); NULL regions group
    together.  The latest ``fetched_at`` wins, the larger ``page_id`` on ties.
    Arrival time plays no part.  A grouped ``max`` over a struct keeps the
    aggregation partial before the shuffle, so a hot slot is pre-reduced on
    every map task.
    """
    ok = pages.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    best = (ok.groupBy(clean_provider(F.col("provider")).alias("provider"), "dialect", "region", "page_no")
            .agg(F.max(F.struct("fetched_at", "page_id")).alias("best")))
    return best.select("provider", "dialect", "region", "page_no",
                       F.col("best.page_id").alias("page_id"), F.col("best.fetched_at").alias("fetched_at"))

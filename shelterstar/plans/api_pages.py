"""From raw API page fetches to a dated snapshot of outcome records.

The outcomes API is read page by page (offset, limit, ordered by animal id);
every HTTP response is landed as one row of ``api_pages``. Fetches fail,
return truncated JSON, are retried, or are repeated. This module picks, for
each feed, day and page offset, the latest good fetch (status 200 with a
JSON array body), takes the pages from offset 0 up to the first empty page,
and turns every object of those pages into one snapshot row.

The page bodies are parsed on the executors with ``from_json`` into arrays of
string maps, so a page's records never pass through the driver. ``store_fetches``
parses each body once and stores the result; every function here takes stored
fetches as well as raw ones, and reads only the columns it needs from them.
"""

from __future__ import annotations

import json
import logging
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.functions import run_date_in_zone
from shelterstar.sources.dated_store import read_days, write_days
from shelterstar.sources.paged_api import register
from shelterstar.sources.tables import RECORD_FIELDS
from shelterstar.workspace import run_dir

log = logging.getLogger(__name__)

# Start offsets at or beyond this bound are never requested.
OFFSET_BOUND = 157_000

PAGE_SCHEMA = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
PAGE_KEY: tuple[str, ...] = ("feed", "snapshot_date", "page_offset")


def classify_fetches(pages: DataFrame) -> DataFrame:
    """Every fetch with its parsed objects (null unless good), their number and a quarantine ``reason``.

    Fetches that ``store_fetches`` parsed are returned as they are.
    """
    if "objects" in pages.columns:
        return pages
    body = F.col("body")
    # one JSON value that is an array: text before or after it would break one of the two wrappings
    one_array = (
        (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
        & (F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("}"))) == F.array(F.lit("v")))
        & F.json_array_length(body).isNotNull()
    )
    # an array with elements that are no objects is valid; its objects are the records
    mixed = F.filter(
        F.transform(F.from_json(body, "array<string>"), lambda x: F.from_json(x, PAGE_SCHEMA.elementType)), lambda x: x.isNotNull()
    )
    objects = F.when(one_array, F.coalesce(F.from_json(body, PAGE_SCHEMA), mixed))
    status_ok = F.col("http_status") == 200
    return pages.select(
        "*",
        F.when(status_ok, objects).alias("objects"),
    ).withColumn(
        "reason",
        F.when(~status_ok, F.lit("http_status")).when(F.col("objects").isNull(), F.lit("malformed")),
    ).withColumn("objects_on_page", F.when(F.col("objects").isNotNull(), F.size("objects")))


def store_fetches(pages: DataFrame, folder: str) -> DataFrame:
    """Parse every body once and store the fetches by day under ``folder``; only rejected fetches keep their body."""
    parsed = classify_fetches(pages)
    kept = parsed.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
    kept.write.mode("overwrite").partitionBy("snapshot_date").parquet(folder)
    return pages.sparkSession.read.schema(parsed.schema).parquet(folder).select(*parsed.columns)


def quarantined_fetches(classified: DataFrame) -> DataFrame:
    """Failed and malformed fetches, with their reason (bodies kept as landed)."""
    return classified.where("reason IS NOT NULL").drop("objects", "objects_on_page")


def used_pages(classified: DataFrame, offset_bound: int = OFFSET_BOUND) -> DataFrame:
    """The latest good fetch per feed, day and offset below the bound."""
    good = classified.where("reason IS NULL AND page_offset < %d" % offset_bound)
    latest = Window.partitionBy(*PAGE_KEY).orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    return (
        good.withColumn("_r", F.row_number().over(latest))
        .where("_r = 1")
        .select(*PAGE_KEY, "page_limit", "fetch_id", "objects", "objects_on_page")
    )


def scan_status(used: DataFrame, offset_bound: int = OFFSET_BOUND) -> DataFrame:
    """Per feed and day: where the scan ends and whether every lower page is present.

    The scan ends at the first empty page; without one it runs to the offset
    bound. It is complete when it reached an empty page and every page
    offset below it (multiples of the page size from 0) was fetched.
    """
    per_day = used.groupBy("feed", "snapshot_date").agg(
        F.min(F.when(F.col("objects_on_page") == 0, F.col("page_offset"))).alias("empty_offset"),
        F.max("page_limit").alias("page_limit"),
    )
    end = F.coalesce(F.col("empty_offset"), F.lit(offset_bound).cast("long"))
    bounds = per_day.select("feed", "snapshot_date", end.alias("end_offset"), F.col("page_limit").alias("_limit"))
    below = (
        used.join(bounds, ["feed", "snapshot_date"])
        .where(F.col("page_offset") < F.col("end_offset"))
        .groupBy("feed", "snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("_pages"),
            F.sum((F.col("page_offset") % F.col("_limit") != 0).cast("int")).alias("_misaligned"),
            F.max(
                F.when(F.col("page_offset") == F.col("end_offset") - F.col("_limit"), F.col("objects_on_page"))
            ).alias("_last_size"),
        )
    )
    joined = per_day.join(below, ["feed", "snapshot_date"], "left")
    expected = F.ceil(end / F.col("page_limit"))
    contiguous = (F.coalesce(F.col("_pages"), F.lit(0)) == expected) & (
        F.coalesce(F.col("_misaligned"), F.lit(0)) == 0
    )
    return joined.select(
        "feed",
        "snapshot_date",
        end.alias("end_offset"),
        contiguous.alias("contiguous"),
        (contiguous & F.col("empty_offset").isNotNull()).alias("complete"),
        (F.col("empty_offset").isNull() & (F.col("_last_size") == F.col("page_limit"))).alias("bound_reached_full"),
    )


def extracted_pages(used: DataFrame, status: DataFrame) -> DataFrame:
    """The pages whose records go into the snapshot: below the scan end, for scans without gaps."""
    ok = status.where("contiguous").select("feed", "snapshot_date", "end_offset")
    return used.join(ok, ["feed", "snapshot_date"]).where(F.col("page_offset") < F.col("end_offset"))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per object of each page, with its page offset and position on the page."""
    return pages.select(*PAGE_KEY, F.posexplode("objects").alias("position", "object"))


def record_fields(obj: Column) -> list[Column]:
    """The eleven kept fields of a record object; an absent key gives null."""
    return [F.try_element_at(obj, F.lit(k)).alias(k) for k in RECORD_FIELDS]


def snapshot_rows(pages: DataFrame, snapshot_date=None, offset_bound: int = OFFSET_BOUND) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Snapshot rows, quarantined fetches and per-scan status from raw fetches.

    ``snapshot_date`` limits the work to one extract day (pushed down to the
    Parquet scan); ``None`` takes every day present.
    """
    if snapshot_date is not None:
        pages = pages.where(F.col("snapshot_date") == F.lit(snapshot_date))
    classified = classify_fetches(pages)
    used = used_pages(classified, offset_bound)
    status = scan_status(used, offset_bound)
    records = page_records(extracted_pages(used, status))
    rows = records.select("feed", "snapshot_date", "page_offset", "position", *record_fields(F.col("object")))
    return rows, quarantined_fetches(classified), status


SNAPSHOT_COLUMNS: tuple[str, ...] = ("feed", "snapshot_date") + RECORD_FIELDS


SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("feed",) + RECORD_FIELDS] + [T.StructField("snapshot_date", T.DateType())]
)
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_snapshot_csv(rows: DataFrame, snapshot_root: str, days: list[date]) -> None:
    """Store the snapshot rows of ``days`` as headed CSV, each day replacing its earlier rows, even if it has none now."""
    write_days(rows.select(*SNAPSHOT_COLUMNS), snapshot_root, days, "csv", emptyValue='""', **CSV_OPTIONS)


def read_snapshot_csv(spark: SparkSession, snapshot_root: str, days: list[date] | None = None) -> DataFrame:
    """The current snapshot of ``days`` (default: every day), with text columns as written."""
    rows = read_days(spark, snapshot_root, SNAPSHOT_SCHEMA, "csv", days, emptyValue="", multiLine=True, **CSV_OPTIONS)
    return rows.select(*SNAPSHOT_COLUMNS)


def extract_snapshot(
    spark: SparkSession, pages: DataFrame, snapshot_root: str, quarantine_root: str, snapshot_date=None,
    offset_bound: int = OFFSET_BOUND,
) -> DataFrame:
    """Write the day's snapshot to the headed CSV dataset, and its failed and malformed fetches with their reason.

    Without ``snapshot_date`` every day that has fetches is extracted. A rerun
    replaces the days it extracts and no others; a day that now has no
    records is empty afterwards. Scans with a missing page are left out and
    logged; a scan that hits the offset bound with a full page is logged as a
    warning. Returns records per feed and day.
    """
    if snapshot_date is not None:
        pages = pages.where(F.col("snapshot_date") == F.lit(snapshot_date))
    fetches = store_fetches(pages, run_dir(spark, "parsed_fetches"))
    days = [snapshot_date] if snapshot_date else [r[0] for r in fetches.select("snapshot_date").distinct().collect()]
    rows, quarantine, status = snapshot_rows(fetches, offset_bound=offset_bound)
    for r in status.where("NOT contiguous OR bound_reached_full").collect():
        if not r["contiguous"]:
            log.error("scan of %s on %s has a missing page; left out", r["feed"], r["snapshot_date"])
        else:
            log.warning("scan of %s on %s reached the offset bound with a full page", r["feed"], r["snapshot_date"])
    write_days(quarantine, quarantine_root, days)
    write_snapshot_csv(rows.sortWithinPartitions("feed", "page_offset", "position"), snapshot_root, days)
    return extracted_pages(used_pages(fetches, offset_bound), status).groupBy("feed", "snapshot_date").agg(
        F.sum("objects_on_page").cast("long").alias("records")
    ).where("records > 0")


def snapshot_extract(pages: DataFrame, snapshot_date=None, offset_bound: int = OFFSET_BOUND) -> DataFrame:
    """The snapshot rows of one day (or every day), in the snapshot's column order."""
    rows, _, _ = snapshot_rows(pages, snapshot_date, offset_bound)
    return rows.select(*SNAPSHOT_COLUMNS)


def feed_fetch_health(pages: DataFrame, offset_bound: int = OFFSET_BOUND) -> DataFrame:
    """Per feed and day: failed, malformed and repeated fetches, pages, records and completeness."""
    classified = classify_fetches(pages)
    fetches = classified.groupBy("feed", "snapshot_date").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum((F.col("reason") == "http_status").cast("long")).alias("failed"),
        F.sum((F.col("reason") == "malformed").cast("long")).alias("malformed"),
        F.sum(F.col("reason").isNull().cast("long")).alias("_good"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("page_offset"))).alias("pages"),
    )
    used = used_pages(classified, offset_bound)
    status = scan_status(used, offset_bound)
    records = (
        extracted_pages(used, status)
        .groupBy("feed", "snapshot_date")
        .agg(F.sum("objects_on_page").cast("long").alias("records"))
    )
    return (
        fetches.join(status.select("feed", "snapshot_date", "complete"), ["feed", "snapshot_date"], "left")
        .join(records, ["feed", "snapshot_date"], "left")
        .select(
            "feed",
            "snapshot_date",
            "fetches",
            F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
            F.coalesce("malformed", F.lit(0)).cast("long").alias("malformed"),
            (F.col("_good") - F.col("pages")).cast("long").alias("repeated"),
            "pages",
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            F.coalesce("complete", F.lit(False)).alias("complete"),
        )
    )


def page_edge_repeats(pages: DataFrame, offset_bound: int = OFFSET_BOUND) -> DataFrame:
    """Used pages holding objects identical (all keys and values) to one on the page before."""
    classified = classify_fetches(pages)
    used = used_pages(classified, offset_bound)
    extracted = extracted_pages(used, scan_status(used, offset_bound))
    objs = page_records(extracted).select(
        *PAGE_KEY, "position", F.array_sort(F.map_entries("object")).alias("entries"),
        F.try_element_at(F.col("object"), F.lit("animal_id")).alias("animal_id"),
    )
    limits = extracted.select(*PAGE_KEY, "page_limit")
    current = objs.join(limits, list(PAGE_KEY)).where("page_offset > 0")
    previous = objs.select(
        "feed", "snapshot_date", F.col("page_offset").alias("_prev_offset"), "entries"
    ).distinct()
    repeats = current.join(
        previous,
        (current.feed == previous.feed)
        & (current.snapshot_date == previous.snapshot_date)
        & (previous._prev_offset == current.page_offset - current.page_limit)
        & (current.entries == previous.entries),
        "left_semi",
    )
    counted = repeats.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("repeats"))
    first = objs.where("position = 0").select(*PAGE_KEY, F.col("animal_id").alias("first_animal_id"))
    return counted.join(first, list(PAGE_KEY), "left").select(*PAGE_KEY, "repeats", "first_animal_id")


# DuckDB: the pages snapshot_extract uses, parsed with DuckDB's JSON functions.
USED_PAGES_CTES = """
f AS (
  SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS good
  FROM api_pages
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY feed, snapshot_date, page_offset
                               ORDER BY fetched_at DESC, fetch_id DESC) AS r
  FROM f WHERE good AND page_offset < 157000
),
used AS (SELECT *, json_array_length(body) AS n FROM latest WHERE r = 1),
ends AS (
  SELECT feed, snapshot_date, coalesce(MIN(page_offset) FILTER (WHERE n = 0), 157000) AS end_offset,
         MAX(page_limit) AS lim, MIN(page_offset) FILTER (WHERE n = 0) IS NOT NULL AS has_empty
  FROM used GROUP BY 1, 2
),
scan AS (
  SELECT e.*, (SELECT COUNT(*) FROM used u WHERE u.feed = e.feed AND u.snapshot_date = e.snapshot_date
               AND u.page_offset < e.end_offset AND u.page_offset % e.lim = 0) = CAST(ceil(e.end_offset / e.lim) AS BIGINT)
           AS contiguous
  FROM ends e
),
pages AS (
  SELECT u.* FROM used u JOIN scan s USING (feed, snapshot_date)
  WHERE s.contiguous AND u.page_offset < s.end_offset
),
objs AS (
  SELECT feed, snapshot_date, page_offset, page_limit, unnest(json_extract(body, '$[*]')) AS obj FROM pages
)"""

SNAPSHOT_EXTRACT_SQL = (
    "WITH "
    + USED_PAGES_CTES
    + "\nSELECT feed, snapshot_date, "
    + ", ".join(f"json_extract_string(obj, '$.{k}') AS {k}" for k in RECORD_FIELDS)
    + " FROM objs"
)

FEED_FETCH_HEALTH_SQL = (
    "WITH "
    + USED_PAGES_CTES
    + """,
per AS (
  SELECT feed, snapshot_date, COUNT(*) AS fetches, COUNT(*) FILTER (WHERE http_status <> 200) AS failed,
    COUNT(*) FILTER (WHERE http_status = 200 AND NOT good) AS malformed,
    COUNT(*) FILTER (WHERE good) - COUNT(DISTINCT page_offset) FILTER (WHERE good) AS repeated,
    COUNT(DISTINCT page_offset) FILTER (WHERE good) AS pages
  FROM f GROUP BY 1, 2
),
rec AS (SELECT feed, snapshot_date, SUM(n) AS records FROM pages GROUP BY 1, 2)
SELECT p.feed, p.snapshot_date, p.fetches, p.failed, p.malformed, p.repeated, p.pages,
  CAST(coalesce(r.records, 0) AS BIGINT) AS records, coalesce(s.contiguous AND s.has_empty, false) AS complete
FROM per p LEFT JOIN scan s USING (feed, snapshot_date) LEFT JOIN rec r USING (feed, snapshot_date)"""
)

PAGE_EDGE_REPEATS_SQL = (
    "WITH "
    + USED_PAGES_CTES
    + """,
numbered AS (
  SELECT feed, snapshot_date, page_offset, page_limit, unnest(json_extract(body, '$[*]')) AS obj,
         unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position
  FROM pages
),
canon AS (
  SELECT *, list_sort(list_transform(json_keys(obj), lambda k: k || '=' || coalesce(json_extract_string(obj, '$.' || k), '<null>')))
         AS entries
  FROM numbered
),
rep AS (
  SELECT c.feed, c.snapshot_date, c.page_offset, COUNT(*) AS repeats FROM canon c
  WHERE c.page_offset > 0 AND EXISTS (
    SELECT 1 FROM canon p WHERE p.feed = c.feed AND p.snapshot_date = c.snapshot_date
      AND p.page_offset = c.page_offset - c.page_limit AND p.entries = c.entries)
  GROUP BY 1, 2, 3
)
SELECT r.feed, r.snapshot_date, r.page_offset, r.repeats, json_extract_string(c.obj, '$.animal_id') AS first_animal_id
FROM rep r LEFT JOIN canon c ON c.feed = r.feed AND c.snapshot_date = r.snapshot_date
  AND c.page_offset = r.page_offset AND c.position = 0"""
)


def extract_api_snapshot(
    spark: SparkSession,
    url: str,
    snapshot_root: str,
    limit: int = 50_000,
    order: str = "animal_id",
    offset_bound: int = OFFSET_BOUND,
    zone: str = "America/Denver",
) -> date:
    """Request the API's records below ``offset_bound`` and file them under today's date in ``zone``.

    Rerunning on the same day replaces that day's snapshot, also when the API has no
    records any more. Returns the snapshot date used.
    """
    day = spark.range(1).select(run_date_in_zone(zone).cast("date")).first()[0]
    feed = url.split("?")[0]
    rows, _ = fetch_all_records(spark, {feed: url}, run_dir(spark, "api_answers"), limit, order=order, offset_bound=offset_bound)
    write_snapshot_csv(rows.withColumn("snapshot_date", F.lit(day)), snapshot_root, [day])
    return day


def fetch_all_records(
    spark: SparkSession,
    urls: dict[str, str],
    folder: str,
    limit: int = 50_000,
    headers: dict[str, str] | None = None,
    order: str = "animal_id",
    offset_bound: int | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Request every record of each feed's API; the records, stored under ``folder``, and their number per feed.

    ``urls`` maps a feed to its page address (see ``sources.paged_api``).
    Pages are requested in waves of 1, 2, 4, ... pages, in parallel within a
    wave, until a wave holds an empty answer. So no number of records is assumed, and at
    most about twice the pages that exist are requested. Records after the
    first empty answer do not count. Offsets at or beyond ``offset_bound``
    are not requested, and a full page right below it fails the read. ``headers`` go with every request.
    """
    register(spark)
    ends: dict[str, int] = {}
    start, pages = 0, 1
    while len(ends) < len(urls):
        stop = start + pages * limit if offset_bound is None else min(start + pages * limit, offset_bound)
        asked = (
            spark.read.format("paged_json")
            .options(limit=limit, order=order, headers=json.dumps(headers or {}), offset_start=start, offset_bound=stop)
            .options(open_end=stop != offset_bound, with_offset=True)
        )
        active = [feed for feed in urls if feed not in ends]
        wave = reduce(DataFrame.unionByName, [asked.option("url", urls[feed]).load().withColumn("feed", F.lit(feed)) for feed in active])
        wave.write.parquet(f"{folder}/from_offset={start}")
        answered = spark.read.parquet(f"{folder}/from_offset={start}").select("feed", "page_offset").distinct()
        last = Window.partitionBy("feed").orderBy("page_offset")
        gap = answered.withColumn("n", F.row_number().over(last)).where(F.col("page_offset") == F.lit(start) + (F.col("n") - 1) * limit)
        full = {r["feed"]: r["n"] for r in gap.groupBy("feed").agg(F.max("n").alias("n")).collect()}
        planned = len(range(start, stop, limit))
        for feed in active:
            if full.get(feed, 0) < planned or stop == offset_bound:
                ends[feed] = start + full.get(feed, 0) * limit
        start, pages = stop, 2 * pages
    known = spark.createDataFrame(list(ends.items()), "feed string, _end long")
    rows = spark.read.parquet(folder).join(known, "feed").where("page_offset < _end").select("feed", *RECORD_FIELDS)
    return rows, dict.fromkeys(urls, 0) | {r["feed"]: r["count"] for r in rows.groupBy("feed").count().collect()}

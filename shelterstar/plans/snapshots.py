"""Change data over the landed daily API snapshots.

A record has no id of its own; its key is (feed, animal_id, datetime) with
nulls equal, and its values are the other nine text columns. Consecutive
snapshot dates of a feed are compared exactly: both days' rows are unioned
and grouped on all their columns, so a row present on only one side is found
without collecting any key's rows into one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterstar.functions import parse_iso_timestamp, days_between
from shelterstar.sources.tables import RECORD_FIELDS

KEY: tuple[str, ...] = ("feed", "animal_id", "datetime")
VALUE_FIELDS: tuple[str, ...] = tuple(c for c in RECORD_FIELDS if c not in ("animal_id", "datetime"))
ROW_COLUMNS: tuple[str, ...] = ("feed",) + RECORD_FIELDS

def _null_safe_on(left: str, right: str, cols) -> Column:
    cond = None
    for c in cols:
        term = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = term if cond is None else cond & term
    return cond


def consecutive_dates(snapshots: DataFrame) -> DataFrame:
    """(feed, from_date, to_date) for each pair of consecutive snapshot dates of a feed."""
    dates = snapshots.select("feed", "snapshot_date").distinct()
    nxt = Window.partitionBy("feed").orderBy("snapshot_date")
    return (
        dates.select(
            "feed",
            F.col("snapshot_date").alias("from_date"),
            F.lead("snapshot_date").over(nxt).alias("to_date"),
        )
        .where("to_date IS NOT NULL")
    )


def _sides(snapshots: DataFrame) -> DataFrame:
    """Each distinct row of a day, once as the 'from' side and once as the 'to' side of its date pairs."""
    rows = snapshots.select("snapshot_date", *ROW_COLUMNS).distinct()
    pairs = consecutive_dates(snapshots)
    as_from = rows.join(
        pairs, (rows.feed == pairs.feed) & (rows.snapshot_date == pairs.from_date)
    ).select(pairs.from_date, pairs.to_date, *[rows[c] for c in ROW_COLUMNS], F.lit(1).alias("_old"), F.lit(0).alias("_new"))
    as_to = rows.join(
        pairs, (rows.feed == pairs.feed) & (rows.snapshot_date == pairs.to_date)
    ).select(pairs.from_date, pairs.to_date, *[rows[c] for c in ROW_COLUMNS], F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    return as_from.unionByName(as_to)


def key_changes(snapshots: DataFrame) -> DataFrame:
    """Per key and date pair: distinct rows on each day and how many rows differ between them."""
    per_row = _sides(snapshots).groupBy("from_date", "to_date", *ROW_COLUMNS).agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new")
    )
    return per_row.groupBy("feed", "from_date", "to_date", "animal_id", "datetime").agg(
        F.sum("_old").alias("old_rows"),
        F.sum("_new").alias("new_rows"),
        F.sum((F.col("_old") != F.col("_new")).cast("int")).alias("differing"),
    )


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Keys added, removed, changed or ambiguous between consecutive snapshot dates of each feed."""
    change = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .when(F.col("differing") == 0, None)
        .when((F.col("old_rows") == 1) & (F.col("new_rows") == 1), "changed")
        .otherwise("ambiguous")
    )
    return (
        key_changes(snapshots)
        .select("feed", "from_date", "to_date", "animal_id", "datetime", change.alias("change"))
        .where("change IS NOT NULL")
    )


SNAPSHOT_DIFF_SQL = """
WITH rows AS (SELECT DISTINCT * FROM outcome_snapshots),
dates AS (SELECT DISTINCT feed, snapshot_date FROM outcome_snapshots),
pairs AS (
  SELECT feed, snapshot_date AS from_date,
         lead(snapshot_date) OVER (PARTITION BY feed ORDER BY snapshot_date) AS to_date
  FROM dates
),
p AS (SELECT * FROM pairs WHERE to_date IS NOT NULL),
k_old AS (
  SELECT p.feed, p.from_date, p.to_date, r.animal_id, r.datetime, COUNT(*) AS n
  FROM p JOIN rows r ON r.feed = p.feed AND r.snapshot_date = p.from_date GROUP BY ALL
),
k_new AS (
  SELECT p.feed, p.from_date, p.to_date, r.animal_id, r.datetime, COUNT(*) AS n
  FROM p JOIN rows r ON r.feed = p.feed AND r.snapshot_date = p.to_date GROUP BY ALL
),
old_rows AS (
  SELECT p.from_date, p.to_date, r.* EXCLUDE (snapshot_date)
  FROM p JOIN rows r ON r.feed = p.feed AND r.snapshot_date = p.from_date
),
new_rows AS (
  SELECT p.from_date, p.to_date, r.* EXCLUDE (snapshot_date)
  FROM p JOIN rows r ON r.feed = p.feed AND r.snapshot_date = p.to_date
),
sym AS (
  (SELECT * FROM old_rows EXCEPT SELECT * FROM new_rows)
  UNION ALL
  (SELECT * FROM new_rows EXCEPT SELECT * FROM old_rows)
),
d AS (SELECT feed, from_date, to_date, animal_id, datetime, COUNT(*) AS differing FROM sym GROUP BY ALL),
keys AS (
  SELECT coalesce(o.feed, n.feed) AS feed, coalesce(o.from_date, n.from_date) AS from_date,
         coalesce(o.to_date, n.to_date) AS to_date,
         CASE WHEN o.feed IS NULL THEN n.animal_id ELSE o.animal_id END AS animal_id,
         CASE WHEN o.feed IS NULL THEN n.datetime ELSE o.datetime END AS datetime,
         coalesce(o.n, 0) AS old_n, coalesce(n.n, 0) AS new_n
  FROM k_old o FULL JOIN k_new n
    ON o.feed = n.feed AND o.from_date = n.from_date
   AND o.animal_id IS NOT DISTINCT FROM n.animal_id AND o.datetime IS NOT DISTINCT FROM n.datetime
)
SELECT k.feed, k.from_date, k.to_date, k.animal_id, k.datetime,
  CASE WHEN k.old_n = 0 THEN 'added' WHEN k.new_n = 0 THEN 'removed'
       WHEN k.old_n = 1 AND k.new_n = 1 THEN 'changed' ELSE 'ambiguous' END AS change
FROM keys k LEFT JOIN d ON d.feed = k.feed AND d.from_date = k.from_date
  AND d.animal_id IS NOT DISTINCT FROM k.animal_id AND d.datetime IS NOT DISTINCT FROM k.datetime
WHERE k.old_n = 0 OR k.new_n = 0 OR coalesce(d.differing, 0) > 0
"""


# Fields compared for a changed record, in table order.
CHANGE_FIELDS: tuple[str, ...] = (
    "name",
    "monthyear",
    "date_of_birth",
    "outcome_type",
    "animal_type",
    "sex_upon_outcome",
    "age_upon_outcome",
    "breed",
    "color",
)


def field_change_counts(snapshots: DataFrame) -> DataFrame:
    """For changed keys, how many records changed each field between consecutive dates."""
    changed = snapshot_diff(snapshots).where("change = 'changed'")
    rows = snapshots.select("snapshot_date", *ROW_COLUMNS).distinct()
    old = rows.alias("o")
    new = rows.alias("n")
    c = changed.alias("c")
    joined = (
        c.join(old, (F.col("o.snapshot_date") == F.col("c.from_date")) & _null_safe_on("o", "c", KEY))
        .join(new, (F.col("n.snapshot_date") == F.col("c.to_date")) & _null_safe_on("n", "c", KEY))
    )
    flags = F.array(
        *[F.when(~F.col(f"o.{f}").eqNullSafe(F.col(f"n.{f}")), F.lit(f)) for f in CHANGE_FIELDS]
    )
    return (
        joined.select("c.feed", "c.from_date", "c.to_date", F.explode(F.array_compact(flags)).alias("field"))
        .groupBy("feed", "from_date", "to_date", "field")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def record_first_seen(snapshots: DataFrame) -> DataFrame:
    """Records first seen after their feed's first snapshot, with days from outcome to first sighting."""
    first = snapshots.groupBy(*KEY).agg(F.min("snapshot_date").alias("first_seen"))
    feed_start = snapshots.groupBy("feed").agg(F.min("snapshot_date").alias("_start"))
    late = first.join(feed_start, "feed").where("first_seen > _start")
    ts = parse_iso_timestamp(F.col("datetime"))
    return late.select(
        *KEY, "first_seen", days_between(ts, F.col("first_seen")).cast("int").alias("lateness_days")
    )


RECORD_FIRST_SEEN_SQL = """
WITH first AS (
  SELECT feed, animal_id, datetime, MIN(snapshot_date) AS first_seen FROM outcome_snapshots GROUP BY ALL
),
start AS (SELECT feed, MIN(snapshot_date) AS s FROM outcome_snapshots GROUP BY 1),
parsed AS (
  SELECT f.*, CASE WHEN regexp_matches(f.datetime, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?$')
    THEN try_strptime(f.datetime, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS ts
  FROM first f JOIN start s ON s.feed = f.feed WHERE f.first_seen > s.s
)
SELECT feed, animal_id, datetime, first_seen,
  CAST(datediff('day', CAST(ts AS DATE), first_seen) AS INTEGER) AS lateness_days
FROM parsed"""


def snapshot_duplicate_lines(snapshots: DataFrame) -> DataFrame:
    """Per feed and date: rows, distinct rows, excess copies and repeated (animal_id, datetime) keys."""
    lines = snapshots.groupBy("snapshot_date", *ROW_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    per_key = lines.groupBy("feed", "snapshot_date", "animal_id", "datetime").agg(
        F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return (
        per_key.groupBy("feed", "snapshot_date")
        .agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.sum("_distinct").cast("long").alias("distinct_rows"),
            F.sum((F.col("_rows") > 1).cast("long")).alias("repeated_keys"),
        )
        .select(
            "feed",
            "snapshot_date",
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("excess"),
            "repeated_keys",
        )
    )


SNAPSHOT_DUPLICATE_LINES_SQL = """
WITH d AS (SELECT feed, snapshot_date, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM outcome_snapshots) GROUP BY ALL),
r AS (SELECT feed, snapshot_date, COUNT(*) AS rows FROM outcome_snapshots GROUP BY ALL),
k AS (
  SELECT feed, snapshot_date, COUNT(*) AS repeated_keys FROM (
    SELECT feed, snapshot_date, animal_id, datetime FROM outcome_snapshots GROUP BY ALL HAVING COUNT(*) > 1
  ) GROUP BY ALL
)
SELECT r.feed, r.snapshot_date, r.rows, d.distinct_rows, r.rows - d.distinct_rows AS excess,
  coalesce(k.repeated_keys, 0) AS repeated_keys
FROM r JOIN d USING (feed, snapshot_date) LEFT JOIN k USING (feed, snapshot_date)"""


def animal_history_scd2(snapshots: DataFrame) -> DataFrame:
    """Type-2 history of each record across a feed's snapshot dates, with validity dates.

    Per key, a version starts on its first date, when its values differ from
    the previous date it was present, or when it reappears after a date
    without it. A version is valid until the next date of the feed on which
    the key is absent or different; it is current when it reaches the feed's
    last date. Keys with several distinct rows on some date are left out.
    Windows run per key over at most one row per date.
    """
    rows = snapshots.select("snapshot_date", *ROW_COLUMNS).distinct()
    multi = (
        rows.groupBy("snapshot_date", *KEY).count().where("count > 1").select(*KEY).distinct()
    )
    single = rows.join(multi, [rows[c].eqNullSafe(multi[c]) for c in KEY], "left_anti")
    dates = snapshots.select("feed", "snapshot_date").distinct()
    indexed_dates = dates.withColumn(
        "_i", F.row_number().over(Window.partitionBy("feed").orderBy("snapshot_date"))
    )
    per_key = Window.partitionBy(*KEY).orderBy("_i")
    values = F.struct(*[F.col(c) for c in VALUE_FIELDS])
    marked = (
        single.join(indexed_dates, ["feed", "snapshot_date"])
        .withColumn("_vals", values)
        .withColumn("_prev_i", F.lag("_i").over(per_key))
        .withColumn("_prev_vals", F.lag("_vals").over(per_key))
        .withColumn(
            "_start",
            (
                F.col("_prev_i").isNull()
                | (F.col("_prev_i") != F.col("_i") - 1)
                | ~F.col("_prev_vals").eqNullSafe(F.col("_vals"))
            ).cast("int"),
        )
        .withColumn("_version", F.sum("_start").over(per_key.rowsBetween(Window.unboundedPreceding, 0)))
    )
    versions = marked.groupBy(*KEY, "_version").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("_i").alias("_end_i"),
        F.first("_vals").alias("_vals"),
    )
    ends = indexed_dates.select("feed", F.col("_i").alias("_next_i"), F.col("snapshot_date").alias("valid_to"))
    out = (
        versions.withColumn("_next_i", F.col("_end_i") + 1)
        .join(ends, ["feed", "_next_i"], "left")
        .select(
            *KEY,
            "valid_from",
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
            *[F.col("_vals").getField(c).alias(c) for c in CHANGE_FIELDS],
        )
    )
    return out.select(
        "feed",
        "animal_id",
        "datetime",
        "valid_from",
        "valid_to",
        "is_current",
        "name",
        "outcome_type",
        "sex_upon_outcome",
        "animal_type",
        "breed",
        "color",
        "date_of_birth",
        "monthyear",
        "age_upon_outcome",
    )


# Columns that order a snapshot page after animal_id and datetime, in table order.
PAGE_ORDER: tuple[str, ...] = ("animal_id", "datetime") + VALUE_FIELDS


def ordered_page(
    snapshots: DataFrame, feed: str, snapshot_date, offset: int, limit: int
) -> DataFrame:
    """One slice of a feed's snapshot in API order (binary text order, nulls last), with positions.

    The day's rows are partitioned by ranges of that order and numbered within
    them, so shallow and deep pages take the same plan.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must be non-negative")
    day = snapshots.where((F.col("feed") == feed) & (F.col("snapshot_date") == F.lit(snapshot_date)))
    order = [F.col(c).asc_nulls_last() for c in PAGE_ORDER]
    cols = list(RECORD_FIELDS)
    from shelterstar.operators.positions import with_positions

    positioned = with_positions(day.select(*cols), order, "pos")
    return positioned.where(
        (F.col("pos") > offset) & (F.col("pos") <= offset + limit)
    ).select("pos", *cols)


ORDERED_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY animal_id NULLS LAST, datetime NULLS LAST, name NULLS LAST,
    monthyear NULLS LAST, date_of_birth NULLS LAST, outcome_type NULLS LAST, animal_type NULLS LAST,
    sex_upon_outcome NULLS LAST, age_upon_outcome NULLS LAST, breed NULLS LAST, color NULLS LAST) AS pos,
    animal_id, name, datetime, monthyear, date_of_birth, outcome_type, animal_type, sex_upon_outcome,
    age_upon_outcome, breed, color
  FROM outcome_snapshots WHERE feed = 'feed-000' AND snapshot_date = DATE '2026-12-04'
) WHERE pos > 1000 AND pos <= 2000"""


FIELD_CHANGE_COUNTS_SQL = (
    "WITH diff AS (" + SNAPSHOT_DIFF_SQL + "),\n"
    + """rows AS (SELECT DISTINCT * FROM outcome_snapshots),
pairs AS (
  SELECT c.feed, c.from_date, c.to_date, """
    + ", ".join(f"o.{f} AS o_{f}, n.{f} AS n_{f}" for f in CHANGE_FIELDS)
    + """
  FROM diff c
  JOIN rows o ON o.feed = c.feed AND o.snapshot_date = c.from_date
    AND o.animal_id IS NOT DISTINCT FROM c.animal_id AND o.datetime IS NOT DISTINCT FROM c.datetime
  JOIN rows n ON n.feed = c.feed AND n.snapshot_date = c.to_date
    AND n.animal_id IS NOT DISTINCT FROM c.animal_id AND n.datetime IS NOT DISTINCT FROM c.datetime
  WHERE c.change = 'changed'
),
flags AS ("""
    + "\n  UNION ALL ".join(
        f"SELECT feed, from_date, to_date, '{f}' AS field FROM pairs WHERE o_{f} IS DISTINCT FROM n_{f}"
        for f in CHANGE_FIELDS
    )
    + """
)
SELECT feed, from_date, to_date, field, COUNT(*) AS records FROM flags GROUP BY ALL"""
)

ANIMAL_HISTORY_SCD2_SQL = (
    """
WITH rows AS (SELECT DISTINCT * FROM outcome_snapshots),
multi AS (
  SELECT DISTINCT feed, animal_id, datetime FROM rows
  GROUP BY feed, snapshot_date, animal_id, datetime HAVING COUNT(*) > 1
),
single AS (
  SELECT r.* FROM rows r WHERE NOT EXISTS (
    SELECT 1 FROM multi m WHERE m.feed = r.feed AND m.animal_id IS NOT DISTINCT FROM r.animal_id
      AND m.datetime IS NOT DISTINCT FROM r.datetime)
),
dates AS (
  SELECT feed, snapshot_date, row_number() OVER (PARTITION BY feed ORDER BY snapshot_date) AS i
  FROM (SELECT DISTINCT feed, snapshot_date FROM outcome_snapshots)
),
s AS (SELECT single.*, d.i, row(""" + ", ".join(VALUE_FIELDS) + """) AS vals FROM single JOIN dates d USING (feed, snapshot_date)),
m AS (
  SELECT *, lag(i) OVER w AS pi, lag(vals) OVER w AS pv FROM s
  WINDOW w AS (PARTITION BY feed, animal_id, datetime ORDER BY i)
),
st AS (SELECT *, CASE WHEN pi IS NULL OR pi <> i - 1 OR pv IS DISTINCT FROM vals THEN 1 ELSE 0 END AS start FROM m),
v AS (
  SELECT *, SUM(start) OVER (PARTITION BY feed, animal_id, datetime ORDER BY i ROWS UNBOUNDED PRECEDING) AS ver
  FROM st
),
g AS (
  SELECT feed, animal_id, datetime, ver, MIN(snapshot_date) AS valid_from, MAX(i) AS end_i, """
    + ", ".join(f"ANY_VALUE({f}) AS {f}" for f in VALUE_FIELDS)
    + """
  FROM v GROUP BY feed, animal_id, datetime, ver
)
SELECT g.feed, g.animal_id, g.datetime, g.valid_from, d.snapshot_date AS valid_to, d.snapshot_date IS NULL AS is_current,
  g.name, g.outcome_type, g.sex_upon_outcome, g.animal_type, g.breed, g.color, g.date_of_birth, g.monthyear,
  g.age_upon_outcome
FROM g LEFT JOIN dates d ON d.feed = g.feed AND d.i = g.end_i + 1"""
)

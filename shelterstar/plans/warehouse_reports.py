"""Reports over star A.

Every function takes the cleaned staging rows (``clean_outcomes``) and
answers as if it read the loaded star A tables. Fact counts come from
``weighted_facts``: staging rows that produce facts carry ``k``, the
number of facts they produce, so no report needs the ``k * k`` fact join.

Each report has a DuckDB statement beside it (``*_SQL``) that computes the
same result the long way, over ``outcome_records`` with the fact join
written out; the tests compare the two.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterstar.functions import (
    as_of_column,
    calendar_age_key,
    life_stage,
    month_number,
    percent_of,
    ratio,
)
from shelterstar.operators.running import running_total
from shelterstar.operators.topk import top_k_per_group
from shelterstar.plans.cleaning import CLEAN_OUTCOMES_CTES
from shelterstar.plans.star_a import EVENT_KEY, FACT_JOIN_COLUMNS, StarA, animals_with_facts, weighted_facts

# DuckDB: the outcome facts of star A, one row per fact, with the outcome and
# timing columns of the staging row and the animal columns of the matched
# animal row.
STAR_A_FACT_CTES = (
    CLEAN_OUTCOMES_CTES
    + """,
animal AS (SELECT *, row_number() OVER () AS animal_row FROM clean),
fact AS (
  SELECT s.outcome_type, s.outcome_subtype, s.monthh, s.yearr,
         a.animal_row, a.animal_id, a.animal_type, a.timestmp, a.dob
  FROM clean s JOIN animal a
    ON s.animal_id = a.animal_id AND s.animal_type = a.animal_type AND s.timestmp = a.timestmp
  WHERE s.outcome_type IS NOT NULL AND s.monthh IS NOT NULL AND s.yearr IS NOT NULL
)"""
)


def _facts_sum() -> F.Column:
    return F.sum("k").cast("long")


# -- warehouse reports: animals, months, life stages, running counts --------------


def animals_by_type(clean: DataFrame) -> DataFrame:
    """Distinct animal ids per animal type, over all animal rows."""
    return clean.groupBy("animal_type").agg(F.count_distinct("animal_id").alias("number_of_animals"))


ANIMALS_BY_TYPE_SQL = (
    "WITH "
    + CLEAN_OUTCOMES_CTES
    + "\nSELECT animal_type, COUNT(DISTINCT animal_id) AS number_of_animals FROM clean GROUP BY animal_type"
)


def multi_outcome_animals(clean: DataFrame) -> DataFrame:
    """Number of animal ids with more than one animal row (one row)."""
    per_id = clean.groupBy("animal_id").count().filter(F.col("count") > 1)
    return per_id.agg(F.count_distinct("animal_id").alias("animals_with_multiple_outcomes"))


MULTI_OUTCOME_ANIMALS_SQL = (
    "WITH "
    + CLEAN_OUTCOMES_CTES
    + """
SELECT COUNT(DISTINCT animal_id) AS animals_with_multiple_outcomes
FROM (SELECT animal_id FROM clean GROUP BY animal_id HAVING COUNT(*) > 1)"""
)


def top_months(clean: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` month names with most outcome facts, pooling years; ties by month text."""
    per_month = weighted_facts(clean, "monthh").groupBy("monthh").agg(_facts_sum().alias("total_outcomes"))
    return per_month.orderBy(F.desc("total_outcomes"), F.asc("monthh")).limit(n)


TOP_MONTHS_SQL = (
    "WITH "
    + STAR_A_FACT_CTES
    + """
SELECT monthh, COUNT(*) AS total_outcomes FROM fact GROUP BY monthh
ORDER BY total_outcomes DESC, monthh LIMIT 5"""
)


def top_months_by_year(clean: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest month names of each year by outcome facts; ties by month text."""
    per_month = (
        weighted_facts(clean, "yearr", "monthh").groupBy("yearr", "monthh").agg(_facts_sum().alias("total_outcomes"))
    )
    return top_k_per_group(
        per_month, ["yearr"], [F.desc("total_outcomes"), F.asc("monthh")], n
    ).select("yearr", F.col("rnk").cast("int"), "monthh", "total_outcomes")


TOP_MONTHS_BY_YEAR_SQL = (
    "WITH "
    + STAR_A_FACT_CTES
    + """,
per_month AS (SELECT yearr, monthh, COUNT(*) AS total_outcomes FROM fact GROUP BY yearr, monthh),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY yearr ORDER BY total_outcomes DESC, monthh) AS rnk
  FROM per_month
)
SELECT yearr, CAST(rnk AS INTEGER) AS rnk, monthh, total_outcomes FROM ranked WHERE rnk <= 3"""
)


def cat_age_distribution(clean: DataFrame, as_of: date | str | None = None) -> DataFrame:
    """Cats with an outcome fact per life stage as of a date, with each stage's percentage.

    A cat counts once per stage its animal rows fall in; a null birth date is Senior.
    """
    cats = animals_with_facts(clean.where("animal_type = 'Cat'"), "animal_id", "dob")
    staged = cats.select(
        "animal_id", life_stage(calendar_age_key(F.col("dob"), as_of_column(as_of))).alias("catage")
    )
    counts = staged.groupBy("catage").agg(F.count_distinct("animal_id").alias("total_cats"))
    everything = Window.partitionBy()
    return counts.select(
        "catage", "total_cats", percent_of(F.col("total_cats"), F.sum("total_cats").over(everything)).alias("percentage")
    )


def _sql_age_key(dob: str, as_of: str) -> str:
    months = f"(12 * (year({as_of}) - year({dob})) + month({as_of}) - month({dob}))"
    days = f"(day({as_of}) - day({dob}))"
    return (
        f"(CASE WHEN {days} < 0 THEN 30 * ({months} - 1) + {days} + day(last_day({dob})) "
        f"ELSE 30 * {months} + {days} END)"
    )


def _sql_stage(key: str) -> str:
    return (
        f"CASE WHEN {key} < 360 THEN 'Kitten' WHEN {key} BETWEEN 360 AND 3600 THEN 'Adult' ELSE 'Senior' END"
    )


def _sql_pct(n: str, total: str) -> str:
    # halves away from zero, exactly, on integers
    return f"CAST(((20000 * {n} + {total}) // (2 * {total})) AS DOUBLE) / 100.0"


CAT_AGE_DISTRIBUTION_SQL = (
    "WITH "
    + STAR_A_FACT_CTES
    + """,
cats AS (
  SELECT a.animal_id, """
    + _sql_stage(_sql_age_key("a.dob", "DATE '2026-12-31'"))
    + """ AS catage
  FROM animal a
  WHERE a.animal_type = 'Cat' AND EXISTS (SELECT 1 FROM fact f WHERE f.animal_row = a.animal_row)
),
counts AS (SELECT catage, COUNT(DISTINCT animal_id) AS total_cats FROM cats GROUP BY catage)
SELECT catage, total_cats, """
    + _sql_pct("total_cats", "(SUM(total_cats) OVER ())")
    + " AS percentage FROM counts"
)


def age_group_distribution(clean: DataFrame, as_of: date | str | None = None) -> DataFrame:
    """Distinct animals with an outcome fact per animal type and life stage, with shares within the type."""
    staged = animals_with_facts(clean, "animal_type", "animal_id", "dob").select(
        "animal_type",
        "animal_id",
        life_stage(calendar_age_key(F.col("dob"), as_of_column(as_of))).alias("age_group"),
    )
    counts = staged.groupBy("animal_type", "age_group").agg(F.count_distinct("animal_id").alias("animals"))
    per_type = Window.partitionBy("animal_type")
    return counts.select(
        "animal_type",
        "age_group",
        "animals",
        percent_of(F.col("animals"), F.sum("animals").over(per_type)).alias("share"),
    )


AGE_GROUP_DISTRIBUTION_SQL = (
    "WITH "
    + STAR_A_FACT_CTES
    + """,
staged AS (
  SELECT a.animal_type, a.animal_id, """
    + _sql_stage(_sql_age_key("a.dob", "DATE '2026-12-31'"))
    + """ AS age_group
  FROM animal a WHERE EXISTS (SELECT 1 FROM fact f WHERE f.animal_row = a.animal_row)
),
counts AS (
  SELECT animal_type, age_group, COUNT(DISTINCT animal_id) AS animals FROM staged GROUP BY ALL
)
SELECT animal_type, age_group, animals, """
    + _sql_pct("animals", "(SUM(animals) OVER (PARTITION BY animal_type))")
    + " AS share FROM counts"
)


def cumulative_timestamps(clean: DataFrame) -> DataFrame:
    """Each distinct fact timestamp with its position in time order (1, 2, 3, ...)."""
    # a row with all join columns has at least the fact with its own animal row
    stamps = clean.dropna(subset=list(FACT_JOIN_COLUMNS)).select("timestmp").distinct().withColumn("_one", F.lit(1))
    return (
        running_total(stamps, "timestmp", "_one", "cumulative_total")
        .select("timestmp", "cumulative_total")
        .orderBy("timestmp")
    )


CUMULATIVE_TIMESTAMPS_SQL = (
    "WITH "
    + STAR_A_FACT_CTES
    + """
SELECT timestmp, COUNT(*) OVER (ORDER BY timestmp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  AS cumulative_total
FROM fact GROUP BY timestmp ORDER BY timestmp"""
)


def cumulative_outcomes(clean: DataFrame) -> DataFrame:
    """Each distinct fact timestamp with the number of facts at or before it."""
    per_stamp = weighted_facts(clean, "timestmp").groupBy("timestmp").agg(_facts_sum().alias("_facts"))
    return (
        running_total(per_stamp, "timestmp", "_facts", "cumulative_total")
        .select("timestmp", "cumulative_total")
        .orderBy("timestmp")
    )


CUMULATIVE_OUTCOMES_SQL = (
    "WITH "
    + STAR_A_FACT_CTES
    + """,
per_stamp AS (SELECT timestmp, COUNT(*) AS n FROM fact GROUP BY timestmp)
SELECT timestmp, CAST(SUM(n) OVER (ORDER BY timestmp) AS BIGINT) AS cumulative_total
FROM per_stamp ORDER BY timestmp"""
)


# -- calendar and mix reports over facts ------------------------------------------


def monthly_outcome_counts(clean: DataFrame) -> DataFrame:
    """Facts per year, month text and outcome type, with a year-to-date running total."""
    counts = (
        weighted_facts(clean, "yearr", "monthh", "outcome_type")
        .groupBy("yearr", "monthh", "outcome_type")
        .agg(_facts_sum().alias("outcomes"))
        .withColumn("month_num", month_number(F.col("monthh")))
    )
    ytd = (
        Window.partitionBy("yearr", "outcome_type")
        .orderBy(F.col("month_num").asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    known = F.when(F.col("month_num").isNotNull(), F.col("outcomes"))
    return counts.select(
        "yearr",
        "monthh",
        "outcome_type",
        "month_num",
        "outcomes",
        F.when(F.col("month_num").isNotNull(), F.sum(known).over(ytd)).cast("long").alias("ytd_outcomes"),
    )


def _sql_month_number(col: str) -> str:
    from shelterstar.functions.parsing import MONTH_NAMES

    whens = " ".join(
        f"WHEN lower({col}) IN ('{name}', '{name[:3]}') THEN {i}"
        for i, name in enumerate(MONTH_NAMES, start=1)
    )
    return f"(CASE {whens} END)"


MONTHLY_OUTCOME_COUNTS_SQL = (
    "WITH "
    + STAR_A_FACT_CTES
    + """,
counts AS (
  SELECT yearr, monthh, outcome_type, """
    + _sql_month_number("monthh")
    + """ AS month_num, COUNT(*) AS outcomes
  FROM fact GROUP BY yearr, monthh, outcome_type
)
SELECT c.yearr, c.monthh, c.outcome_type, CAST(c.month_num AS INTEGER) AS month_num, c.outcomes,
  CASE WHEN c.month_num IS NULL THEN NULL ELSE CAST((
    SELECT SUM(d.outcomes) FROM counts d
    WHERE d.yearr = c.yearr AND d.outcome_type = c.outcome_type AND d.month_num <= c.month_num
  ) AS BIGINT) END AS ytd_outcomes
FROM counts c"""
)


def busiest_days(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` calendar days with most facts, each with its busiest outcome type."""
    facts = weighted_facts(clean, "timestmp", "outcome_type")
    per_type = facts.groupBy(F.to_date("timestmp").alias("day"), "outcome_type").agg(_facts_sum().alias("n"))
    # the smallest of (-facts, type) is the type with most facts, ties by name
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("outcome_type")))
    per_day = per_type.groupBy("day").agg(F.sum("n").cast("long").alias("outcomes"), best.alias("best"))
    order = [F.desc("outcomes"), F.asc("day")]
    return per_day.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rnk"),
        "day",
        "outcomes",
        F.col("best.outcome_type").alias("top_outcome_type"),
        (-F.col("best.less")).alias("top_outcome_facts"),
    ).orderBy("rnk")


BUSIEST_DAYS_SQL = (
    "WITH "
    + STAR_A_FACT_CTES
    + """,
per_day AS (SELECT CAST(timestmp AS DATE) AS day, COUNT(*) AS outcomes FROM fact GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY outcomes DESC, day) AS rnk FROM per_day),
per_type AS (
  SELECT CAST(timestmp AS DATE) AS day, outcome_type, COUNT(*) AS n FROM fact GROUP BY 1, 2
),
best AS (
  SELECT day, outcome_type, n, row_number() OVER (PARTITION BY day ORDER BY n DESC, outcome_type) AS r
  FROM per_type
)
SELECT CAST(r.rnk AS INTEGER) AS rnk, r.day, r.outcomes, b.outcome_type AS top_outcome_type,
       b.n AS top_outcome_facts
FROM ranked r JOIN best b ON b.day = r.day AND b.r = 1
WHERE r.rnk <= 10 ORDER BY r.rnk"""
)


def hourly_weekday_profile(clean: DataFrame) -> DataFrame:
    """Facts per ISO weekday (1 = Monday) and hour of the wall-clock time, with the share of all facts."""
    counts = (
        weighted_facts(clean, "timestmp")
        .groupBy(
            (F.weekday("timestmp") + 1).alias("weekday"), F.hour("timestmp").alias("hour")
        )
        .agg(_facts_sum().alias("outcomes"))
    )
    return counts.withColumn(
        "share_of_week", ratio(F.col("outcomes"), F.sum("outcomes").over(Window.partitionBy()))
    )


HOURLY_WEEKDAY_PROFILE_SQL = (
    "WITH "
    + STAR_A_FACT_CTES
    + """,
counts AS (
  SELECT CAST(isodow(timestmp) AS INTEGER) AS weekday, CAST(hour(timestmp) AS INTEGER) AS hour,
         COUNT(*) AS outcomes
  FROM fact GROUP BY 1, 2
)
SELECT weekday, hour, outcomes, outcomes / SUM(outcomes) OVER () AS share_of_week FROM counts"""
)


def daily_counts_moving_average(clean: DataFrame) -> DataFrame:
    """Facts per calendar day, gaps filled with 0, and the trailing seven-day mean.

    The mean is computed without an ordered window: each day's count is added
    to the sums of itself and the six following days (a seven-way expansion of
    the per-day table), and divided by the number of calendar days in the range.
    """
    per_day = (
        weighted_facts(clean, "timestmp")
        .groupBy(F.to_date("timestmp").alias("day"))
        .agg(_facts_sum().alias("outcomes"))
    )
    span = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select(
        "first", F.explode(F.sequence(F.col("first"), F.col("last"))).alias("day")
    )
    spread = per_day.select(
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), 6))).alias("day"), "outcomes"
    )
    window_sums = spread.groupBy("day").agg(F.sum("outcomes").alias("_sum7"))
    return (
        calendar.join(per_day, "day", "left")
        .join(window_sums, "day", "left")
        .select(
            "day",
            F.coalesce(F.col("outcomes"), F.lit(0)).cast("long").alias("outcomes"),
            (
                F.coalesce(F.col("_sum7"), F.lit(0)).cast("double")
                / F.least(F.lit(7), F.datediff(F.col("day"), F.col("first")) + 1)
            ).alias("avg_7d"),
        )
    )


DAILY_COUNTS_MOVING_AVERAGE_SQL = (
    "WITH "
    + STAR_A_FACT_CTES
    + """,
per_day AS (SELECT CAST(timestmp AS DATE) AS day, COUNT(*) AS outcomes FROM fact GROUP BY 1),
calendar AS (
  SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM per_day
),
filled AS (
  SELECT c.day, coalesce(p.outcomes, 0) AS outcomes FROM calendar c LEFT JOIN per_day p ON p.day = c.day
)
SELECT day, outcomes,
  AVG(outcomes) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled"""
)


def outcome_subtype_shares(clean: DataFrame) -> DataFrame:
    """Facts per outcome type and subtype, with the share within the type."""
    counts = (
        weighted_facts(clean, "outcome_type", "outcome_subtype")
        .groupBy("outcome_type", "outcome_subtype")
        .agg(_facts_sum().alias("facts"))
    )
    return counts.withColumn(
        "share", ratio(F.col("facts"), F.sum("facts").over(Window.partitionBy("outcome_type")))
    )


OUTCOME_SUBTYPE_SHARES_SQL = (
    "WITH "
    + STAR_A_FACT_CTES
    + """,
counts AS (SELECT outcome_type, outcome_subtype, COUNT(*) AS facts FROM fact GROUP BY 1, 2)
SELECT outcome_type, outcome_subtype, facts,
       facts / SUM(facts) OVER (PARTITION BY outcome_type) AS share
FROM counts"""
)

# Animal types that get their own column in the monthly pivot.
PIVOT_TYPES: tuple[str, ...] = ("Dog", "Cat", "Bird", "Other")


def monthly_type_pivot(clean: DataFrame) -> DataFrame:
    """Facts per calendar year and month of the event time, one column per main animal type."""
    facts = weighted_facts(clean, "animal_type", "timestmp")
    main = [
        F.sum(F.when(F.col("animal_type") == t, F.col("k")).otherwise(0)).cast("long").alias(t.lower())
        for t in PIVOT_TYPES
    ]
    rest = F.sum(
        F.when(F.col("animal_type").isin(*PIVOT_TYPES), 0).otherwise(F.col("k"))
    ).cast("long").alias("rest")
    return facts.groupBy(
        F.year("timestmp").alias("year"), F.month("timestmp").alias("month")
    ).agg(*main, rest, _facts_sum().alias("total"))


MONTHLY_TYPE_PIVOT_SQL = (
    "WITH "
    + STAR_A_FACT_CTES
    + """
SELECT CAST(year(timestmp) AS INTEGER) AS year, CAST(month(timestmp) AS INTEGER) AS month,
  COUNT(*) FILTER (WHERE animal_type = 'Dog') AS dog,
  COUNT(*) FILTER (WHERE animal_type = 'Cat') AS cat,
  COUNT(*) FILTER (WHERE animal_type = 'Bird') AS bird,
  COUNT(*) FILTER (WHERE animal_type = 'Other') AS other,
  COUNT(*) FILTER (WHERE animal_type NOT IN ('Dog', 'Cat', 'Bird', 'Other') OR animal_type IS NULL) AS rest,
  COUNT(*) AS total
FROM fact GROUP BY 1, 2"""
)


def year_over_year_change(clean: DataFrame) -> DataFrame:
    """Facts per outcome type and year, with the previous calendar year's facts and the change in percent.

    The previous year is ``yearr - 1`` exactly; when it has no facts of that
    type, ``prev_facts`` is 0 and ``change_pct`` is null.
    """
    counts = weighted_facts(clean, "outcome_type", "yearr").groupBy("outcome_type", "yearr").agg(_facts_sum().alias("facts"))
    prev = counts.select("outcome_type", (F.col("yearr").cast("long") + 1).alias("yearr"), F.col("facts").alias("prev_facts"))
    joined = counts.join(prev, ["outcome_type", "yearr"], "left").withColumn(
        "prev_facts", F.coalesce(F.col("prev_facts"), F.lit(0)).cast("long")
    )
    change = F.when(
        F.col("prev_facts") != 0,
        (F.col("facts") - F.col("prev_facts")).cast("double") * 100.0 / F.col("prev_facts").cast("double"),
    )
    return joined.select("outcome_type", "yearr", "facts", "prev_facts", change.alias("change_pct"))


YEAR_OVER_YEAR_CHANGE_SQL = (
    "WITH "
    + STAR_A_FACT_CTES
    + """,
counts AS (SELECT outcome_type, yearr, COUNT(*) AS facts FROM fact GROUP BY 1, 2)
SELECT c.outcome_type, c.yearr, c.facts, coalesce(p.facts, 0) AS prev_facts,
  CASE WHEN coalesce(p.facts, 0) = 0 THEN NULL
       ELSE 100.0 * (c.facts - p.facts) / CAST(p.facts AS DOUBLE) END AS change_pct
FROM counts c LEFT JOIN counts p ON p.yearr = c.yearr - 1 AND p.outcome_type = c.outcome_type"""
)


# -- load diagnostics ----------------------------------------------------------


# Join columns of the fact, in the order unmatched rows list them.
UNMATCHED_ORDER: tuple[str, ...] = ("outcome_type", "monthh", "yearr", "animal_id", "animal_type", "timestmp")


def unmatched_fact_rows(clean: DataFrame) -> DataFrame:
    """Staging rows without an outcome fact, grouped by which join columns are null.

    ``null_columns`` lists the null join columns in table order, comma-separated.
    A staging row with all join columns present always matches (at least its
    own animal row), so every unmatched row has at least one.
    """
    null_list = F.concat_ws(
        ",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in UNMATCHED_ORDER]
    )
    return (
        clean.select(null_list.alias("null_columns"))
        .filter(F.col("null_columns") != "")
        .groupBy("null_columns")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


UNMATCHED_FACT_ROWS_SQL = (
    "WITH "
    + CLEAN_OUTCOMES_CTES
    + """,
labelled AS (
  SELECT concat_ws(',',
    CASE WHEN outcome_type IS NULL THEN 'outcome_type' END,
    CASE WHEN monthh IS NULL THEN 'monthh' END,
    CASE WHEN yearr IS NULL THEN 'yearr' END,
    CASE WHEN animal_id IS NULL THEN 'animal_id' END,
    CASE WHEN animal_type IS NULL THEN 'animal_type' END,
    CASE WHEN timestmp IS NULL THEN 'timestmp' END) AS null_columns
  FROM clean
)
SELECT null_columns, COUNT(*) AS rows FROM labelled WHERE null_columns <> '' GROUP BY 1"""
)


def repeated_event_keys(clean: DataFrame) -> DataFrame:
    """Animal id, type and time groups with more than one staging row, and the facts each makes."""
    good = F.when(
        F.col("outcome_type").isNotNull() & F.col("monthh").isNotNull() & F.col("yearr").isNotNull(), 1
    ).otherwise(0)
    groups = (
        clean.where(" AND ".join(f"{c} IS NOT NULL" for c in EVENT_KEY))
        .groupBy(*EVENT_KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(good).cast("long").alias("_good"))
        .filter(F.col("rows") > 1)
    )
    return groups.select(*EVENT_KEY, "rows", (F.col("rows") * F.col("_good")).alias("facts"))


REPEATED_EVENT_KEYS_SQL = (
    "WITH "
    + CLEAN_OUTCOMES_CTES
    + """,
groups AS (
  SELECT animal_id, animal_type, timestmp, COUNT(*) AS rows,
    COUNT(*) FILTER (WHERE outcome_type IS NOT NULL AND monthh IS NOT NULL AND yearr IS NOT NULL) AS good
  FROM clean
  WHERE animal_id IS NOT NULL AND animal_type IS NOT NULL AND timestmp IS NOT NULL
  GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
)
SELECT animal_id, animal_type, timestmp, rows, rows * good AS facts FROM groups"""
)


# -- the standard reports on a stored star ---------------------------------------------


def millis_text(time: Column) -> Column:
    """A wall-clock time as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    text = time.cast("string")  # leaves out trailing zeros of the fraction
    return F.rpad(F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit("."))), 23, "0")


def stored_star_reports(star: StarA, as_of: date | str | None = None) -> DataFrame:
    """The five standard reports of a stored star A as lines of one table: report, item, total, percentage."""
    staged = star.temp_table

    def lines(report: str, rows: DataFrame, item: Column, total: str, percentage: Column | None = None) -> DataFrame:
        share = F.lit(None) if percentage is None else percentage
        return rows.select(
            F.lit(report).alias("report"),
            item.cast("string").alias("item"),
            F.col(total).cast("long").alias("total"),
            share.cast("double").alias("percentage"),
        )

    reports = [
        lines("animals_by_type", animals_by_type(star.animal_dim_info), F.col("animal_type"), "number_of_animals"),
        lines(
            "multi_outcome_animals",
            multi_outcome_animals(star.animal_dim_info),
            F.lit(None),
            "animals_with_multiple_outcomes",
        ),
        lines("top_months", top_months(staged), F.col("monthh"), "total_outcomes"),
        lines(
            "cat_age_distribution",
            cat_age_distribution(staged, as_of),
            F.col("catage"),
            "total_cats",
            F.col("percentage"),
        ),
        lines("cumulative_timestamps", cumulative_timestamps(staged), millis_text(F.col("timestmp")), "cumulative_total"),
    ]
    return reduce(DataFrame.unionByName, reports)


STORED_STAR_REPORTS_SQL = f"""
SELECT 'animals_by_type' AS report, animal_type AS item, number_of_animals AS total, CAST(NULL AS DOUBLE) AS percentage
FROM ({ANIMALS_BY_TYPE_SQL})
UNION ALL SELECT 'multi_outcome_animals', NULL, animals_with_multiple_outcomes, NULL FROM ({MULTI_OUTCOME_ANIMALS_SQL})
UNION ALL SELECT 'top_months', monthh, total_outcomes, NULL FROM ({TOP_MONTHS_SQL})
UNION ALL SELECT 'cat_age_distribution', catage, total_cats, percentage FROM ({CAT_AGE_DISTRIBUTION_SQL})
UNION ALL SELECT 'cumulative_timestamps', strftime(timestmp, '%Y-%m-%d %H:%M:%S.%g'), cumulative_total, NULL
FROM ({CUMULATIVE_TIMESTAMPS_SQL})"""

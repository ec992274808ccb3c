"""Reports over outcome events: the distinct accepted rows of the exports.

An event is a distinct cleaned row, so an export line repeated in one file or
carried into the next month's file counts once. Reports that work per animal
first reduce events to distinct (animal, time, type) rows, so the bulk id that
collects a large share of all rows costs at most its number of distinct
timestamps, and the order-dependent steps run on those reduced rows.

Each report has a DuckDB statement beside it (``*_SQL``) stating the same
result; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterstar.functions import (
    age_band,
    calendar_age_key,
    days_between,
    month_number,
    ratio,
    strip_text,
    wallclock_micros,
)
from shelterstar.operators.quantiles import discrete_quantiles
from shelterstar.operators.topk import top_k_per_group
from shelterstar.plans.cleaning import CLEAN_OUTCOMES_CTES

W = "WITH " + CLEAN_OUTCOMES_CTES


def _share(part: str, whole: str) -> F.Column:
    return ratio(F.col(part), F.col(whole))


def _count_if(cond: F.Column) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def age_days(events: DataFrame) -> F.Column:
    return days_between(F.col("dob"), F.col("timestmp"))


# -- rates by group -------------------------------------------------------------------


def adoption_rate_by_age_group(events: DataFrame) -> DataFrame:
    """Adoption rate per animal type and age band at the time of the outcome."""
    e = events.where("outcome_type IS NOT NULL AND timestmp IS NOT NULL")
    band = age_band(calendar_age_key(F.col("dob"), F.to_date("timestmp")))
    return (
        e.groupBy("animal_type", band.alias("age_group"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            _count_if(F.col("outcome_type") == "Adoption").alias("adoptions"),
        )
        .withColumn("adoption_rate", _share("adoptions", "events"))
    )


def _sql_age_key(dob: str, as_of: str) -> str:
    months = f"(12 * (year({as_of}) - year({dob})) + month({as_of}) - month({dob}))"
    days = f"(day({as_of}) - day({dob}))"
    return (
        f"(CASE WHEN {days} < 0 THEN 30 * ({months} - 1) + {days} + day(last_day({dob})) "
        f"ELSE 30 * {months} + {days} END)"
    )


ADOPTION_RATE_BY_AGE_GROUP_SQL = (
    W
    + """,
e AS (
  SELECT *, """
    + _sql_age_key("dob", "CAST(timestmp AS DATE)")
    + """ AS age_key FROM events WHERE outcome_type IS NOT NULL AND timestmp IS NOT NULL
)
SELECT animal_type,
  CASE WHEN dob IS NULL THEN 'unknown' WHEN age_key < 360 THEN 'under_1'
       WHEN age_key <= 3600 THEN '1_to_10' ELSE 'over_10' END AS age_group,
  COUNT(*) AS events, COUNT(*) FILTER (WHERE outcome_type = 'Adoption') AS adoptions,
  COUNT(*) FILTER (WHERE outcome_type = 'Adoption') / COUNT(*) AS adoption_rate
FROM e GROUP BY 1, 2"""
)


def age_at_outcome_by_type(events: DataFrame) -> DataFrame:
    """Exact median, 90th percentile and range of age at outcome in days, per animal and outcome type."""
    e = events.where("dob IS NOT NULL AND timestmp IS NOT NULL").select(
        "animal_type", "outcome_type", age_days(events).alias("age_days")
    )
    q = discrete_quantiles(
        e, ["animal_type", "outcome_type"], "age_days", {"median_age_days": 0.5, "p90_age_days": 0.9}
    )
    extremes = e.groupBy("animal_type", "outcome_type").agg(
        F.min("age_days").alias("min_age_days"), F.max("age_days").alias("max_age_days")
    )
    a, b = q.alias("q"), extremes.alias("x")
    on = F.col("q.animal_type").eqNullSafe(F.col("x.animal_type")) & F.col("q.outcome_type").eqNullSafe(
        F.col("x.outcome_type")
    )
    return a.join(b, on).select(
        F.col("q.animal_type").alias("animal_type"),
        F.col("q.outcome_type").alias("outcome_type"),
        F.col("n").alias("events"),
        F.col("median_age_days").cast("int"),
        F.col("p90_age_days").cast("int"),
        F.col("min_age_days").cast("int"),
        F.col("max_age_days").cast("int"),
    )


AGE_AT_OUTCOME_BY_TYPE_SQL = (
    W
    + """,
e AS (
  SELECT animal_type, outcome_type, CAST(datediff('day', dob, CAST(timestmp AS DATE)) AS INTEGER) AS age_days
  FROM events WHERE dob IS NOT NULL AND timestmp IS NOT NULL
),
c AS (SELECT animal_type, outcome_type, age_days, COUNT(*) AS c FROM e GROUP BY ALL),
cum AS (
  SELECT *, SUM(c) OVER (PARTITION BY animal_type, outcome_type ORDER BY age_days) AS cum,
         SUM(c) OVER (PARTITION BY animal_type, outcome_type) AS n
  FROM c
)
SELECT animal_type, outcome_type, CAST(MAX(n) AS BIGINT) AS events,
  MIN(age_days) FILTER (WHERE cum * 2 >= n) AS median_age_days,
  MIN(age_days) FILTER (WHERE cum * 10 >= n * 9) AS p90_age_days,
  MIN(age_days) AS min_age_days, MAX(age_days) AS max_age_days
FROM cum GROUP BY animal_type, outcome_type"""
)


def birth_cohort_outcomes(events: DataFrame) -> DataFrame:
    """Outcomes per birth year and animal type: distinct animals, events and the adopted share."""
    e = events.where("dob IS NOT NULL AND outcome_type IS NOT NULL")
    return (
        e.groupBy("animal_type", F.year("dob").alias("birth_year"))
        .agg(
            F.count_distinct("animal_id").alias("animals"),
            F.count(F.lit(1)).alias("events"),
            _count_if(F.col("outcome_type") == "Adoption").alias("adopted"),
        )
        .withColumn("adoption_rate", _share("adopted", "events"))
    )


BIRTH_COHORT_OUTCOMES_SQL = (
    W
    + """
SELECT animal_type, CAST(year(dob) AS INTEGER) AS birth_year, COUNT(DISTINCT animal_id) AS animals,
  COUNT(*) AS events, COUNT(*) FILTER (WHERE outcome_type = 'Adoption') AS adopted,
  COUNT(*) FILTER (WHERE outcome_type = 'Adoption') / COUNT(*) AS adoption_rate
FROM events WHERE dob IS NOT NULL AND outcome_type IS NOT NULL GROUP BY 1, 2"""
)


def primary_breed(breed: F.Column) -> F.Column:
    """Breed up to its first '/', without one trailing ' Mix', then stripped; case kept."""
    first = F.split(breed, "/", 2).getItem(0)
    return strip_text(F.regexp_replace(first, r" Mix\z", ""))


def breed_outcome_rates(events: DataFrame, min_animals: int = 50) -> DataFrame:
    """Adoption and euthanasia rates per animal type and primary breed with enough animals."""
    e = events.where("breed IS NOT NULL AND outcome_type IS NOT NULL")
    return (
        e.groupBy("animal_type", primary_breed(F.col("breed")).alias("primary_breed"))
        .agg(
            F.count_distinct("animal_id").alias("animals"),
            F.count(F.lit(1)).alias("events"),
            _count_if(F.col("outcome_type") == "Adoption").alias("_adopted"),
            _count_if(F.col("outcome_type") == "Euthanasia").alias("_euthanised"),
        )
        .filter(F.col("animals") >= min_animals)
        .select(
            "animal_type",
            "primary_breed",
            "animals",
            "events",
            _share("_adopted", "events").alias("adoption_rate"),
            _share("_euthanised", "events").alias("euthanasia_rate"),
        )
    )


BREED_OUTCOME_RATES_SQL = (
    W
    + r""",
e AS (
  SELECT *, regexp_replace(regexp_replace(split_part(breed, '/', 1), ' Mix$', ''), '^\s+|\s+$', '', 'g')
    AS primary_breed
  FROM events WHERE breed IS NOT NULL AND outcome_type IS NOT NULL
)
SELECT animal_type, primary_breed, COUNT(DISTINCT animal_id) AS animals, COUNT(*) AS events,
  COUNT(*) FILTER (WHERE outcome_type = 'Adoption') / COUNT(*) AS adoption_rate,
  COUNT(*) FILTER (WHERE outcome_type = 'Euthanasia') / COUNT(*) AS euthanasia_rate
FROM e GROUP BY 1, 2 HAVING COUNT(DISTINCT animal_id) >= 50"""
)


def color_breakdown(events: DataFrame) -> DataFrame:
    """Events per animal type and primary coat colour, with bicolour and adopted counts."""
    e = events.where("color IS NOT NULL")
    primary = strip_text(F.split(F.col("color"), "/", 2).getItem(0))
    return (
        e.groupBy("animal_type", primary.alias("primary_color"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            _count_if(F.col("color").contains("/")).alias("bicolor"),
            _count_if(F.col("outcome_type") == "Adoption").alias("adopted"),
        )
        .withColumn("adoption_rate", _share("adopted", "events"))
    )


COLOR_BREAKDOWN_SQL = (
    W
    + r""",
e AS (
  SELECT *, regexp_replace(split_part(color, '/', 1), '^\s+|\s+$', '', 'g') AS primary_color
  FROM events WHERE color IS NOT NULL
)
SELECT animal_type, primary_color, COUNT(*) AS events,
  COUNT(*) FILTER (WHERE contains(color, '/')) AS bicolor,
  COUNT(*) FILTER (WHERE outcome_type = 'Adoption') AS adopted,
  COUNT(*) FILTER (WHERE outcome_type = 'Adoption') / COUNT(*) AS adoption_rate
FROM e GROUP BY 1, 2"""
)


def euthanasia_rate_trend(events: DataFrame) -> DataFrame:
    """Monthly euthanasia rate per animal type, every month from its first to its last, with a 12-month rate."""
    e = events.where("outcome_type IS NOT NULL AND timestmp IS NOT NULL").withColumn(
        "month", F.trunc(F.to_date("timestmp"), "month")
    )
    counts = e.groupBy("animal_type", "month").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(F.col("outcome_type") == "Euthanasia").alias("euthanasia"),
    )
    span = counts.groupBy("animal_type").agg(F.min("month").alias("_a"), F.max("month").alias("_b"))
    months = span.select(
        "animal_type", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    c = counts.alias("c")
    m = months.alias("m")
    filled = m.join(
        c, F.col("m.animal_type").eqNullSafe(F.col("c.animal_type")) & (F.col("m.month") == F.col("c.month")), "left"
    ).select(
        F.col("m.animal_type").alias("animal_type"),
        F.col("m.month").alias("month"),
        F.coalesce(F.col("c.events"), F.lit(0)).cast("long").alias("events"),
        F.coalesce(F.col("c.euthanasia"), F.lit(0)).cast("long").alias("euthanasia"),
    )
    last12 = Window.partitionBy("animal_type").orderBy("month").rowsBetween(-11, Window.currentRow)
    return filled.select(
        "animal_type",
        "month",
        "events",
        "euthanasia",
        _share("euthanasia", "events").alias("rate"),
        ratio(F.sum("euthanasia").over(last12), F.sum("events").over(last12)).alias("rate_12m"),
    )


EUTHANASIA_RATE_TREND_SQL = (
    W
    + """,
e AS (
  SELECT animal_type, CAST(date_trunc('month', timestmp) AS DATE) AS month, outcome_type
  FROM events WHERE outcome_type IS NOT NULL AND timestmp IS NOT NULL
),
counts AS (
  SELECT animal_type, month, COUNT(*) AS events,
         COUNT(*) FILTER (WHERE outcome_type = 'Euthanasia') AS euthanasia
  FROM e GROUP BY 1, 2
),
span AS (SELECT animal_type, MIN(month) AS a, MAX(month) AS b FROM counts GROUP BY 1),
months AS (
  SELECT animal_type, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
),
filled AS (
  SELECT m.animal_type, m.month, coalesce(c.events, 0) AS events, coalesce(c.euthanasia, 0) AS euthanasia
  FROM months m LEFT JOIN counts c
    ON c.animal_type IS NOT DISTINCT FROM m.animal_type AND c.month = m.month
)
SELECT animal_type, month, events, euthanasia,
  CASE WHEN events = 0 THEN NULL ELSE euthanasia / events END AS rate,
  CASE WHEN SUM(events) OVER w = 0 THEN NULL ELSE SUM(euthanasia) OVER w / SUM(events) OVER w END AS rate_12m
FROM filled
WINDOW w AS (PARTITION BY animal_type ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"""
)

# Reproductive states that say whether an animal was still intact.
REPRODUCTIVE_STATES: tuple[str, ...] = ("Intact", "Neutered", "Spayed")


def intact_at_outcome_rate(events: DataFrame) -> DataFrame:
    """Share of events where the animal was still intact, per animal type and year."""
    e = events.where(F.col("reprod").isin(*REPRODUCTIVE_STATES) & F.col("yearr").isNotNull())
    return (
        e.groupBy("animal_type", "yearr")
        .agg(F.count(F.lit(1)).alias("events"), _count_if(F.col("reprod") == "Intact").alias("intact"))
        .withColumn("intact_share", _share("intact", "events"))
    )


INTACT_AT_OUTCOME_RATE_SQL = (
    W
    + """
SELECT animal_type, yearr, COUNT(*) AS events, COUNT(*) FILTER (WHERE reprod = 'Intact') AS intact,
  COUNT(*) FILTER (WHERE reprod = 'Intact') / COUNT(*) AS intact_share
FROM events WHERE reprod IN ('Intact', 'Neutered', 'Spayed') AND yearr IS NOT NULL GROUP BY 1, 2"""
)

# Outcome types with their own column in the cross-tabulation.
CROSSTAB_OUTCOMES: tuple[tuple[str, str], ...] = (
    ("adoption", "Adoption"),
    ("transfer", "Transfer"),
    ("return_to_owner", "Return to Owner"),
    ("euthanasia", "Euthanasia"),
)


def sex_outcome_crosstab(events: DataFrame) -> DataFrame:
    """Events per reproductive status and gender, one column per main outcome type."""
    e = events.where("outcome_type IS NOT NULL")
    main = [_count_if(F.col("outcome_type") == v).alias(k) for k, v in CROSSTAB_OUTCOMES]
    other = _count_if(~F.col("outcome_type").isin(*[v for _, v in CROSSTAB_OUTCOMES])).alias(
        "other_outcomes"
    )
    return e.groupBy("reprod", "gender").agg(*main, other, F.count(F.lit(1)).alias("total"))


SEX_OUTCOME_CROSSTAB_SQL = (
    W
    + """
SELECT reprod, gender,
  COUNT(*) FILTER (WHERE outcome_type = 'Adoption') AS adoption,
  COUNT(*) FILTER (WHERE outcome_type = 'Transfer') AS transfer,
  COUNT(*) FILTER (WHERE outcome_type = 'Return to Owner') AS return_to_owner,
  COUNT(*) FILTER (WHERE outcome_type = 'Euthanasia') AS euthanasia,
  COUNT(*) FILTER (WHERE outcome_type NOT IN ('Adoption', 'Transfer', 'Return to Owner', 'Euthanasia'))
    AS other_outcomes,
  COUNT(*) AS total
FROM events WHERE outcome_type IS NOT NULL GROUP BY 1, 2"""
)


# -- per animal -----------------------------------------------------------------------


def outcomes_per_animal_histogram(events: DataFrame) -> DataFrame:
    """Number of animals with each number of events."""
    per_animal = events.where("animal_id IS NOT NULL").groupBy("animal_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_animal.groupBy("n").agg(F.count(F.lit(1)).alias("animals"))


OUTCOMES_PER_ANIMAL_HISTOGRAM_SQL = (
    W
    + """
SELECT n, COUNT(*) AS animals
FROM (SELECT animal_id, COUNT(*) AS n FROM events WHERE animal_id IS NOT NULL GROUP BY 1) GROUP BY n"""
)


# Tasks that the attribute values of animals are dealt out to.
VALUE_TASKS = 200


def conflicting_animal_attributes(clean: DataFrame) -> DataFrame:
    """Animal ids whose rows disagree on animal type, birth date or breed.

    The distinct values are found in many small tasks, each of which holds its own
    share of them; collected while the rows are read, they would fill the memory of a few tasks.
    """
    attributes = ["animal_type", "dob", "breed"]
    known = clean.where("animal_id IS NOT NULL").select("animal_id", *[F.col(a).cast("string").alias(a) for a in attributes])
    values = known.unpivot("animal_id", attributes, "attribute", "value").where("value IS NOT NULL")
    distinct = values.repartition(VALUE_TASKS, "animal_id", "attribute", "value").distinct()
    return (
        distinct.groupBy("animal_id")
        .agg(*[F.count_if(F.col("attribute") == a).alias(n) for a, n in zip(attributes, ("types", "dobs", "breeds"))])
        .filter((F.col("types") > 1) | (F.col("dobs") > 1) | (F.col("breeds") > 1))
    )


CONFLICTING_ANIMAL_ATTRIBUTES_SQL = (
    W
    + """
SELECT animal_id, COUNT(DISTINCT animal_type) AS types, COUNT(DISTINCT dob) AS dobs,
  COUNT(DISTINCT breed) AS breeds
FROM clean WHERE animal_id IS NOT NULL GROUP BY 1
HAVING COUNT(DISTINCT animal_type) > 1 OR COUNT(DISTINCT dob) > 1 OR COUNT(DISTINCT breed) > 1"""
)

# Attributes of the current animal record, each from the latest event that knows it.
MASTER_ATTRIBUTES: tuple[str, ...] = (
    "animal_type",
    "animal_name",
    "dob",
    "breed",
    "color",
    "reprod",
    "gender",
)


def animal_master(events: DataFrame) -> DataFrame:
    """One current record per animal id, each attribute from the latest event where it is known.

    Latest means the greatest time (events without a time come last); ties take
    the smallest value. One aggregation per animal computes every attribute, as
    the minimum of (newness rank, value) over events that know it.
    """
    e = events.where("animal_id IS NOT NULL")
    newness = F.coalesce(-wallclock_micros(F.col("timestmp")), F.lit(2**63 - 1))
    known = {a: F.col(a).isNotNull() for a in MASTER_ATTRIBUTES}
    known["animal_name"] = known["animal_name"] & (F.col("animal_name") != "Name_less")
    picks = [
        F.min(F.when(known[a], F.struct(newness.alias("r"), F.col(a).alias("v")))).getField("v").alias(a)
        for a in MASTER_ATTRIBUTES
    ]
    return e.groupBy("animal_id").agg(
        *picks,
        F.min("timestmp").alias("first_outcome"),
        F.max("timestmp").alias("last_outcome"),
        F.count(F.lit(1)).alias("outcomes"),
    ).select("animal_id", *MASTER_ATTRIBUTES, "first_outcome", "last_outcome", "outcomes")


def _sql_latest(attr: str, cond: str) -> str:
    return (
        f"(SELECT x.{attr} FROM events x WHERE x.animal_id = a.animal_id AND {cond} "
        f"ORDER BY x.timestmp DESC NULLS LAST, x.{attr} LIMIT 1) AS {attr}"
    )


ANIMAL_MASTER_SQL = (
    W
    + """,
ids AS (
  SELECT animal_id, MIN(timestmp) AS first_outcome, MAX(timestmp) AS last_outcome, COUNT(*) AS outcomes
  FROM events WHERE animal_id IS NOT NULL GROUP BY 1
)
SELECT a.animal_id, """
    + ", ".join(
        _sql_latest(
            a,
            f"x.{a} IS NOT NULL" + (" AND x.animal_name <> 'Name_less'" if a == "animal_name" else ""),
        )
        for a in MASTER_ATTRIBUTES
    )
    + """, a.first_outcome, a.last_outcome, a.outcomes FROM ids a"""
)


def latest_outcome_per_animal(events: DataFrame) -> DataFrame:
    """Each animal's latest outcome time, the outcome types recorded then, and its event count.

    The types at the latest time are found by joining on (animal id, time), so
    the rows of one busy animal are spread by time rather than gathered.
    """
    e = events.where("animal_id IS NOT NULL")
    summary = e.groupBy("animal_id").agg(
        F.count(F.lit(1)).alias("outcomes"), F.max("timestmp").alias("last_timestmp")
    )
    at_last = (
        e.where("outcome_type IS NOT NULL")
        .select("animal_id", F.col("timestmp").alias("last_timestmp"), "outcome_type")
        .join(summary.select("animal_id", "last_timestmp"), ["animal_id", "last_timestmp"], "left_semi")
        .groupBy("animal_id")
        .agg(F.array_sort(F.collect_set("outcome_type")).alias("last_outcome_types"))
    )
    return summary.join(at_last, "animal_id", "left").select(
        "animal_id",
        "outcomes",
        "last_timestmp",
        F.coalesce(F.col("last_outcome_types"), F.array().cast("array<string>")).alias("last_outcome_types"),
    )


LATEST_OUTCOME_PER_ANIMAL_SQL = (
    W
    + """,
s AS (
  SELECT animal_id, COUNT(*) AS outcomes, MAX(timestmp) AS last_timestmp
  FROM events WHERE animal_id IS NOT NULL GROUP BY 1
)
SELECT s.animal_id, s.outcomes, s.last_timestmp,
  coalesce((SELECT list_sort(list(DISTINCT e.outcome_type)) FROM events e
            WHERE e.animal_id = s.animal_id AND e.timestmp = s.last_timestmp
              AND e.outcome_type IS NOT NULL), []) AS last_outcome_types
FROM s"""
)


def _ordered_steps(events: DataFrame) -> DataFrame:
    """Events of animals with a known time, reduced to distinct (animal, time, type, subtype) with a count.

    Events that share all four sort the same way and are interchangeable in an
    animal's sequence, so only their number matters.
    """
    return (
        events.where("animal_id IS NOT NULL AND timestmp IS NOT NULL")
        .groupBy("animal_id", "timestmp", "outcome_type", "outcome_subtype")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def _step() -> F.Column:
    """A step as a struct that sorts by time, then outcome type and subtype, nulls last."""
    return F.struct(
        F.col("timestmp").alias("t"),
        F.col("outcome_type").isNull().alias("type_missing"),
        F.col("outcome_type").alias("type"),
        F.col("outcome_subtype").isNull().alias("sub_missing"),
        F.col("outcome_subtype").alias("sub"),
        F.col("copies").alias("n"),
    )


def outcome_sequences(events: DataFrame) -> DataFrame:
    """The ordered outcome types of every animal with two or more events, as one array per animal."""
    steps = _ordered_steps(events)
    ordered = F.array_sort(
        F.collect_list(_step())
    )
    per_animal = steps.groupBy("animal_id").agg(
        F.sum("copies").alias("events"),
        F.min("timestmp").alias("first_outcome"),
        F.max("timestmp").alias("last_outcome"),
        ordered.alias("_steps"),
    )
    sequence = F.flatten(F.transform("_steps", lambda s: F.array_repeat(s["type"], s["n"].cast("int"))))
    return per_animal.filter(F.col("events") >= 2).select(
        "animal_id", "events", "first_outcome", "last_outcome", sequence.alias("sequence")
    )


OUTCOME_SEQUENCES_SQL = (
    W
    + """
SELECT animal_id, COUNT(*) AS events, MIN(timestmp) AS first_outcome, MAX(timestmp) AS last_outcome,
  list(outcome_type ORDER BY timestmp, outcome_type NULLS LAST, outcome_subtype NULLS LAST) AS sequence
FROM events WHERE animal_id IS NOT NULL AND timestmp IS NOT NULL
GROUP BY 1 HAVING COUNT(*) >= 2"""
)


def time_between_outcomes(events: DataFrame) -> DataFrame:
    """Transitions between consecutive outcomes of an animal: how often each pair occurs and the gaps.

    Events are put in order within one day of one animal; between days only each day's first and last outcome matter. So an
    id with very many events is spread over its days, and its ordered window holds one short line per day.
    """
    days = (
        _ordered_steps(events)
        .groupBy("animal_id", F.to_date("timestmp").alias("day"))
        .agg(F.array_sort(F.collect_list(_step())).alias("steps"))
    )
    ordered = Window.partitionBy("animal_id").orderBy("day")
    edges = days.select(
        "animal_id", "day", F.get("steps", F.lit(0))["type"].alias("first"), F.element_at("steps", -1)["type"].alias("last")
    )
    between = edges.select(
        F.lag("last").over(ordered).alias("from_outcome"),
        F.col("first").alias("to_outcome"),
        F.datediff("day", F.lag("day").over(ordered)).alias("gap_days"),
        F.lit(1).cast("long").alias("_n"),
    ).where("gap_days IS NOT NULL")

    def pair(before: F.Column, after: F.Column, times: F.Column) -> F.Column:
        return F.struct(before["type"].alias("from_outcome"), after["type"].alias("to_outcome"), times.alias("_n"))

    changes = F.transform(
        F.slice("steps", F.lit(2), F.size("steps")), lambda s, i: pair(F.get("steps", i), s, F.lit(1).cast("long"))
    )
    repeats = F.transform(F.filter("steps", lambda s: s["n"] > 1), lambda s: pair(s, s, s["n"] - 1))
    within = days.select(F.inline(F.concat(changes, repeats))).withColumn("gap_days", F.lit(0))
    return between.unionByName(within).groupBy("from_outcome", "to_outcome").agg(
        F.sum("_n").cast("long").alias("transitions"),
        (F.sum(F.col("gap_days") * F.col("_n")) / F.sum("_n")).cast("double").alias("avg_gap_days"),
        F.max("gap_days").cast("int").alias("max_gap_days"),
    )


TIME_BETWEEN_OUTCOMES_SQL = (
    W
    + """,
o AS (
  SELECT animal_id, timestmp, outcome_type,
    lag(outcome_type) OVER w AS from_outcome, lag(timestmp) OVER w AS prev_ts,
    row_number() OVER w AS pos
  FROM events WHERE animal_id IS NOT NULL AND timestmp IS NOT NULL
  WINDOW w AS (PARTITION BY animal_id ORDER BY timestmp, outcome_type NULLS LAST, outcome_subtype NULLS LAST)
)
SELECT from_outcome, outcome_type AS to_outcome, COUNT(*) AS transitions,
  AVG(datediff('day', CAST(prev_ts AS DATE), CAST(timestmp AS DATE))) AS avg_gap_days,
  CAST(MAX(datediff('day', CAST(prev_ts AS DATE), CAST(timestmp AS DATE))) AS INTEGER) AS max_gap_days
FROM o WHERE pos > 1 GROUP BY 1, 2"""
)


def return_after_adoption(events: DataFrame, within_days: int = 180) -> DataFrame:
    """Share of adoptions followed by another outcome of the same animal within ``within_days`` days.

    An adoption's next outcome is on the same day if that day has a later one, else it is the first of the animal's next day
    with outcomes. So an animal's window holds one line per day, however many events it has.
    """
    e = events.where("animal_id IS NOT NULL AND timestmp IS NOT NULL").withColumn("_day", F.to_date("timestmp"))
    days = e.groupBy("animal_id", "_day").agg(F.min("timestmp").alias("_first"), F.max("timestmp").alias("_last"))
    following = days.select(
        "animal_id", "_day", "_last", F.lead("_first").over(Window.partitionBy("animal_id").orderBy("_day")).alias("_later")
    )
    adoptions = e.where(F.col("outcome_type") == "Adoption").select("animal_id", "animal_type", "timestmp", "_day")
    limit = F.col("timestmp") + F.make_dt_interval(F.lit(within_days))
    joined = adoptions.join(following, ["animal_id", "_day"])
    returned = (F.col("_last") > F.col("timestmp")) | F.coalesce(F.col("_later") <= limit, F.lit(False))
    return (
        joined.groupBy("animal_type", F.year("timestmp").alias("adoption_year"))
        .agg(F.count(F.lit(1)).alias("adoptions"), _count_if(returned).alias("returned"))
        .withColumn("return_rate", _share("returned", "adoptions"))
    )


RETURN_AFTER_ADOPTION_SQL = (
    W
    + """,
e AS (SELECT * FROM events WHERE animal_id IS NOT NULL AND timestmp IS NOT NULL),
a AS (
  SELECT a.animal_type, a.timestmp,
    EXISTS (SELECT 1 FROM e x WHERE x.animal_id = a.animal_id AND x.timestmp > a.timestmp
            AND x.timestmp <= a.timestmp + INTERVAL 180 DAY) AS returned
  FROM e a WHERE a.outcome_type = 'Adoption'
)
SELECT animal_type, CAST(year(timestmp) AS INTEGER) AS adoption_year, COUNT(*) AS adoptions,
  COUNT(*) FILTER (WHERE returned) AS returned, COUNT(*) FILTER (WHERE returned) / COUNT(*) AS return_rate
FROM a GROUP BY 1, 2"""
)


def name_key(name: F.Column) -> F.Column:
    """A pet name compared without case, surrounding white space or one leading shelter star."""
    return F.lower(F.regexp_replace(strip_text(name), r"^\*", ""))


def name_popularity(validated: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most common names per animal type, counting distinct animals per name key."""
    named = (
        validated.filter(F.size("reasons") == 0)
        .where("animal_id IS NOT NULL AND has_name")
        .select("animal_type", "animal_id", name_key(F.col("animal_name")).alias("name_key"))
        .where("name_key <> ''")
    )
    counts = named.groupBy("animal_type", "name_key").agg(F.count_distinct("animal_id").alias("animals"))
    ranked = top_k_per_group(
        counts, ["animal_type"], [F.desc("animals"), F.asc("name_key")], n, spread_col="name_key"
    )
    return ranked.select("animal_type", F.col("rnk").cast("int"), "name_key", "animals")


NAME_POPULARITY_SQL = (
    W
    + r""",
named AS (
  SELECT animal_type, animal_id,
    lower(regexp_replace(regexp_replace(animal_name, '^\s+|\s+$', '', 'g'), '^\*', '')) AS name_key
  FROM validated
  WHERE NOT (bad_datetime OR bad_dob OR bad_monthyear OR bad_sex) AND animal_id IS NOT NULL AND has_name
),
counts AS (
  SELECT animal_type, name_key, COUNT(DISTINCT animal_id) AS animals FROM named WHERE name_key <> '' GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY animal_type ORDER BY animals DESC, name_key) AS rnk FROM counts
)
SELECT animal_type, CAST(rnk AS INTEGER) AS rnk, name_key, animals FROM ranked WHERE rnk <= 10"""
)


# -- row-level checks over accepted rows ---------------------------------------------------


def birth_after_outcome(clean: DataFrame) -> DataFrame:
    """Accepted rows whose birth date falls after the outcome date (repeats kept)."""
    early = days_between(F.col("timestmp"), F.col("dob"))
    return clean.where("dob IS NOT NULL AND timestmp IS NOT NULL").select(
        "animal_id", "animal_type", "timestmp", "dob", early.alias("days_early")
    ).where("days_early >= 1")


BIRTH_AFTER_OUTCOME_SQL = (
    W
    + """
SELECT animal_id, animal_type, timestmp, dob,
  CAST(datediff('day', CAST(timestmp AS DATE), dob) AS INTEGER) AS days_early
FROM clean WHERE dob IS NOT NULL AND timestmp IS NOT NULL AND dob > CAST(timestmp AS DATE)"""
)

AGE_TEXT = r"^-?\d+ (day|week|month|year)s?\z"
# Length in days of each unit of the age text.
AGE_UNIT_DAYS: tuple[tuple[str, int], ...] = (("day", 1), ("week", 7), ("month", 30), ("year", 365))


def age_text_consistency(validated: DataFrame) -> DataFrame:
    """Accepted rows per animal type by whether the age text agrees with the dates."""
    ok = validated.filter(F.size("reasons") == 0)
    text = F.col("age_upon_outcome")
    parts = F.split(text, " ")
    number = F.get(parts, 0).try_cast("decimal(38,0)")
    unit = F.regexp_replace(F.get(parts, 1), "s$", "")
    unit_days = F.lit(None).cast("int")
    for name, days in reversed(AGE_UNIT_DAYS):
        unit_days = F.when(unit == name, days).otherwise(unit_days)
    actual = days_between(F.col("dob"), F.col("timestmp"))
    status = (
        F.when(F.col("dob").isNull() | F.col("timestmp").isNull(), "no_dates")
        .when(text.isNull() | ~text.rlike(AGE_TEXT), "unparsed")
        .when(F.coalesce(number == F.floor(actual / unit_days), F.lit(False)), "consistent")
        .otherwise("inconsistent")
    )
    return ok.groupBy("animal_type", status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))


AGE_TEXT_CONSISTENCY_SQL = (
    W
    + r""",
v AS (
  SELECT animal_type, dob, timestmp, age_upon_outcome AS t,
    TRY_CAST(string_split(age_upon_outcome, ' ')[1] AS DECIMAL(38, 0)) AS num,
    CASE regexp_replace(string_split(age_upon_outcome, ' ')[2], 's$', '')
      WHEN 'day' THEN 1 WHEN 'week' THEN 7 WHEN 'month' THEN 30 WHEN 'year' THEN 365 END AS unit_days
  FROM validated
  WHERE NOT (bad_datetime OR bad_dob OR bad_monthyear OR bad_sex)
)
SELECT animal_type,
  CASE WHEN dob IS NULL OR timestmp IS NULL THEN 'no_dates'
       WHEN t IS NULL OR NOT regexp_matches(t, '^-?\d+ (day|week|month|year)s?$') THEN 'unparsed'
       WHEN num = floor(datediff('day', dob, CAST(timestmp AS DATE)) / unit_days) THEN 'consistent'
       ELSE 'inconsistent' END AS status,
  COUNT(*) AS rows
FROM v GROUP BY 1, 2"""
)


def monthyear_mismatch(clean: DataFrame) -> DataFrame:
    """Accepted rows by whether the month-year text agrees with the outcome time."""
    num = month_number(F.col("monthh"))
    status = (
        F.when(
            F.col("timestmp").isNull() | F.col("monthh").isNull() | F.col("yearr").isNull() | num.isNull(),
            "unknown",
        )
        .when((num == F.month("timestmp")) & (F.col("yearr") == F.year("timestmp")), "match")
        .otherwise("mismatch")
    )
    return clean.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))


def _sql_month_number(col: str) -> str:
    from shelterstar.functions.parsing import MONTH_NAMES

    whens = " ".join(
        f"WHEN lower({col}) IN ('{name}', '{name[:3]}') THEN {i}"
        for i, name in enumerate(MONTH_NAMES, start=1)
    )
    return f"(CASE {whens} END)"


MONTHYEAR_MISMATCH_SQL = (
    W
    + """,
m AS (SELECT *, """
    + _sql_month_number("monthh")
    + """ AS num FROM clean)
SELECT CASE WHEN timestmp IS NULL OR monthh IS NULL OR yearr IS NULL OR num IS NULL THEN 'unknown'
            WHEN num = month(timestmp) AND yearr = year(timestmp) THEN 'match'
            ELSE 'mismatch' END AS status,
  COUNT(*) AS rows
FROM m GROUP BY 1"""
)


# -- approximate reports for dashboards -----------------------------------------------


def approx_distinct_animals(clean: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct animals (HyperLogLog++) and exact rows per animal type and year."""
    return (
        clean.where("animal_id IS NOT NULL AND yearr IS NOT NULL")
        .groupBy("animal_type", "yearr")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("animal_id", relative_error).cast("double").alias("animals_estimate"),
        )
    )


def approx_age_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of age at outcome per animal type.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is at
    most ``events / accuracy``, well inside one percent with the default.
    """
    e = events.where("dob IS NOT NULL AND timestmp IS NOT NULL").select(
        "animal_type", age_days(events).alias("age_days")
    )
    q = F.percentile_approx("age_days", [0.5, 0.9], accuracy)
    return e.groupBy("animal_type").agg(F.count(F.lit(1)).alias("events"), q.alias("_q")).select(
        "animal_type",
        "events",
        F.col("_q")[0].cast("int").alias("median_age_days"),
        F.col("_q")[1].cast("int").alias("p90_age_days"),
    )


def approx_top_breeds(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Breed texts (raw, exact) holding at least ``share`` of the rows that have a breed.

    Counting per breed combines map-side, so the shuffle carries one partial
    count per breed and task; the counts are exact, which is within any error
    bound an estimate would need. The threshold uses the total, one number
    taken from the aggregated table.
    """
    counts = raw.where("breed IS NOT NULL").groupBy("breed").agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    return counts.where(F.col("_rows") >= F.lit(share * total)).select(
        "breed", F.col("_rows").cast("double").alias("rows_estimate")
    )


# -- identity resolution ----------------------------------------------------------------


def probable_same_animal(validated: DataFrame) -> DataFrame:
    """Groups of animal ids that share a name key, birth date, animal type and breed, taken transitively.

    Only attribute keys carried by at least two ids can link anything, so the
    others are dropped before the component search.
    """
    from shelterstar.operators.components import connected_components

    key_cols = ["_name_key", "dob", "animal_type", "breed"]
    rows = (
        validated.filter(F.size("reasons") == 0)
        .where("animal_id IS NOT NULL AND dob IS NOT NULL AND has_name AND animal_type IS NOT NULL AND breed IS NOT NULL")
        .select("animal_id", name_key(F.col("animal_name")).alias("_name_key"), "dob", "animal_type", "breed")
        .where("_name_key <> ''")
        .distinct()
    )
    shared = rows.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_ids")).where("_ids > 1").drop("_ids")
    edges = rows.join(shared, key_cols, "left_semi")
    labels = connected_components(edges, "animal_id", key_cols)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "animal_id", F.col("label").alias("cluster_id"), "cluster_size"
    ).where("cluster_size > 1")


PROBABLE_SAME_ANIMAL_SQL = (
    W
    + r""",
r AS (
  SELECT DISTINCT animal_id,
    lower(regexp_replace(regexp_replace(animal_name, '^\s+|\s+$', '', 'g'), '^\*', '')) AS k, dob, animal_type, breed
  FROM validated
  WHERE NOT (bad_datetime OR bad_dob OR bad_monthyear OR bad_sex) AND animal_id IS NOT NULL AND dob IS NOT NULL
    AND has_name AND animal_type IS NOT NULL AND breed IS NOT NULL
),
r2 AS (SELECT * FROM r WHERE k <> ''),
pairs AS (
  SELECT DISTINCT a.animal_id AS x, b.animal_id AS y FROM r2 a JOIN r2 b
    ON a.k = b.k AND a.dob = b.dob AND a.animal_type = b.animal_type AND a.breed = b.breed
   AND a.animal_id <> b.animal_id
),
reach AS (
  WITH RECURSIVE walk(x, y) AS (
    SELECT x, y FROM pairs
    UNION
    SELECT w.x, p.y FROM walk w JOIN pairs p ON p.x = w.y
  )
  SELECT x, y FROM walk
),
lab AS (SELECT x AS animal_id, least(x, MIN(y)) AS cluster_id FROM reach GROUP BY x)
SELECT animal_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lab"""
)

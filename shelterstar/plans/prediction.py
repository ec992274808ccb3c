"""Predicting an event's outcome type from what is known at outcome time.

The model is a back-off table of outcome frequencies learned with
aggregations: for several feature combinations, from specific (animal type,
sex, name present, age band, primary breed) to general (animal type), the
training events are counted per combination and outcome. An event gets the
most frequent training outcome of the most specific combination seen at
least ``min_support`` times, with that outcome's share as its probability.
Training and scoring are group-bys and joins with tables whose size is
bounded by the number of feature combinations, so both scale with the data
without sending events through the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterstar.functions import days_between
from shelterstar.operators.topk import top_k_per_group
from shelterstar.plans.event_reports import primary_breed
from shelterstar.workspace import shared_dir

SPLIT_DATE = date(2024, 1, 1)

# Feature combinations, most specific first; the empty one (overall mode) always applies.
LEVELS: tuple[tuple[str, ...], ...] = (
    ("animal_type", "reprod", "gender", "named", "age_band", "breed_key"),
    ("animal_type", "reprod", "gender", "named", "age_band"),
    ("animal_type", "reprod", "named", "age_band"),
    ("animal_type", "reprod", "age_band"),
    ("animal_type", "age_band"),
    ("animal_type",),
    (),
)

# Upper limits of the age bands in days (age at outcome), youngest first.
AGE_BAND_LIMITS: tuple[int, ...] = (30, 60, 90, 180, 365, 730, 1825, 3650)


def features(events: DataFrame) -> DataFrame:
    """Events with the model's features (never using the outcome or later events)."""
    age = days_between(F.col("dob"), F.col("timestmp"))
    band: Column = F.lit(len(AGE_BAND_LIMITS))
    for i, limit in reversed(list(enumerate(AGE_BAND_LIMITS))):
        band = F.when(age < limit, i).otherwise(band)
    return events.select(
        "*",
        (F.col("animal_name") != "Name_less").alias("named"),
        F.when(age.isNotNull(), band).otherwise(-1).alias("age_band"),
        primary_breed(F.col("breed")).alias("breed_key"),
    )


def _level_table(train: DataFrame, keys: tuple[str, ...], level: int, min_support: int) -> DataFrame:
    counts = train.groupBy(*keys, "outcome_type").agg(F.count(F.lit(1)).alias("_n"))
    best = top_k_per_group(counts, list(keys), [F.desc("_n"), F.asc("outcome_type")], 1, "_r")
    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    return (
        best.join(totals, list(keys))
        .where(F.col("_total") >= min_support)
        .select(
            *keys,
            F.col("outcome_type").alias(f"_pred{level}"),
            (F.col("_n") / F.col("_total")).alias(f"_prob{level}"),
        )
    )


def _overall_mode(train: DataFrame) -> tuple[str | None, float | None]:
    """The most frequent training outcome and its share (one row, read on the driver)."""
    counts = train.groupBy("outcome_type").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.desc("_n"), F.asc("outcome_type")).first()
    if top is None:
        return None, None
    total = counts.agg(F.sum("_n")).first()[0]
    return top["outcome_type"], top["_n"] / total


def outcome_prediction(events: DataFrame, split: date = SPLIT_DATE, min_support: int = 20) -> DataFrame:
    """One row per test event (outcome time on or after ``split``) with the predicted outcome type."""
    shared_dir(events.sparkSession)
    # every back-off level reads the events again; compute them once
    e = features(events.where("outcome_type IS NOT NULL AND timestmp IS NOT NULL")).checkpoint()
    train = e.where(F.col("timestmp") < F.lit(split))
    test = e.where(F.col("timestmp") >= F.lit(split))
    scored = test
    levels = [k for k in LEVELS if k]
    for level, keys in enumerate(levels):
        table = _level_table(train, keys, level, min_support)
        renamed = table.select(*[F.col(k).alias(f"_k{level}_{k}") for k in keys], f"_pred{level}", f"_prob{level}")
        cond = [F.col(k).eqNullSafe(F.col(f"_k{level}_{k}")) for k in keys]
        scored = scored.join(renamed, cond, "left").drop(*[f"_k{level}_{k}" for k in keys])
    mode, share = _overall_mode(train)
    preds = [F.col(f"_pred{i}") for i in range(len(levels))] + [F.lit(mode).cast("string")]
    probs = [F.col(f"_prob{i}") for i in range(len(levels))] + [F.lit(share).cast("double")]
    prob = probs[-1]
    for i in reversed(range(len(levels))):
        prob = F.when(preds[i].isNotNull(), probs[i]).otherwise(prob)
    return scored.select(
        "animal_id",
        "animal_type",
        "timestmp",
        F.col("outcome_type").alias("actual_outcome"),
        F.coalesce(*preds).alias("predicted_outcome"),
        prob.cast("double").alias("probability"),
    )


def baseline_accuracy(events: DataFrame, split: date = SPLIT_DATE) -> float:
    """Test accuracy of predicting each animal type's most frequent training outcome."""
    e = events.where("outcome_type IS NOT NULL AND timestmp IS NOT NULL")
    train = e.where(F.col("timestmp") < F.lit(split))
    test = e.where(F.col("timestmp") >= F.lit(split))
    counts = train.groupBy("animal_type", "outcome_type").agg(F.count(F.lit(1)).alias("_n"))
    best = top_k_per_group(counts, ["animal_type"], [F.desc("_n"), F.asc("outcome_type")], 1, "_r")
    modes = best.select(F.col("animal_type").alias("_t"), F.col("outcome_type").alias("_b"))
    joined = test.join(modes, F.col("animal_type").eqNullSafe(F.col("_t")), "left")
    row = joined.agg(F.avg((F.col("outcome_type") == F.col("_b")).cast("double"))).first()
    return float(row[0] or 0.0)


def accuracy(predictions: DataFrame) -> float:
    row = predictions.agg(F.avg((F.col("actual_outcome") == F.col("predicted_outcome")).cast("double"))).first()
    return float(row[0] or 0.0)


EVALUATION_OVERALL = "(all outcomes)"


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Per actual outcome type: test events, predictions made, correct ones, precision and recall.

    A last row, outcome ``(all outcomes)``, holds the totals and the overall
    accuracy in both rate columns.
    """
    correct = F.col("actual_outcome") == F.col("predicted_outcome")
    actual = predictions.groupBy(F.col("actual_outcome").alias("outcome")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(correct.cast("long")).alias("correct")
    )
    predicted = predictions.groupBy(F.col("predicted_outcome").alias("outcome")).agg(
        F.count(F.lit(1)).alias("predicted")
    )
    per = actual.join(predicted, "outcome", "full").select(
        "outcome",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"),
        F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
    )
    overall = per.agg(
        F.lit(EVALUATION_OVERALL).alias("outcome"),
        F.sum("events").cast("long").alias("events"),
        F.sum("predicted").cast("long").alias("predicted"),
        F.sum("correct").cast("long").alias("correct"),
    )
    both = per.unionByName(overall)
    return both.select(
        "outcome",
        "events",
        "predicted",
        "correct",
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).alias("precision"),
        F.when(F.col("events") > 0, F.col("correct") / F.col("events")).alias("recall"),
    )

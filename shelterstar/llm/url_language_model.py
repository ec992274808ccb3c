"""URL filter: rules first, then the likelihood ratio of two character language models.

URLs that a rule decides are examples of accepted and of rejected ones. From
them two variable-order Markov models of characters are counted, smoothed by
interpolating each context with the next shorter one (Witten-Bell). A URL without a rule is judged by the
difference of its log-likelihoods under both models, divided by its length, against a threshold that is calibrated on
examples left out of the counts.

The models are one Spark table with a row for every string of ``ORDER + 1`` characters in the URLs, just as they are
written. It grows with the URLs, and their strings are joined with it. Strings that stand in very many URLs, such as the start of a common host,
make large join partitions, which adaptive execution splits.

Defined results: a null URL, or one without ``://``, has an empty host and path and no rule, and is judged by the models
like any other; without examples of both kinds every URL without a rule is allowed; repeated rows each get their
own result; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelterstar.llm.batches import map_rows
from shelterstar.workspace import shared_dir

ORDER = 5
START, END = "\x02", "\x03"
# Unicode's code points: a character without any context is at least one in so many.
SYMBOLS = 0x110000
# Log-likelihoods are added up as whole numbers, so that a sum does not depend on the order of its parts.
UNIT = 1e-9
# (host, path) of each rule, and its verdict.
RULES = {
    ("net", "/"): "block",
    ("example.net", "/en/"): "allow",
    ("example.com", "/de/"): "block",
    ("org", "/fr/"): "allow",
}
CALIBRATION_BINS = 2_000
BIN_WIDTH = 0.005


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[tuple[str, str], str]) -> Column:
    """The longest rule whose host is ``host`` or a parent domain of it and whose path starts ``path``; else null."""
    found = F.lit(None).cast("string")
    for rule_host, rule_path in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = F.concat(F.lit("."), host).endswith(f".{rule_host}") & path.startswith(rule_path)
        found = F.when(fits, F.lit(f"{rule_host}{rule_path}")).otherwise(found)
    return found


def grams(host: str, path: str) -> Counter:
    """How often each string of ``ORDER + 1`` characters stands in the URL between its start and end marks."""
    text = START * ORDER + host + path + END
    return Counter(text[i - ORDER : i + 1] for i in range(ORDER, len(text)))


def with_fold(urls: DataFrame) -> DataFrame:
    """``urls`` with ``calibrates`` added: whether an example sets the threshold (a fifth do) or is counted."""
    return urls.withColumn("calibrates", F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0)


def count_grams(urls: DataFrame) -> DataFrame:
    """``(gram, allow, block)`` for every string in ``urls``: its places in counted examples of either verdict, which may be none."""

    def count(piece: pa.RecordBatch) -> dict[str, list]:
        seen = {"allow": Counter(), "block": Counter(), None: Counter()}
        for host, path, verdict in zip(*(c.to_pylist() for c in piece.columns)):
            seen[verdict].update(grams(host, path))
        found = list(set().union(*seen.values()))
        return {"gram": found, "allow": [seen["allow"][g] for g in found], "block": [seen["block"][g] for g in found]}

    examples = urls.select("host", "path", F.when(~F.col("calibrates"), F.col("example")).alias("verdict"))
    counted = map_rows(examples, "gram string, allow long, block long", count, rows=5_000)
    return counted.groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))


def log_ratios(counts: DataFrame) -> DataFrame:
    """``(gram, units)``: log of the last character's probability after the others if accepted, less that if rejected, in ``UNIT``."""
    levels = [counts]
    for _ in range(ORDER):
        shorter = levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram"))
        levels.append(shorter.agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))
    # a context is followed by at most SYMBOLS different characters, and usually by few
    context = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"))
    known = None
    for level in reversed(levels):
        if known is None:
            level = level.withColumns({f"{v}_shorter": F.lit(1 / SYMBOLS) for v in ("allow", "block")})
        else:
            known = known.select(F.col("gram").alias("tail"), F.col("allow").alias("allow_shorter"), F.col("block").alias("block_shorter"))
            level = level.join(known, F.expr("substring(gram, 2)") == F.col("tail"))
        known = level.select("gram", *(_smoothed(v, context).alias(v) for v in ("allow", "block")))
    return known.select("gram", F.round(F.log(F.col("allow") / F.col("block")) / UNIT).cast("long").alias("units"))


def _smoothed(verdict: str, context: WindowSpec) -> Column:
    places, shorter = F.col(verdict), F.col(f"{verdict}_shorter")
    total, kinds = F.sum(places).over(context), F.sum((places > 0).cast("long")).over(context)
    return F.when(total > 0, (places + kinds * shorter) / (total + kinds)).otherwise(shorter)


def with_ratio(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """``urls`` (all columns, ``row`` unique) with ``ratio`` added: log-likelihood difference per character; high if it looks accepted."""

    def split(piece: pa.RecordBatch) -> dict[str, list]:
        found = [(row, gram, n) for row, host, path in zip(*(c.to_pylist() for c in piece.columns)) for gram, n in grams(host, path).items()]
        return dict(zip(("row", "gram", "n"), zip(*found)))

    parts = map_rows(urls.select("row", "host", "path"), "row long, gram string, n long", split, rows=1_000)
    ratio = F.sum(F.col("n") * F.col("units")) / F.sum("n") * UNIT
    return urls.join(parts.join(ratios, "gram").groupBy("row").agg(ratio.alias("ratio")), "row")


def calibrated(examples: DataFrame) -> float:
    """The threshold with the highest mean accuracy over both verdicts, from a histogram of the examples' ratios."""
    bins = F.round(F.greatest(F.lit(0), F.least(F.lit(CALIBRATION_BINS), F.col("ratio") / BIN_WIDTH + CALIBRATION_BINS / 2))).cast("int")
    shares = np.zeros((2, CALIBRATION_BINS + 1))
    for row in examples.groupBy(bins.alias("bin"), "example").count().collect():
        shares[int(row["example"] == "allow"), row["bin"]] = row["count"]
    if not shares.sum(axis=1).all():
        return 0.0
    blocked, allowed = np.cumsum(shares / shares.sum(axis=1, keepdims=True), axis=1)
    best = np.flatnonzero(np.isclose(blocked - allowed, (blocked - allowed).max()))
    return (float(np.median(best)) + 0.5 - CALIBRATION_BINS / 2) * BIN_WIDTH


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: dict[tuple[str, str], str] = RULES) -> DataFrame:
    """``(id, host, path, rule, ratio, verdict)`` per row."""
    shared_dir(pages.sparkSession)
    urls = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    by_rule = F.create_map(*(F.lit(x) for (host, path), verdict in rules.items() for x in (host + path, verdict)))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("example", by_rule[F.col("rule")])
    urls = with_fold(urls).withColumn("row", F.monotonically_increasing_id()).checkpoint()  # the numbers must stay as they are
    kinds = {r[0] for r in urls.where("NOT calibrates AND example IS NOT NULL").select("example").distinct().collect()}
    if len(kinds) == 2:
        judged = with_ratio(urls, log_ratios(count_grams(urls).checkpoint())).checkpoint()
        threshold = calibrated(judged.where("calibrates AND example IS NOT NULL"))
    else:
        judged, threshold = urls.withColumn("ratio", F.lit(0.0)), 0.0
    other = F.when(F.col("ratio") >= threshold, "allow").otherwise("block")
    return judged.select("id", "host", "path", "rule", "ratio", F.coalesce("example", other).alias("verdict"))

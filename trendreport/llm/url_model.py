"""URL filters: rules by host and path, and a character model for the URLs that no rule fits.

Two Markov models learn which characters follow which in URLs that the rules allow and in those that they block. The
context has up to two characters; a short context smooths the estimates of a longer one. A URL is judged by the
difference of its two log-likelihoods per character, against a limit that is calibrated on the same rules.

Characters are mapped to a small alphabet first, so the table of all models has at most ``len(ALPHABET) ** 3`` rows and
can be broadcast whatever the number of URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host and path prefix, and the verdict. A rule also fits all subdomains of its host; the longest fitting rule wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters, 0 for every digit, common marks, ~ for every other character, and ^ before the start.
ALPHABET = LOWER + "0/:.-_?=&%~^"
_SMOOTHING = 2.0


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path with its leading slash, without query and fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, prefix = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + prefix), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _runs(urls: DataFrame) -> DataFrame:
    """One row for each character of host and path, with the two before it, as ``run``; an empty URL has a null one."""
    letters = F.translate(F.lower(F.concat("host", "path")), "123456789", "0" * 9)
    letters = F.concat(F.lit("^^"), F.regexp_replace(letters, r"[^a-z0/:.\-_?=&%]", "~"))
    at = F.when(F.length(letters) > 2, F.sequence(F.lit(1), F.length(letters) - 2))
    return urls.select("*", letters.alias("letters"), F.explode_outer(at).alias("at")) \
        .withColumn("run", F.expr("substr(letters, at, 3)")).drop("letters", "at")


def character_models(runs: DataFrame) -> DataFrame:
    """Per ``run`` of three characters: ``ratio``, the log of how much likelier its last one is in accepted URLs.

    ``runs`` has columns ``run`` and ``verdict``; runs without a verdict only add rows, whose ratio comes from the
    shorter context.
    """
    models = runs.where(F.col("run").isNotNull()).groupBy("run").agg(
        *(F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in ("allow", "block")))

    def likelihood(verdict: str) -> Column:
        def seen(characters: str) -> Column:
            return F.expr(f"sum({verdict}) OVER (PARTITION BY {characters})")

        one = (seen("substr(run, 2, 2)") + _SMOOTHING / len(ALPHABET)) / (seen("substr(run, 2, 1)") + _SMOOTHING)
        return (F.col(verdict) + _SMOOTHING * one) / (seen("substr(run, 1, 2)") + _SMOOTHING)

    return models.select("run", F.log(likelihood("allow") / likelihood("block")).alias("ratio"))


def judged_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Per row of ``pages(page_id, url)``: ``page_id, host, path, rule, verdict, score``.

    ``score`` is the mean log-likelihood ratio per character. Where no rule fits, a URL is allowed if its score reaches
    the limit: the point equally many standard deviations from the mean of the accepted URLs and of the rejected
    ones. It is 0 if the rules accept none or reject none. A null URL has an empty host and path and scores 0.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()))
    # The row number keeps repeated rows apart; the scan gives the same one when a task runs again.
    runs = _runs(urls.select("*", by_rule.alias("verdict"), F.monotonically_increasing_id().alias("row")))
    scored = runs.join(F.broadcast(character_models(runs)), "run", "left") \
        .groupBy("row", "page_id", "host", "path", "rule", "verdict").agg(F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("score"))
    known = {r.verdict: r for r in scored.where("verdict IS NOT NULL").groupBy("verdict").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    limit = 0.0
    if len(known) == 2:
        good, bad = known["allow"], known["block"]
        least = abs(good.mean - bad.mean) / 10 + 1e-9  # known URLs that are all alike say little about the spread of others
        limit = (good.mean * (bad.spread + least) + bad.mean * (good.spread + least)) / (good.spread + bad.spread + 2 * least)
    by_model = F.when(F.col("score") >= limit, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL with the rule that fits it and whether the page may be used."""
    return judged_urls(spark.read.parquet(f"{folder}/pages.parquet"))

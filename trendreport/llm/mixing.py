"""Document rates that bring a corpus to target weights of its domains.

A naive Bayes classifier, counted on labelled texts, gives every text a probability for each domain. Projected gradient
steps then fit a rate for each document, so that the expected tokens of every domain, over all rates and
probabilities, come as near to their targets as non-negative rates allow (least squares).

All of it is built-in functions. A step's gradient is one number for each domain, times the document's probabilities.
Steps are added up before their sum is projected to the allowed rates, so that one number for each domain gives any
document's rate: no table of rates is kept between steps. The curvature over the rates that can still move, a small
matrix summed in the same pass, sets the length of a step, so a few passes reach the minimum.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendreport.sources.outputs import fresh_folder

_LOG = logging.getLogger(__name__)

#: Words and punctuation are counted in this many hashed slots, which bounds the model.
SLOTS = 16_384
#: Most labelled texts that the classifier is counted on.
MOST_LABELLED = 8_000
# Texts added to counted and expected ones.
_CAUTION = 1.0
# How much rates are held at where they start, against the pull of the targets. It makes the best rates unique.
_HOLD = 1e-4
#: Target shares of all tokens.
WEIGHTS = {"clean": 0.98, "poor": 0.01, "toxic": 0.01}
#: The same for a training corpus, which takes no toxic text, however little there is.
CORPUS_WEIGHTS = WEIGHTS | {"toxic": 0.0}


def _runs(text: str, between: str) -> Column:
    """The pieces of a text in lower case between matches of a pattern; a null or empty text has none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), between), lambda run: run != "")


def _words(text: str) -> Column:
    return _runs(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _slots(text: str) -> Column:
    """The slots of a text's different words and runs of punctuation, which tell junk from prose."""
    signs = _runs(text, r"[^\x21-\x2F\x3A-\x60\x7B-\x7E]+")
    return F.array_distinct(F.transform(F.concat(_words(text), signs), lambda run: F.pmod(F.hash(run), F.lit(SLOTS))))


def _numbers(values: list[float]) -> Column:
    """A constant array; as text it is a single constant of the plan, however long it is."""
    return F.split(F.lit(",".join(f"{value:.5g}" for value in values)), ",").cast("array<double>")


def domain_model(labelled: DataFrame, domains: list[str]) -> list[tuple[float, list[float]]]:
    """Per domain: the log of its texts in ``labelled(text, domain)``, and for each slot how much more often they have it.

    That is the log of the domain's texts with the slot over the number expected if all domains had the same words. The
    number expected follows from the slots that a domain's texts have in all, so that long texts do not count as a sign
    of any domain. Both numbers are raised a little, so a slot that the labelled texts lack or hardly have says nothing about the domain.
    At most one row for each slot and domain is collected. Domains without a text are as likely as a single text.
    """
    rows = labelled.where(F.col("domain").isin(domains))
    texts = {r.domain: r.n for r in rows.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    counted = rows.select("domain", F.explode(_slots("text")).alias("slot")).groupBy("domain", "slot").count()
    having = {domain: [0] * SLOTS for domain in domains}
    for row in counted.collect():
        having[row.domain][row.slot] = row["count"]
    size = {domain: sum(having[domain]) for domain in domains}
    share = [sum(of_slot) / max(1, sum(size.values())) for of_slot in zip(*having.values())]
    return [(math.log(max(1, texts.get(domain, 0))),
             [math.log((n + _CAUTION) / (size[domain] * s + _CAUTION)) for n, s in zip(having[domain], share)])
            for domain in domains]


def domain_probabilities(text: str, model: list[tuple[float, list[float]]]) -> Column:
    """A text's probability for each domain of the model, as an array that sums to 1."""
    slots = _slots(text)

    def likelihood(slots: Column, prior: float, weights: Column) -> Column:
        return F.aggregate(slots, F.lit(prior), lambda total, slot: total + F.get(weights, slot))

    def with_slots(slots: Column) -> Column:
        return F.array(*(likelihood(slots, prior, _numbers(weights)) for prior, weights in model))

    # Lists of one element give a name to what would otherwise be computed once for each domain.
    logs = F.transform(F.array(slots), with_slots)[0]
    powers = F.transform(F.array(logs), lambda x: F.transform(x, lambda y: F.exp(y - F.array_max(x))))[0]
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    return F.transform(F.array(powers), lambda x: F.transform(x, lambda y: y / total(x)))[0]


def _moved(pulls: list[float], most: float) -> Column:
    """A rate after all steps, not yet projected to the allowed ones; it starts at 1, or at ``most`` if that is less."""
    rate = F.lit(min(1.0, most))
    for k, pull in enumerate(pulls):
        rate -= F.col("probabilities")[k] * F.lit(float(pull))
    return rate


def _projected(rate: Column, most: float) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(most), rate))


def _fitted_pulls(rows: DataFrame, targets: list[float], present: list[float], fitted: list[int], most: float) -> list[float]:
    """The summed steps, a number for each domain, at which rates fit the ``targets`` of the ``fitted`` domains best.

    Least is the sum over domains of (tokens - target)^2 / tokens present, plus ``_HOLD`` times the sum over documents of
    tokens * (rate - start)^2. Steps end when the gradient vanishes or rounding hides any further gain; as each step
    must gain, they do end.
    """
    scale = np.array([max(present[k], 1.0) for k in fitted])
    target = np.array([targets[k] for k in fitted])

    def state(pull: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        every = np.zeros(len(targets))
        every[fitted] = pull
        p = [F.col("probabilities")[k] for k in fitted]
        at = rows.select("n_tokens", "probabilities", _moved(every.tolist(), most).alias("moved")) \
            .withColumn("rate", _projected(F.col("moved"), most))
        free = F.when(F.col("moved").between(0.0, most), F.col("n_tokens")).otherwise(0)
        pairs = [(i, j) for i in range(len(p)) for j in range(i + 1)]
        sums = [x or 0.0 for x in at.agg(
            F.sum(F.col("n_tokens") * F.col("rate") * (F.col("moved") - F.col("rate") / 2)),
            *(F.sum(F.col("n_tokens") * F.col("rate") * x) for x in p),
            *(F.sum(free * p[i] * p[j]) for i, j in pairs)).first()]
        curvature = np.diag(_HOLD * scale)
        for (i, j), x in zip(pairs, sums[1 + len(p):]):
            curvature[i, j] += x
            curvature[j, i] = curvature[i, j]
        return (sums[0] + target @ pull + _HOLD / 2 * scale @ pull**2,
                target - np.array(sums[1:1 + len(p)]) + _HOLD * scale * pull, curvature)

    pull = np.zeros(len(fitted))
    height, gradient, curvature = state(pull)
    while np.abs(gradient).max() > 1e-7 * target.sum():
        step, length = np.linalg.solve(curvature, -gradient), 1.0
        new = state(pull + step)
        while new[0] > height + 1e-4 * length * (gradient @ step) and length > 1e-6:
            length /= 2
            new = state(pull + length * step)
        if new[0] >= height:
            break
        pull, (height, gradient, curvature) = pull + length * step, new
    every = np.zeros(len(targets))
    every[fitted] = pull
    return every.tolist()


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] = WEIGHTS, most: float = 1.0) -> DataFrame:
    """Every row of ``docs``, which has a ``text``, as ``row``, with ``n_tokens, probabilities, rate, copies``.

    ``weights`` are target shares of all tokens (here: words). The domain of the largest weight keeps the tokens it has,
    which sets the total. A rate is a document's expected number of copies, at most ``most``. ``copies`` rounds it up
    or down by a hash of the text, so equal texts are treated alike and the result never changes. A text without
    words counts no tokens; its rate follows from the domains' shares. Targets that no allowed rates reach are approached
    as far as possible, and a warning names the tokens that each such domain gets.

    A domain of weight 0 is left out: texts that most likely belong to it have rate 0, whatever its share is. All other
    texts are fitted to the other domains' targets alone, so none goes for a small chance of belonging to it.
    """
    domains = list(weights)
    unwanted = [k for k, domain in enumerate(domains) if not weights[domain]]
    model = domain_model(labelled, domains)
    path = f"{fresh_folder(docs.sparkSession, 'mixing')}/probabilities"
    docs.select(F.struct("*").alias("row"), F.size(_words("text")).cast("long").alias("n_tokens"),
                domain_probabilities("text", model).alias("probabilities")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)

    def wanted(rate: Column) -> Column:
        likeliest = F.array_position("probabilities", F.array_max("probabilities")) - 1
        return F.when(likeliest.isin(unwanted), 0.0).otherwise(rate) if unwanted else rate

    def tokens(rate: Column) -> list[float]:
        sums = rows.select(wanted(rate).alias("rate"), "n_tokens", "probabilities").agg(
            *(F.sum(F.col("rate") * F.col("n_tokens") * F.col("probabilities")[k]) for k in range(len(domains)))).first()
        return [x or 0.0 for x in sums]

    present = tokens(F.lit(1.0))
    main = max(range(len(domains)), key=lambda k: weights[domains[k]])
    targets = [present[main] * weights[d] / weights[domains[main]] for d in domains]
    fitted = [k for k in range(len(domains)) if k not in unwanted]
    pulls = _fitted_pulls(rows.where(wanted(F.lit(1.0)) > 0), targets, present, fitted, most)
    rate = wanted(_projected(_moved(pulls, most), most))
    for k, reached in enumerate(tokens(rate)):
        if k in fitted and abs(reached - targets[k]) > 1e-3 * sum(targets):
            _LOG.warning("Domain %s gets %.0f expected tokens; its target of %.0f is out of reach", domains[k], reached, targets[k])
    chance = F.pmod(F.xxhash64("row.text"), F.lit(1_000_003)) / 1_000_003
    rated = rows.withColumn("rate", rate)
    return rated.withColumn("copies", (F.floor("rate") + (chance < F.col("rate") % 1).cast("int")).cast("int"))


def labelled_domains(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """``text, domain`` of up to ``most`` rows of ``labels(doc_id, quality, toxic)``, chosen by a hash of their ids."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    chosen = labels.select("doc_id", domain.alias("domain")).where("domain IS NOT NULL AND doc_id IS NOT NULL") \
        .orderBy(F.xxhash64("doc_id"), "domain").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "domain")


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's domain probabilities and the rate at which a mix of the target weights takes it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    rated = mixing_rates(docs, labelled_domains(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return rated.select("row.doc_id", "row.source", "n_tokens",
                        *(F.col("probabilities")[k].alias(f"p_{domain}") for k, domain in enumerate(WEIGHTS)),
                        "rate", "copies")


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` as often as their rates say, without those that are labelled toxic or most likely are."""
    every, labels = (spark.read.parquet(f"{folder}/{table}.parquet") for table in ("documents", "labels"))
    toxic = labels.where("toxic = 1").select(F.col("doc_id").alias("toxic_id"))
    others = docs.join(toxic, docs.doc_id == toxic.toxic_id, "left_anti")
    rated = mixing_rates(others, labelled_domains(every, labels), CORPUS_WEIGHTS)
    return rated.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")

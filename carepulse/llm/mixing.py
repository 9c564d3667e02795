"""Mixing domains to target weights with soft memberships.

Labelled documents teach a classifier which domain a text belongs to; every document
gets a probability for each domain.  Rates, how often each document is to be used, are
then fitted so that the expected tokens of every domain match the targets.

Everything runs as DataFrame expressions.  The classifier is naive Bayes over marker
words, counted with string functions in the scan.  The rates come from projected
gradient descent on the least-squares distance between expected and wanted tokens:
starting from one, a document's rate follows the summed gradient of its own domains and
is projected to what is allowed, so the state of the descent is one number a domain
and each step is one aggregation.  The same aggregation sums up how the domains'
tokens depend on each other, which sets the length of the step: a few are enough.
"""

from __future__ import annotations

import logging
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.columns import set_aside
from carepulse.llm.storage import stored

#: domain -> (logarithm of its share, marker word -> logarithm of its probability)
Markers = dict[str, tuple[float, dict[str, float]]]


def fit_domains(labelled: DataFrame, domain: str, max_rows: int = 4000, markers: int = 8) -> Markers:
    """Learns marker words from documents whose ``domain`` column is filled.

    About ``max_rows`` documents are read at most, chosen by a hash of their id.  A
    domain's markers are the words whose share in it exceeds their share elsewhere most.
    """
    known = labelled.where(F.col(domain).isNotNull() & F.col("text").isNotNull())
    share = min(1.0, max_rows / max(1, known.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("domain")), F.lit(1_000_000))
    known = known.where(draw < share * 1_000_000).select(F.col(domain).cast("string").alias("domain"), "text")
    words = known.select("domain", F.explode(F.split("text", " ")).alias("word")).where(F.length("word").between(1, 24))
    counts = stored(words.groupBy("domain", "word").count(), "domain-words")
    totals = {r["domain"]: r["n"] for r in counts.groupBy("domain").agg(F.sum("count").alias("n")).collect()}
    if not totals:
        return {}
    sums = counts.groupBy("word").agg(F.sum("count").alias("everywhere"))
    size = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])[F.col("domain")]
    inside, outside = F.col("count") / size, (F.col("everywhere") - F.col("count") + 1) / (F.lit(sum(totals.values())) - size + 1)
    best = Window.partitionBy("domain").orderBy(F.desc("gain"), "word")
    chosen = counts.join(sums, "word").withColumn("gain", inside * F.log(inside / outside)).where("gain > 0")
    chosen = [r["word"] for r in chosen.withColumn("place", F.row_number().over(best)).where(F.col("place") <= markers).collect()]
    chosen = sorted(set(chosen))
    seen = {(r["domain"], r["word"]): r["count"] for r in counts.where(F.col("word").isin(chosen)).collect()}
    total = sum(totals.values())
    model: Markers = {}
    for name, n in sorted(totals.items()):
        own = sum(seen.get((name, w), 0) + 1 for w in chosen)
        model[name] = (log(n / total), {w: log((seen.get((name, w), 0) + 1) / own) for w in chosen})
    return model


def with_memberships(docs: DataFrame, model: Markers) -> DataFrame:
    """Adds ``n_tokens``, the parts between spaces, and ``domains``, a probability for
    each domain in order of name.  Texts without markers get the domains' shares."""
    words = sorted(next(iter(model.values()))[1])
    left = [F.octet_length(F.replace("_found", F.lit(f" {w} "), F.lit(""))) for w in words]
    counts = [(F.octet_length("_found") - n) / len(f" {w} ".encode()) for w, n in zip(words, left, strict=True)]
    times = lambda own: F.zip_with("_counts", F.array(*[F.lit(own[w]) for w in words]), lambda n, weight: n * weight)
    logs = [F.aggregate(times(own), F.lit(prior), lambda a, b: a + b) for prior, own in model.values()]
    text = F.coalesce("text", F.lit(""))
    # one pass leaves the marker words, each between two spaces of its own, to be counted
    found = F.array_join(F.filter("_words", lambda w: w.isin(words)), "  ")
    out = docs.withColumn("_words", F.split(text, " ")).withColumn("_found", F.concat(F.lit(" "), found, F.lit(" ")))
    out = out.withColumn("_counts", F.array(*counts))
    out = out.withColumn("_logs", F.array(*logs))
    odds = F.transform("_logs", lambda x: F.exp(x - F.array_max("_logs")))
    out = out.withColumn("_odds", odds).withColumn("_sum", F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b))
    size = F.when(text == "", 0).otherwise(F.size("_words")).cast("long")
    out = out.withColumns({"n_tokens": size, "domains": F.transform("_odds", lambda x: x / F.col("_sum"))})
    return out.drop("_words", "_found", "_counts", "_logs", "_odds", "_sum")


def _rate(pull: list[float], least: float) -> Column:
    """A document's rate for the summed gradient of each domain."""
    return F.greatest(F.lit(float(least)), sum((F.col("domains")[i] * g for i, g in enumerate(pull)), F.lit(1.0)))


def fit_rates(members: DataFrame, names: list[str], targets: dict[str, float], least: float = 0.0, steps: int = 20, close: float = 1e-3) -> Column:
    """Fits rates of at least ``least`` and returns them as an expression over ``domains``.

    ``targets`` are weights; domains without one get no tokens beyond what ``least``
    forces.  The total is the smallest that no domain has to shrink for, so scarce
    domains are repeated rather than plentiful ones thinned out, where targets allow.
    A warning is logged if a domain stays off its target by more than ``close`` of all
    tokens, as it does where ``least`` forbids to come nearer.
    """
    each = members.select("n_tokens", "domains")
    share = [F.col("domains")[i] for i in range(len(names))]
    upper = np.triu_indices(len(names))

    def totals(rate: Column, bound: float) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain, and how they follow the gradients of all domains
        through documents whose rate is above ``bound``."""
        free = F.when(rate > bound, F.col("n_tokens")).otherwise(0)
        sums = [F.sum(F.col("n_tokens") * rate * d) for d in share] + [F.sum(free * share[i] * share[j]) for i, j in zip(*upper, strict=True)]
        found = np.array([float(x or 0) for x in each.agg(*[x.alias(f"s{i}") for i, x in enumerate(sums)]).first()])
        slopes = np.zeros((len(names), len(names)))
        slopes[upper] = found[len(names) :]
        return found[: len(names)], np.maximum(slopes, slopes.T)

    pull = np.zeros(len(names))
    have, slopes = totals(_rate(pull.tolist(), least), -1.0)
    weight = np.array([max(0.0, targets.get(name, 0.0)) for name in names])
    if not have.sum() or not weight.sum():
        return F.lit(1.0)
    wanted = weight * (have[weight > 0] / weight[weight > 0]).max()
    now, stiff = have, 0.01 * slopes.diagonal() + 1e-9  # domains whose documents are all held at the bound still move
    for _ in range(steps):
        off = np.abs(now - wanted).max() / wanted.sum()
        if off <= close:
            return _rate(pull.tolist(), least)
        pull = pull + np.linalg.solve(slopes + np.diag(stiff), wanted - now)
        now, slopes = totals(_rate(pull.tolist(), least), least)
        held = (weight > 0) & (slopes.diagonal() < stiff) & (now > wanted)
        if held.any():  # these can't shrink to their targets: all others have to grow
            wanted = wanted * (now[held] / wanted[held]).max()
    off = np.abs(now - wanted).max() / wanted.sum()
    if off > close:
        logging.getLogger(__name__).warning("domains are off their targets by up to %.4f of all tokens", off)
    return _rate(pull.tolist(), least)


def _used(members: DataFrame, rate: Column) -> DataFrame:
    """Adds ``rate`` and ``copies``, the rate rounded up or down by the row's ``_draw``."""
    rest = F.col("rate") - F.floor("rate")
    copies = (F.floor("rate") + (F.col("_draw") < rest).cast("int")).cast("int")
    return members.withColumn("rate", rate).withColumn("copies", copies).drop("_draw")


def domain_rates(docs: DataFrame, model: Markers, targets: dict[str, float], least: float = 0.0) -> DataFrame:
    """The columns of ``docs`` but the text, with ``n_tokens``, ``domains``, ``rate`` and
    ``copies``, the times a document is used.

    ``copies`` is the rate rounded up or down by a hash of the id and the text, so that
    it equals the rate on average and never changes between runs.  Without any labelled
    document there are no domains and every document is used once.
    """
    drawn = docs.withColumn("_draw", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / F.lit(float(1 << 53)))
    if not model:
        none = {"n_tokens": F.lit(0).cast("long"), "domains": F.array().cast("array<double>")}
        return _used(drawn.withColumns(none).drop("text"), F.lit(1.0))
    members = stored(with_memberships(drawn, model).drop("text"), "memberships")
    return _used(members, fit_rates(members, list(model), targets, least))


def mix_domains(docs: DataFrame, model: Markers, targets: dict[str, float], least: float = 0.0) -> DataFrame:
    """Repeats each document as often as its ``copies`` say; the columns stay as they are."""
    if not model:
        return docs
    packed, unpacked = set_aside(docs, "doc_id", "text")
    drawn = packed.withColumn("_draw", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / F.lit(float(1 << 53)))
    members = stored(with_memberships(drawn, model), "memberships")  # else the optimizer repeats the classifier in every filter
    used = _used(members, fit_rates(members, list(model), targets, least)).where("copies > 0")
    return unpacked(used.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))))

"""Mixing documents to target shares of domains, with soft membership.

A text classifier, fitted to a table of labelled documents, gives every
document the chances of its belonging to each domain. Document rates are then
fitted by projected gradient least squares: nonnegative, starting from one
copy each, until the expected tokens of every domain (rate times tokens times
chance, over all documents) match the targets. The total is the smallest that
takes the documents of every wanted domain at least once on average, so
mixing repeats documents of scarce domains and drops none of the others.

Only the fitting of the classifier is bounded, by LABELLED_DOCUMENTS. A
token is a word here.

Defined results: a null or empty text has no tokens and the average chances.
Without labelled documents of two domains, all rates are 1.
Repeated rows each have their own rate; extra columns are kept as they are.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_star.llm.text import chosen_by_hash, let, words
from retail_star.session import materialize

#: Labelled documents of each domain that the classifier is fitted to: about
#: so many, chosen by a hash, or all if there are fewer.
LABELLED_DOCUMENTS = 5000
#: Hashed features: the first letters of words.
FEATURES, STEM = 1 << 13, 6
#: A log-odds step of the classifier counts so much less with each further word.
LENGTH_POWER = 0.5
MAX_ROUNDS, TOLERANCE = 30, 1e-4
#: A document whose rate is less than 1 by no more than this is never left out.
SNAP = 0.05


def _features(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.pmod(F.xxhash64(F.substring(w, 1, STEM)), F.lit(FEATURES)).cast("int"))


class DomainClassifier:
    """Linear scores of hashed words for each domain."""

    def __init__(self, domains: list[str], weights: np.ndarray, prior: np.ndarray):
        self.domains, self.weights, self.prior = domains, weights, prior

    def membership(self, text: Column) -> Column:
        """Struct of the text's ``tokens`` and ``chances`` (an array in the
        order of ``domains``)."""
        tables = [F.from_json(F.lit(json.dumps([round(float(w), 5) for w in own])), "array<double>")
                  for own in self.weights]

        def describe(found: Column) -> Column:
            size = F.size(found)
            scale = F.pow(F.greatest(size, F.lit(1)).cast("double"), F.lit(-LENGTH_POWER))
            odds = [self._sum(found, table) * scale + F.lit(float(prior))
                    for table, prior in zip(tables, self.prior)]
            return let(F.array(*odds), lambda o: let(F.transform(o, lambda x: F.exp(x - F.array_max(o))), lambda e: F.struct(
                size.cast("bigint").alias("tokens"),
                F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda s, y: s + y)).alias("chances"))))

        return let(_features(text), describe)

    @staticmethod
    def _sum(found: Column, table: Column) -> Column:
        return F.aggregate(found, F.lit(0.0), lambda s, f: s + table[f])


def fit_classifier(labelled: DataFrame, most: int = LABELLED_DOCUMENTS) -> DomainClassifier | None:
    """Naive Bayes over hashed words, from documents with doc_id, text and domain."""
    known = labelled.where("domain is not null")
    shares = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    if len(shares) < 2:
        return None
    domains = sorted(shares)
    share = F.create_map(*[F.lit(x) for domain in domains for x in (domain, most / shares[domain])])
    sample = known.where(chosen_by_hash(share[F.col("domain")], "doc_id"))
    counts = np.zeros((len(domains), FEATURES))
    seen = (sample.select("domain", F.explode(F.array_distinct(_features(F.col("text")))).alias("feature"))
            .groupBy("domain", "feature").count().collect())
    for row in seen:  # at most FEATURES for each domain
        counts[domains.index(row["domain"]), row["feature"]] = row["count"]
    rates = (counts + 1) / (counts.sum(axis=1, keepdims=True) + FEATURES)
    prior = np.log([shares[d] / sum(shares.values()) for d in domains])
    return DomainClassifier(domains, np.log(rates / rates.mean(axis=0)), prior)


def _dot(a: Column, b: list[float] | Column, size: int) -> Column:
    return sum((a[k] * b[k] for k in range(1, size)), a[0] * b[0])


def fit_rates(members: DataFrame, shares: list[float]) -> list[list[float]]:
    """Steps of the projected gradient, from rows with tokens and chances.

    A document's rate is replayed from these few numbers (see ``rate_of``), so
    no table of rates is kept between the rounds.
    """
    size, c, w = len(shares), F.col("chances"), F.col("tokens").cast("double")
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = members.agg(*[F.sum(w * c[i] * c[j]) for i, j in pairs], *[F.sum(w * c[i]) for i in range(size)]).first()
    if sums[0] is None or not min(sums[len(pairs):]) > 0:
        return []
    curve = np.zeros((size, size))
    for (i, j), value in zip(pairs, sums):
        curve[i, j] = curve[j, i] = value
    have, shares = np.array(sums[len(pairs):]), np.array(shares) / np.sum(shares)
    wanted = shares * np.max(have[shares > 0] / shares[shares > 0])
    # Errors are weighed by the inverse curvature, so that a full step suits all domains.
    weigh = np.linalg.pinv(curve + np.eye(size) * 1e-9 * np.trace(curve))
    steps: list[list[float]] = []
    for _ in range(MAX_ROUNDS):
        error = have - wanted
        if np.abs(error).max() <= TOLERANCE * wanted.sum():
            break
        steps.append((weigh @ error).tolist())
        row = members.agg(*[F.sum(w * rate_of(c, steps) * c[i]) for i in range(size)]).first()
        have = np.array(row)
    return steps


def rate_of(chances: Column, steps: list[list[float]]) -> Column:
    """The nonnegative rate of a document after the gradient steps."""
    if not steps:
        return F.lit(1.0)
    taken = F.from_json(F.lit(json.dumps(steps)), "array<array<double>>")
    return F.aggregate(taken, F.lit(1.0), lambda rate, step: F.greatest(
        F.lit(0.0), rate - _dot(chances, step, len(steps[0]))))


def copies_of(rate: Column, *key: Column | str) -> Column:
    """Whole copies of a document for its rate, on average the rate.

    Only rates just under 1 always give a copy: they come from slight doubts
    about a document's domain, which are no reason to drop it.
    """
    chance = F.pmod(F.xxhash64(*key), F.lit(1 << 20)) / float(1 << 20)
    return let(rate, lambda r: F.when(r.between(1 - SNAP, 1), 1).otherwise(F.floor(r + chance)).cast("int"))


def document_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """doc_id, tokens, chances by domain, rate and copies for every document.

    ``labelled``: documents with doc_id, text and domain. ``targets``: each
    domain's share of the tokens; domains that it leaves out get none.
    """
    classifier = fit_classifier(labelled)
    if classifier is None:
        return docs.select("doc_id", F.size(words(F.col("text"))).cast("bigint").alias("tokens"),
                           F.create_map().cast("map<string,double>").alias("chances"),
                           F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    members = materialize(docs.select("doc_id", classifier.membership(F.col("text")).alias("m")).select("doc_id", "m.*"))
    steps = fit_rates(members, [targets.get(d, 0.0) for d in classifier.domains])
    names = F.array(*[F.lit(d) for d in classifier.domains])
    return (members.withColumn("rate", rate_of(F.col("chances"), steps))
            .select("doc_id", "tokens", F.map_from_arrays(names, "chances").alias("chances"), "rate",
                    copies_of(F.col("rate"), "doc_id").alias("copies")))


def mix(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """``docs`` with each row as often as its rate says."""
    classifier = fit_classifier(labelled)
    if classifier is None:
        return docs
    member = classifier.membership(F.col("text"))
    members = materialize(docs.select(member.alias("m")).select("m.*"))
    steps = fit_rates(members, [targets.get(d, 0.0) for d in classifier.domains])
    copies = let(member["chances"], lambda c: copies_of(rate_of(c, steps), F.col("doc_id")))
    return (docs.select(F.struct(*docs.columns).alias("_row"), F.explode(F.array_repeat(F.lit(0), copies)))
            .select("_row.*"))

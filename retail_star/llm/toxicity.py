"""Toxicity scores by weak supervision.

Many voters look at a text: terms of a lexicon (words, or beginnings of
words) and a few patterns. The lexicon is mined from labelled documents: a
term belongs to it if toxic documents hold it far more often than chance
allows. A generative label model then estimates, from how the voters agree,
how accurate each one is and which ones only repeat each other, and turns
their votes into posterior labels. A linear classifier is trained on those,
and scores every whole text in Spark's own expressions.

Only the fitting is bounded: it takes about LABELLED_PER_CLASS labelled
documents of each class, chosen by a hash. Lexicon counts run in Spark.

Defined results: a null or empty text has no votes and gets the score of a
text without any. Without labelled documents no term is known and all scores
are equal and low. Repeated rows are scored each; columns beyond doc_id and
text are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_star.llm.text import chosen_by_hash, let
from retail_star.session import materialize

LABELLED_PER_CLASS = 6000
#: Beginnings of words that may become a term, in letters.
STEM_LENGTHS = range(4, 10)
#: Log-likelihood by which a term's counts must beat chance (about one in a
#: million), and the least share of toxic documents among those with it,
#: with both classes weighed equally.
MIN_EVIDENCE = 14.0
MIN_PRECISION = 0.9
#: Repeated marks, shouting and masked words.
PATTERNS = (r"[!?]{2,}", r"(?:\p{Lu}{2,} ){5}", r"\p{L}[*@$#]+\p{L}")
THRESHOLD = 0.7

LETTER = r"\p{L}\p{M}"


@dataclass
class ToxicityModel:
    """Terms (a trailing $ marks a whole word) and linear weights of votes."""

    terms: list[str]
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        votes = voter_votes(text, self.terms)
        weights = F.array(*[F.lit(float(w)) for w in self.weights])
        odds = F.aggregate(votes, F.lit(float(self.intercept)), lambda s, v: s + weights[v])
        return 1 / (1 + F.exp(-odds))


def one_of(terms: list[str]) -> str:
    """A pattern for the longest of ``terms`` that fits. Terms that start alike share
    that part of the pattern, so the number of terms hardly matters."""
    following: dict[str, list[str]] = {}
    for term in terms:
        following.setdefault(term[:1], []).append(term[1:])
    ends = [following.pop(end) and pattern for end, pattern in (("$", f"(?![{LETTER}])"), ("", "")) if end in following]
    options = [re.escape(first) + one_of(rest) for first, rest in sorted(following.items())] + ends
    return options[0] if len(options) == 1 else "(?:" + "|".join(options) + ")"


def voter_votes(text: Column, terms: list[str]) -> Column:
    """Numbers of the voters that a text sets off: terms, then patterns."""
    text = F.coalesce(text, F.lit(""))
    marks = [F.when(text.rlike(p), F.lit(len(terms) + i)) for i, p in enumerate(PATTERNS)]
    found = F.array_compact(F.array(*marks))
    if not terms:
        return found
    hits = F.array_distinct(F.regexp_extract_all(
        F.lower(text), F.lit(rf"(?<![{LETTER}]){one_of(terms)}"), F.lit(0)))
    known = F.array(*[F.lit(t.rstrip("$")) for t in terms])
    return F.concat(F.transform(hits, lambda h: (F.array_position(known, h) - 1).cast("int")), found)


def _training_rows(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """About ``most`` documents of each class (columns text, toxic), or all if
    there are fewer, one of each group of copies: texts count as copies if the
    smallest hash of their word pairs agrees, as it does for most texts with
    small changes.

    Texts stay where they are read: the labels meet one hash of each text, and
    the chosen ids, some 2 * ``most`` numbers, are sent to all texts.
    """
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{M}]+")
    pairs = let(words, lambda w: F.array_min(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1)))))
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    one = materialize(docs.select("doc_id", pairs.alias("key")).join(known, "doc_id")
                      .groupBy("key", "toxic").agg(F.min("doc_id").alias("doc_id")))
    shares = {r["toxic"]: most / r["count"] for r in one.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, shares.get(1, 1.0)).otherwise(shares.get(0, 1.0))
    chosen = one.where(chosen_by_hash(share, "doc_id")).select("doc_id", "toxic").distinct()
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def mine_terms(rows: DataFrame) -> list[str]:
    """Terms that mark toxic documents, each as specific as it can be without
    losing documents."""
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), rf"[^{LETTER}]+"))
    long = F.filter(words, lambda w: F.length(w) >= STEM_LENGTHS[0])
    stems = lambda w: F.concat(
        F.transform(F.sequence(F.lit(STEM_LENGTHS[0]), F.least(F.length(w), F.lit(STEM_LENGTHS[-1]))),
                    lambda n: F.substr(w, F.lit(1), n)), F.array(F.concat(w, F.lit("$"))))
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return []
    base = totals[1] / (totals[0] + totals[1])
    counts = (rows.select("toxic", F.explode(F.array_distinct(F.flatten(F.transform(long, stems)))).alias("term"))
              .groupBy("term").agg(F.sum("toxic").cast("double").alias("bad"), F.count("*").cast("double").alias("n")))
    clean = F.col("n") - F.col("bad")
    side = lambda x, chance: F.when(x > 0, x * F.log(x / (F.col("n") * chance))).otherwise(F.lit(0.0))
    rate_bad, rate_clean = F.col("bad") / totals[1], clean / totals[0]
    found = (counts.where((side(F.col("bad"), base) + side(clean, 1 - base) >= MIN_EVIDENCE)
                          & (rate_bad / (rate_bad + rate_clean) >= MIN_PRECISION))
             .select("term", "bad").collect())  # no more than the bounded sample has evidence for
    support = {r["term"]: r["bad"] for r in found}
    longer = {}
    for term in sorted(support):
        longer.setdefault(term[:-1], []).append(term)
    chosen: set[str] = set()
    for term in sorted(support, key=lambda t: (len(t.rstrip("$")), t.endswith("$"), t)):
        if any(term[:n] in chosen for n in range(STEM_LENGTHS[0], len(term) + 1)):
            continue
        while same := [t for t in longer.get(term, []) if support[t] >= 0.95 * support[term]]:
            term = same[0]
        chosen.add(term)
    return sorted(chosen)


def posterior_labels(votes: np.ndarray, toxic: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Chance that each row is toxic, from 0/1 votes (rows by voters).

    Expectation-maximisation over the unknown true label, started from the
    given labels. A missing vote says nothing by itself, but rows without any
    are a voter of their own. Where voters that are correlated beyond what the
    label explains vote together, they share their evidence.
    """
    votes = np.column_stack([votes, votes.sum(axis=1) == 0]).astype(float)
    chance = toxic.astype(float)
    for _ in range(rounds):
        n1, n0 = chance.sum(), (1 - chance).sum()
        rate1 = (votes.T @ chance + 0.05) / (n1 + 1)
        rate0 = (votes.T @ (1 - chance) + 0.05) / (n0 + 1)
        rest = votes - np.outer(chance, rate1) - np.outer(1 - chance, rate0)
        together = rest.T @ rest
        size = np.sqrt(np.maximum(np.diag(together), 1e-9))
        shared = np.clip(together / np.outer(size, size), 0, 1)
        np.fill_diagonal(shared, 0)
        evidence = votes * np.log(rate1 / rate0) / (1 + votes @ shared)
        odds = np.log((n1 + 1) / (n0 + 9)) + evidence.sum(axis=1)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def fit_linear(votes: np.ndarray, chance: np.ndarray, ridge: float = 0.05, steps: int = 25) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight
    is the intercept."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype(float)
    penalty = np.diag([ridge] * votes.shape[1] + [1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - p) - penalty @ weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 4.0 / max(np.abs(step).max(), 1e-9))
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED_PER_CLASS) -> ToxicityModel:
    """Fit terms, label model and classifier on documents (doc_id, text) with
    labels (doc_id, toxic: 0 or 1), about ``most`` of each class."""
    rows = materialize(_training_rows(docs, labels, most))
    terms = mine_terms(rows)
    cast = rows.select(voter_votes(F.col("text"), terms).alias("votes"), "toxic").collect()
    votes = np.zeros((len(cast), len(terms) + len(PATTERNS)))
    for i, row in enumerate(cast):
        votes[i, row["votes"]] = 1
    if not len(cast):
        return ToxicityModel(terms, np.zeros(len(terms) + len(PATTERNS)), -3.0)
    chance = posterior_labels(votes, np.array([row["toxic"] for row in cast]))
    weights = fit_linear(votes, chance)
    return ToxicityModel(terms, weights[:-1], weights[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score from 0 to 1, and predicted (1 from THRESHOLD on)."""
    return (docs.select("doc_id", model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))

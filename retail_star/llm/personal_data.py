"""Personal data: validated patterns, and boosted trees for what they miss.

Strict patterns with checks find e-mail and IP addresses, card and phone
numbers. Looser generators propose further, overlapping spans: numbers in
groups, spelt-out addresses, and secrets. Gradient-boosted trees judge these by
format and context. They learn from the proposals themselves. Positive examples
overlap a validated span, follow a word like "call" or "token", or are written
like a national phone number or a spelt-out address. Negative ones show
that they are something else, such as a date, a plain number or ordinary words.
Proposals without a sign either way are no examples, only judged: they may be
personal data in a format that no rule here knows. So the features leave out
the plus sign and the @ that validated spans have. A threshold for each
generator is calibrated on examples that the trees haven't seen.

Everything that touches texts is a column expression. The trees learn from all
different proposals of all texts. Spark counts them by features; there are few such
formats, since lengths from LONGEST on count as one.

Defined results: a null text counts as empty and stays null when redacted.
Repeated rows are searched each; other columns are left alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_star.llm.boosting import BoostedTrees, fit_trees
from retail_star.llm.text import let
from retail_star.session import materialize

# The patterns below start where a run of their characters starts, or where the
# last match ended, and never step back: that is what a plain leftmost
# search finds, in time linear in the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

NUMBER = r"(?<![0-9A-Za-z.])[(]?[0-9](?:[ ().\-/]{0,2}[0-9]){6,30}+(?![0-9A-Za-z])"
ADDRESS = (r"(?<![\w.+-])[\w.+-]{1,64}+(?: ?@ ?[\w-]{1,63}+(?: ?\. ?[\w-]{1,63}+)|"
           r" ?[(\[]at[)\]] ?[\w-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,63}+)| at [\w-]{1,63}+ dot [\w-]{1,63}+)")
SECRET = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+"

BASE_KINDS = ("email", "ip", "card", "phone")
PROPOSALS = {"number": NUMBER, "address": ADDRESS, "secret": SECRET}
#: A cheap sign without which a text can't hold a match.
SIGNS = {"email": "@", "ip": ".", "phone": "+"}
CONTEXT = 24
CONTEXT_WORDS = (r"(?i)\b(?:phone|tel|call|fax|mobile|cell)", r"(?i)mail|contact|write", r"(?i)card|visa|iban|account|ssn",
                 r"(?i)token|key|secret|password|passwd|auth")
#: Numbers grouped like dates or years, and like national phone numbers.
DATED = (r"^(?:(?:19|20)[0-9]{2}[ ./\-]{1,3}[0-9]{1,2}[ ./\-]{1,3}[0-9]{1,2}(?: [0-9]{1,2})*|"
         r"[0-9]{1,2}[ ./\-]{1,3}[0-9]{1,2}[ ./\-]{1,3}(?:19|20)[0-9]{2}|(?:(?:19|20)[0-9]{2}[ ./\-]{0,3}){2,})$")
NATIONAL = (r"^(?:\([0-9]{2,5}\)[0-9 .\-/]{5,14}|(?:1[ .\-])?[0-9]{3}[ .\-][0-9]{3}[ .\-][0-9]{4}|"
            r"0[0-9]{1,4}[ /\-](?:[ .\-/]?[0-9]){6,9})$")
#: Endings of host names that are no common words, and (at) or [dot].
HOST = r"(?i)(?:[^a-z](?:com|org|net|edu|gov|info|biz)$|[(\[](?:at|dot)[)\]])"
LONGEST = 64
MIN_PRECISION = 0.98

SPAN = "array<struct<start:int,end:int,match:string>>"


def find_all(text: Column, pattern: str) -> Column:
    """Spans (start, end, match) of all matches, in code points.

    What lies between the matches tells where they are.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = let(F.struct(hits.alias("hits"), F.split(text, pattern, -1).alias("gaps")), lambda p: F.aggregate(
        F.sequence(F.lit(0), F.size(p["hits"]) - 1),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found")),
        lambda s, i: let(s["at"] + F.length(p["gaps"][i]), lambda start: F.struct(
            (start + F.length(p["hits"][i])).alias("at"),
            F.concat(s["found"], F.array(F.struct(
                start.alias("start"), (start + F.length(p["hits"][i])).alias("end"),
                p["hits"][i].alias("match")))).cast(SPAN).alias("found"))))["found"])
    return F.when(text.rlike(pattern), parts).otherwise(F.array().cast(SPAN))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    digits = F.transform(F.split(F.reverse(_digits(match)), ""), lambda d, i: let(
        d.cast("int") * (1 + i % 2), lambda x: F.when(x > 9, x - 9).otherwise(x)))
    return F.aggregate(digits, F.lit(0), lambda s, d: s + F.coalesce(d, F.lit(0))) % 10 == 0


VALID = {
    "email": None,
    "ip": lambda s: F.forall(F.split(s["match"], r"\."), lambda x: F.length(F.regexp_replace(x, "^0+", "")).between(0, 3)
                             & (F.substring(F.concat(F.lit("000"), x), -3, 3) <= "255")),
    "card": lambda s: _luhn(s["match"]),
    "phone": lambda s: F.length(_digits(s["match"])).between(8, 15),
}


def validated_spans(text: Column) -> Column:
    """Struct of the validated spans of each base kind."""
    found = []
    for kind, pattern in zip(BASE_KINDS, (EMAIL, IP, CARD, PHONE)):
        spans = find_all(text, pattern)
        spans = F.filter(spans, VALID[kind]) if VALID[kind] else spans
        if kind in SIGNS:
            spans = F.when(F.contains(text, F.lit(SIGNS[kind])), spans).otherwise(F.array().cast(SPAN))
        found.append(spans.alias(kind))
    return F.struct(*found)


def _features(kind: int, text: Column, span: Column) -> Column:
    """Format and context of a proposal, as numbers."""
    match, start = span["match"], span["start"]
    before = F.substring(text, F.greatest(start - CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT)))
    count = lambda pattern: F.least(F.length(F.regexp_replace(match, pattern, "")), F.lit(LONGEST))
    return F.array(*[x.cast("double") for x in (
        F.lit(kind), count("^$"), count("[^0-9]"), count("[^A-Za-z]"), count("[0-9A-Za-z]"),
        F.least(F.size(F.split(match, "[^0-9A-Za-z]+")), F.lit(LONGEST)), match.rlike(r"^[0-9a-f]+$"),
        match.rlike(DATED), match.rlike(NATIONAL) | match.rlike(HOST), before.rlike(r"[=:\"'] ?$"), *[before.rlike(w) for w in CONTEXT_WORDS])])


def _label(kind: str, known: Column, features: Column) -> Column:
    """Whether a proposal is personal data, as far as its signs tell; else null."""
    digits, letters, parts, dated, written, assigned, phone, mail, card, secret = (
        features[i] for i in (2, 3, 5, 7, 8, 9, 10, 11, 12, 13))
    if kind == "secret":
        return known | (secret * assigned > 0)
    if kind == "address":
        return known | (written + mail > 0)
    return (F.when(known, True).when(dated > 0, False).when((written + card > 0) | ((phone > 0) & (digits <= 15)), True)
            .when((parts == 1) | (digits > 15), False))


def proposals(text: Column, base: Column) -> Column:
    """Proposed spans with kind, features and the label to learn from."""
    known = F.concat(*[base[kind] for kind in BASE_KINDS])

    def describe(number: int, kind: str, span: Column) -> Column:
        overlaps = F.exists(known, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return let(_features(number, text, span), lambda features: F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
            features.alias("features"), overlaps.alias("known"),
            _label(kind, overlaps, features).alias("label")))

    def propose(number: int, kind: str, pattern: str) -> Column:
        return F.transform(find_all(text, pattern), lambda span: describe(number, kind, span))

    return F.concat(*[propose(n, kind, pattern) for n, (kind, pattern) in enumerate(PROPOSALS.items())])


@dataclass
class PersonalDataModel:
    trees: BoostedTrees
    thresholds: dict[str, float]

    def accepts(self, proposal: Column) -> Column:
        limit = F.lit(2.0)
        for kind, threshold in self.thresholds.items():
            limit = F.when(proposal["kind"] == kind, F.lit(threshold)).otherwise(limit)
        return ~proposal["known"] & (self.trees.score(proposal["features"]) >= limit)


def fit_model(found: DataFrame) -> PersonalDataModel:
    """Fit trees and thresholds to all different proposals in column ``proposals``: the
    trees to two thirds, the thresholds to the rest."""
    each = found.select(F.explode("proposals").alias("p")).select("p.kind", "p.start", "p.features", "p.label").where("label is not null")
    key = ["kind", "start", "features", "label"]
    held = (F.pmod(F.xxhash64(*key), F.lit(3)) == 0).alias("held")
    formats = each.distinct().groupBy("kind", "features", "label", held).agg(F.count("*").alias("n")).collect()
    if not formats:
        return PersonalDataModel(BoostedTrees(), {})
    formats.sort(key=lambda row: (row["kind"], row["features"], row["label"], row["held"]))
    x, label = np.array([r["features"] for r in formats]), np.array([r["label"] for r in formats], float)
    kinds, held, n = (np.array([r[c] for r in formats]) for c in ("kind", "held", "n"))
    trees = fit_trees(x[~held], label[~held], n[~held])
    thresholds = {}
    for kind in PROPOSALS:
        own = held & (kinds == kind)
        chance, truth, weight = trees.chances(x[own]), label[own], n[own]
        for limit in np.unique(np.maximum(chance, 0.5)):
            above = chance >= limit
            if above.any() and np.average(truth[above], weights=weight[above]) >= MIN_PRECISION:
                thresholds[kind] = float(limit) - 1e-9
                break
    return PersonalDataModel(trees, thresholds)


def search(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` with the validated spans and proposals of each text."""
    text = F.coalesce("text", F.lit(""))
    return (docs.select(*keep, let(text, lambda t: let(validated_spans(t), lambda base: F.struct(
        base.alias("base"), proposals(t, base).alias("proposals")))).alias("_found"))
        .select(*keep, "_found.*"))


def all_spans(model: PersonalDataModel) -> Column:
    """Base spans by kind, then accepted proposals, as (kind, start, end)."""
    def of_kind(kind: str) -> Column:
        return F.transform(F.col("base")[kind], lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    added = F.transform(F.filter("proposals", model.accepts), lambda p: F.struct(
        p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    return F.concat(*[of_kind(kind) for kind in BASE_KINDS], added)


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the base spans by kind, and all spans."""
    found = materialize(search(docs, "doc_id"))
    return found.select("doc_id", "base", all_spans(fit_model(found)).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets."""
    model = fit_model(materialize(search(docs.select("text")).select("proposals")))
    row = F.struct(*docs.columns).alias("_row")
    found = search(docs.select(row, "text"), "_row").select("_row", all_spans(model).alias("spans"))
    text = F.col("_row.text")
    order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    state = "struct<at:int,parts:array<string>>"
    cut = F.aggregate(order, F.struct(F.lit(0), F.array().cast("array<string>")).cast(state), lambda s, x: F.when(
        x["start"] >= s["at"], F.struct(x["end"], F.concat(s["parts"], F.array(
            F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.concat(F.lit("["), x["kind"], F.lit("]"))))).cast(state))
        .otherwise(F.struct(F.greatest(s["at"], x["end"]), s["parts"]).cast(state)))
    clean = let(cut, lambda c: F.concat(F.array_join(c["parts"], ""), F.substring(text, c["at"] + 1, 2**31 - 1)))
    return found.withColumn("_text", F.when(F.size("spans") > 0, clean).otherwise(text)).select(
        *[F.col("_text").alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])

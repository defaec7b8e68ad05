"""Quality rules: fixed text rules, then robust multivariate outliers.

Each document gets five statistics of its words and lines, transformed so
that they are comparable over short and long texts. For every language and
source the minimum-covariance-determinant estimate finds the centre and
scatter of the most concentrated three quarters of the documents, which junk
cannot drag along. A document far from its group's centre, by Mahalanobis
distance, is rejected.

Defined results: a null or empty text has no words and fails the fixed rules.
A null language or source is a group of its own. Repeated rows are judged
one by one, and columns beyond doc_id, text, lang and source are ignored.
"""

from __future__ import annotations

from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_star.llm.text import WHITE_SPACE, let, window_hashes, words
from retail_star.session import materialize

#: Transformed statistics, each with the least spread it is given: a smaller
#: spread in a group of very uniform texts doesn't make small deviations odd.
STATISTICS = {
    "x_word_length": 0.06,
    "x_symbols": 0.05,
    "x_repeats": 0.25,
    "x_duplicate_lines": 0.15,
    "x_vocabulary": 0.025,
}
GROUP = ["lang_key", "source_key"]
#: Share of a group's documents that the estimate is fitted to.
CORE_SHARE = 0.75
#: Concentration steps from each start; the distances settle within a few.
STEPS = 3
#: A group's estimate counts as many documents of its whole language as this.
PRIOR_DOCUMENTS = 50.0
#: Chance that a document of a normal distribution is rejected.
REJECT_CHANCE = 1e-5

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30


def _covered_words(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs more than once."""
    order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        same = lambda x, j: x["h"].eqNullSafe(F.get(s, j)["h"])
        return F.sort_array(F.array_compact(F.transform(
            s, lambda x, j: F.when(same(x, j - 1) | same(x, j + 1), x["i"]))))

    def covered(starts: Column) -> Column:
        width = F.lit(REPEAT_WINDOW)
        steps = F.transform(starts, lambda x, j: F.least(
            width, F.coalesce(F.get(starts, j + 1) - x, width)))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, x: total + x)

    return let(order, lambda s: let(repeated(s), covered))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts of every text, ``base_failed`` and the transformed
    statistics to ``docs`` (columns doc_id, text, lang, source)."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def of_words(w: Column) -> Column:
        repeats = let(window_hashes(w, REPEAT_WINDOW), lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), _covered_words(h)).otherwise(F.lit(0)))
        return F.struct(F.size(w).cast("bigint").alias("n_words"),
                        repeats.cast("bigint").alias("n_repeat_words"),
                        F.size(F.array_distinct(w)).cast("bigint").alias("n_distinct_words"))

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        *[F.col(c) for c in docs.columns],
        let(words(text), of_words).alias("_words"),
        F.length(F.regexp_replace(text, WHITE_SPACE + "+", "")).cast("bigint").alias("_word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("_n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")
        .alias("_n_dup_lines"))
    n, repeats = F.col("_words.n_words"), F.col("_words.n_repeat_words")
    some, angle = F.greatest(n, F.lit(1)), lambda share: F.asin(F.sqrt(F.least(share, F.lit(1.0))))
    return counted.withColumn("_quality", F.struct(
        n.alias("n_words"), F.col("_word_chars").alias("word_chars"),
        F.col("_n_symbols").alias("n_symbols"), F.col("_n_dup_lines").alias("n_dup_lines"),
        repeats.alias("n_repeat_words"),
        ((n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n)).alias("base_failed"),
        F.log(F.greatest(F.col("_word_chars"), F.lit(1)) / some).alias("x_word_length"),
        angle(F.col("_n_symbols") / F.greatest(F.col("_word_chars"), F.lit(1))).alias("x_symbols"),
        angle(repeats / some).alias("x_repeats"),
        angle(F.col("_n_dup_lines") / some).alias("x_duplicate_lines"),
        (F.log(F.greatest(F.col("_words.n_distinct_words"), F.lit(1)))
         / F.log(F.greatest(n, F.lit(2)))).alias("x_vocabulary"),
        F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("lang_key"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source_key"),
    )).drop("_words", "_word_chars", "_n_symbols", "_n_dup_lines")


def _total(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, parts)


def _distance(xs: list[Column]) -> Column:
    """Squared Mahalanobis distance from ``centre`` under the Cholesky
    factor ``factor`` (rows of the lower triangle, one after another)."""
    solved: list[Column] = []
    for i, x in enumerate(xs):
        at = i * (i + 1) // 2
        rest = [F.col("factor")[at + j] * z for j, z in enumerate(solved)]
        solved.append((x - F.col("centre")[i] - (_total(rest) if rest else 0.0))
                      / F.col("factor")[at + i])
    return _total([z * z for z in solved])


def _estimates(sums: DataFrame, by: list[str]) -> DataFrame:
    """Centre and factored scatter of each group from its sums.

    The sums of the whole language, over its documents, join each group's as
    a prior worth PRIOR_DOCUMENTS, and those of all languages join the
    language's, so that small groups have a full-rank scatter.
    """
    p, outer = len(STATISTICS), [c for c in by if c not in GROUP]
    names = ["n", *[f"s{i}" for i in range(p)], *[f"q{i}_{j}" for i in range(p) for j in range(i + 1)]]

    def pooled(keys: list[str], prior: dict[str, Column] | None) -> dict[str, Column]:
        over = Window.partitionBy(*keys) if keys != by else None
        own = {c: F.sum(c).over(over) if over is not None else F.col(c) for c in names}
        if prior is None:
            return {c: own[c] / own["n"] for c in names}
        return {c: (own[c] + PRIOR_DOCUMENTS * prior[c]) / (own["n"] + PRIOR_DOCUMENTS) for c in names}

    frame = sums
    prior = None
    for level, keys in enumerate([outer, [*outer, GROUP[0]], by]):
        means = pooled(keys, prior)
        frame = frame.withColumns({f"m{level}_{c}": v for c, v in means.items()})
        prior = {c: F.col(f"m{level}_{c}") for c in names}
    mean = [prior[f"s{i}"] for i in range(p)]
    floors = list(STATISTICS.values())
    cells: dict[tuple[int, int], str] = {}
    for i in range(p):
        for j in range(i + 1):
            value = prior[f"q{i}_{j}"] - mean[i] * mean[j] + (floors[i] ** 2 if i == j else 0.0)
            done = [F.col(cells[i, k]) * F.col(cells[j, k]) for k in range(j)]
            value = value - _total(done) if done else value
            cells[i, j] = f"l{i}_{j}"
            frame = frame.withColumn(cells[i, j], F.sqrt(F.greatest(value, F.lit(floors[i] ** 2 / 4)))
                                     if i == j else value / F.col(cells[j, j]))
    return frame.select(
        *by, F.array(*mean).alias("centre"), F.array(*[F.col(c) for c in cells.values()]).alias("factor"),
        _total([F.log(F.col(cells[i, i])) for i in range(p)]).alias("log_det"))


def fit_groups(statistics: DataFrame) -> DataFrame:
    """Robust centre and scatter per language and source.

    ``statistics`` holds the group keys and transformed statistics of the
    documents that pass the fixed rules. Two starts (the documents nearest
    the medians by sum and by largest deviation) each take STEPS
    concentration steps: fit the nearest CORE_SHARE, measure all again. The
    start with the smaller determinant wins. All work on documents is
    grouped sums and quantiles; only one row per group is ever joined back.
    """
    xs = [F.col(c) for c in STATISTICS]
    p = len(xs)
    # Written, the one-row-per-group tables have a known size, and join without
    # moving the documents wherever they are small.
    middles = materialize(statistics.groupBy(*GROUP).agg(
        *[F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000)).alias(f"m_{c}")
          for c, x in zip(STATISTICS, xs)]))
    off = [F.abs(F.col(c) - F.col(f"m_{c}")[1])
           / F.greatest((F.col(f"m_{c}")[2] - F.col(f"m_{c}")[0]) / 1.349, F.lit(floor))
           for c, floor in STATISTICS.items()]
    by = ["start", *GROUP]
    measured = (statistics.join(middles, GROUP)
                .select(*GROUP, *STATISTICS, F.posexplode(F.array(
                    _total([d * d for d in off]), F.greatest(*off))).alias("start", "d")))
    pairs = [(i, j) for i in range(p) for j in range(i + 1)]
    for _ in range(STEPS):
        cut = materialize(measured.groupBy(*by).agg(
            F.percentile_approx("d", F.lit(CORE_SHARE), F.lit(1000)).alias("cut")))
        sums = (measured.join(cut, by).where(F.col("d") <= F.col("cut")).groupBy(*by).agg(
            F.count("*").cast("double").alias("n"),
            *[F.sum(x).alias(f"s{i}") for i, x in enumerate(xs)],
            *[F.sum(xs[i] * xs[j]).alias(f"q{i}_{j}") for i, j in pairs]))
        found = materialize(_estimates(materialize(sums), by))
        starts = statistics.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
        measured = starts.join(found, by).select(*by, *STATISTICS, _distance(xs).alias("d"))
    best = materialize(found.groupBy(*GROUP).agg(
        F.min_by(F.struct("centre", "factor"), F.struct("log_det", "start")).alias("best"))
        .select(*GROUP, "best.*"))
    spread = (statistics.join(best, GROUP).groupBy(*GROUP)
              .agg(F.percentile_approx(_distance(xs), F.lit(0.5), F.lit(1000)).alias("middle")))
    # The fitted core understates the spread of all; its median distance tells by how much.
    return materialize(best.join(spread, GROUP).select(
        *GROUP, "centre", "factor",
        F.greatest(F.lit(1.0), F.col("middle") / chi_square(0.5, p)).alias("scale")))


def chi_square(chance: float, freedom: int) -> float:
    """Quantile of the chi-square distribution (Wilson-Hilferty)."""
    part = 2 / (9 * freedom)
    return freedom * (1 - part + NormalDist().inv_cdf(chance) * part ** 0.5) ** 3


def judge(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``distance`` and ``kept`` to rows with the statistics columns."""
    limit = chi_square(1 - REJECT_CHANCE, len(STATISTICS))
    # One condition, so that Spark doesn't compute the text's statistics a
    # second time to filter by a part of it first.
    odd = F.coalesce(F.when(F.col("base_failed"), F.lit(float("inf"))).otherwise(F.col("distance")), F.lit(0.0))
    return (rows.join(groups, GROUP, "left")
            .withColumn("distance", _distance([F.col(c) for c in STATISTICS]) / F.col("scale"))
            .withColumn("kept", odd <= limit)
            .drop("centre", "factor", "scale"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, kept and the
    distance from its group's centre."""
    chosen = docs.select("doc_id", "text", "lang", "source")
    rows = materialize(with_statistics(chosen).select("doc_id", "_quality.*"))
    groups = fit_groups(rows.where(~F.col("base_failed")).select(*GROUP, *STATISTICS))
    return judge(rows, groups).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, all columns as they were.

    The statistics are computed once to fit the groups and again to judge, so
    no text is shuffled or copied.
    """
    rows = materialize(with_statistics(docs.select("text", "lang", "source")).select("_quality.*"))
    groups = fit_groups(rows.where(~F.col("base_failed")).select(*GROUP, *STATISTICS))
    judged = with_statistics(docs.select(F.struct(*docs.columns).alias("_row"), "text", "lang", "source"))
    return judge(judged.select("_row", "_quality.*"), groups).where("kept").select("_row.*")

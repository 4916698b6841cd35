"""Quality rules that reject outliers among documents of one language and source.

Each document becomes a vector of variance-stabilised statistics.  For every group of
documents a minimum-covariance-determinant estimate finds the centre and spread of its
tightest half and more, so the junk being looked for does not widen the estimate, and
documents far from the centre in Mahalanobis distance are rejected.  Everything runs as
DataFrame expressions and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import small, written
from ridelake.llm.text_statistics import with_text_statistics

#: Statistics judged together, and the spread below which differences do not matter.
#: Square roots of shares and logarithms have about the same spread at every level.
VECTOR = {
    "symbols": ("sqrt(try_divide(n_symbols, word_chars))", 0.05),
    "upper": ("sqrt(try_divide(n_upper, word_chars))", 0.08),
    "marks": ("sqrt(try_divide(n_marks, n_words))", 0.08),
    "length": ("ln(try_divide(word_chars, n_words))", 0.12),
    "repeats": ("sqrt(try_divide(n_repeat_words, n_words))", 0.12),
}


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Documents too short or too repetitive to be judged further."""
    return (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )


def _sum(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms, F.lit(0.0))


def _estimate(members: DataFrame, names: list[str], floors: list[float]) -> DataFrame:
    """Mean vector and inverse Cholesky factor of each group's members.

    The covariance gets ``floors`` squared added to its diagonal, so it can be inverted
    even where a statistic never varies.  ``inverse`` holds the lower triangle of the
    factor's inverse row by row: the squared length of its product with a deviation is
    the Mahalanobis distance.  ``spread`` is the logarithm of the covariance determinant.
    """
    size = len(names)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    sums = members.groupBy("group").agg(
        *(F.avg(name).alias(f"m{i}") for i, name in enumerate(names)),
        *(F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in pairs),
    )
    # Each entry of the factor uses earlier ones; a step per row keeps expressions small.
    for i in range(size):
        for j in range(i + 1):
            rest = F.col(f"c{i}_{j}") - _sum([F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)])
            entry = F.sqrt(rest + floors[i] ** 2) if i == j else rest / F.col(f"l{j}_{j}")
            sums = sums.withColumn(f"l{i}_{j}", entry)
    for i in range(size):
        for j in range(i, -1, -1):
            entry = (
                1 / F.col(f"l{i}_{i}")
                if i == j
                else -_sum([F.col(f"l{i}_{k}") * F.col(f"v{k}_{j}") for k in range(j, i)]) / F.col(f"l{i}_{i}")
            )
            sums = sums.withColumn(f"v{i}_{j}", entry)
    return sums.select(
        "group",
        F.array(*(f"m{i}" for i in range(size))).alias("centre"),
        F.array(*(f"v{i}_{j}" for i, j in pairs)).alias("inverse"),
        (2 * _sum([F.log(f"l{i}_{i}") for i in range(size)])).alias("spread"),
    )


def _distance(names: list[str], fit: str = "") -> Column:
    """Squared Mahalanobis distance of a row from its group's centre."""
    inverse, centre = F.col(f"{fit}inverse"), F.col(f"{fit}centre")
    at, rows = 0, []
    for i in range(len(names)):
        rows.append(_sum([inverse[at + j] * (F.col(names[j]) - centre[j]) for j in range(i + 1)]))
        at += i + 1
    return _sum([row * row for row in rows])


def _groups(judged: DataFrame, min_group: int) -> DataFrame:
    """Group that judges the documents of each (lang, source): (member, group).

    A group is the member itself, or its language or everyone where it is too small.
    """
    sizes = judged.groupBy("member").count().withColumn("lang", F.struct("member.lang"))
    languages = sizes.groupBy("lang").agg(F.sum("count").alias("in_lang"))
    level = F.when(F.col("count") >= min_group, 2).when(F.col("in_lang") >= min_group, 1).otherwise(0)
    return (
        sizes.join(languages, "lang")
        .withColumn("level", level)
        .select(
            "member",
            F.struct(
                "level",
                F.when(F.col("level") > 0, F.col("member.lang")).alias("lang"),
                F.when(F.col("level") > 1, F.col("member.source")).alias("source"),
            ).alias("group"),
        )
    )


def _nearest(vectors: DataFrame, distance: Column, share: float) -> DataFrame:
    """The ``share`` of each group's vectors with the smallest distance."""
    measured = vectors.withColumn("distance", distance)
    limits = measured.groupBy("group").agg(F.percentile_approx("distance", share, 10_000).alias("limit"))
    return measured.join(small(written(limits, "outlier-limits")), "group").where("distance <= limit")


def _robust_estimates(vectors: DataFrame, core_share: float, tolerance: float) -> DataFrame:
    """Minimum-covariance-determinant estimate of every group: (group, centre, inverse, scale)."""
    names, floors = list(VECTOR), [floor for _, floor in VECTOR.values()]
    medians = vectors.groupBy("group").agg(*(F.percentile_approx(n, 0.5).alias(f"mid_{n}") for n in names))
    offset = _sum([((F.col(n) - F.col(f"mid_{n}")) / floor) ** 2 for n, floor in zip(names, floors, strict=True)])
    medians = small(written(medians, "outlier-medians"))
    core = _nearest(vectors.join(medians, "group"), offset, core_share)
    fit = written(_estimate(core, names, floors), "outlier-fit")
    while True:
        core = _nearest(vectors.join(small(fit), "group"), _distance(names), core_share)
        refit = written(_estimate(core, names, floors), "outlier-fit")
        change = fit.select("group", F.col("spread").alias("before")).join(refit, "group")
        narrower = change.where(F.col("before") - F.col("spread") > tolerance).limit(1).count()
        fit = refit
        if not narrower:
            break
    # The nearest documents understate the spread: widen it until the median distance is
    # that of a normal distribution (Wilson and Hilferty's approximation).
    size = len(names)
    usual = size * (1 - 2 / (9 * size)) ** 3
    middle = vectors.join(small(fit), "group").groupBy("group").agg(F.percentile_approx(_distance(names), 0.5).alias("middle"))
    return fit.join(middle.select("group", F.greatest(F.col("middle") / usual, F.lit(1.0)).alias("scale")), "group")


def judge_documents(
    docs: DataFrame,
    cutoff: float = 25.7,
    core_share: float = 0.75,
    min_group: int = 5 * len(VECTOR),
    tolerance: float = 0.02,
) -> DataFrame:
    """``docs`` with text statistics, base_failed, distance and kept.

    Needs text, lang and source; the other columns pass through, unless they have the
    name of a result.  Documents of fewer than 50 words, or with more than half of their
    words in repeated 3-word windows, fail the base rules and have no distance.  The rest
    is judged within its language and source: kept is false where the squared Mahalanobis
    distance from the robust centre exceeds ``cutoff``, which one in 10,000 documents would do
    if the statistics were normal.  Null languages and sources are
    groups like any other; groups of fewer than ``min_group`` documents, by default five
    for each statistic, are too small for an estimate of their own and are judged with
    their language, or with all documents of such languages.

    The estimate starts from each group's medians and refits to the ``core_share`` of
    documents nearest to the last fit until no group's log determinant falls by more than
    ``tolerance``.
    """
    results = ("base_failed", "distance", "kept")
    source = docs.select(*(c for c in docs.columns if c.lower() not in results))
    counted = written(with_text_statistics(source).withColumn("base_failed", base_failed()), "text-statistics")
    member = F.struct("lang", "source").alias("member")
    vector = [F.expr(expression).alias(name) for name, (expression, _) in VECTOR.items()]
    judged = counted.where("NOT base_failed").select(member, *vector)
    groups = written(_groups(judged, min_group), "outlier-groups")
    vectors = written(judged.join(small(groups), "member").drop("member"), "outlier-vectors")
    fits = written(
        groups.join(_robust_estimates(vectors, core_share, tolerance), "group").select(
            "member", F.struct("centre", "inverse", "scale").alias("fit")
        ),
        "outlier-estimates",
    )
    held = counted.select(F.struct(*counted.columns).alias("row"), member, F.struct(*vector).alias("vector"))
    distance = _distance([f"vector.{name}" for name in VECTOR], "fit.") / F.col("fit.scale")
    return (
        held.join(small(fits), "member", "left")
        .withColumn("distance", F.when(~F.col("row.base_failed"), distance))
        .select("row.*", "distance", F.coalesce(F.col("distance") <= cutoff, F.lit(False)).alias("kept"))
    )


def keep_regular_documents(docs: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with the columns of ``docs``."""
    used = ["text", "lang", "source"]
    rest = F.struct(F.lit(0), *(c for c in docs.columns if c not in used)).alias("rest")
    kept = judge_documents(docs.select(*used, rest)).where("kept")
    return kept.select(*(F.col(c) if c in used else F.col("rest").getField(c).alias(c) for c in docs.columns))

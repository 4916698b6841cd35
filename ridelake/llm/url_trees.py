"""URL filter: host and path rules, and gradient-boosted trees where no rule fits.

URLs that a rule decides are labelled examples.  Trees learn from their lexical features
what allowed and blocked URLs look like and judge the rest.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ridelake.llm.common import small, written
from ridelake.session import ship_package

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


#: Features that the trees split on.
FEATURES = ("length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "suffix", "domain")

#: Everything after the first ``://``: host, path, and what follows the path.
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` with host (A-Z lower-cased) and path; both are empty for a null url or one without ``://``."""
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER),
            "path": F.regexp_extract(url, _PARTS, 2),
        }
    )


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path, such as ``example.com/en/``) that fits host and path, or null.

    A rule fits its host and every subdomain, on paths that start with the rule's.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        host, slash, path = rule.partition("/")
        below = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fits = F.when(below & F.col("path").startswith(slash + path), rule).otherwise(fits)
    return fits


def lexical_features(url: str, host: str, path: str) -> list[float]:
    """``FEATURES`` of one URL, without the last two."""
    size = max(len(url), 1)
    entropy = -sum(n / size * math.log2(n / size) for n in Counter(url).values())
    query = url.partition("#")[0].partition("?")[2]
    return [
        float(len(url)),
        float(len(host)),
        float(sum(map(bool, path.split("/")))),
        sum(map(str.isdigit, url)) / size,
        entropy,
        float(sum(map(bool, re.split("[&;]", query)))),
        float(host.count("-")),
    ]


#: Ends of a host whose share of blocked examples is a feature: how many labels each has.
_ENDS = {"suffix": 1, "domain": 2}


def _host_end(labels: int) -> Column:
    """The last labels of a host."""
    return F.substring_index("host", ".", -labels)


def _half() -> Column:
    """One of two halves of all URLs; equal URLs share it."""
    return F.pmod(F.xxhash64("url"), F.lit(2)) == 0


def count_blocked(examples: DataFrame) -> DataFrame:
    """Examples and blocked ones by end of host, in total and in the first half: (end, n, blocked, half_n, half_blocked)."""
    ends = F.explode(F.array_distinct(F.array(*(_host_end(labels) for labels in _ENDS.values())))).alias("end")
    label, first = F.col("label"), F.col("first")
    return (
        examples.select(ends, "label", _half().alias("first"))
        .groupBy("end")
        .agg(
            F.count("*").alias("n"),
            F.sum(label).alias("blocked"),
            F.count_if(first).alias("half_n"),
            F.sum(F.when(first, label).otherwise(0.0)).alias("half_blocked"),
        )
    )


def _with_features(urls: DataFrame, counts: DataFrame, usual: float, fitting: bool = False) -> DataFrame:
    """``urls`` (with url, host and path) with a vector of lexical features.

    While ``fitting``, an example's shares come from the half of the examples it is not in, so
    that they cannot give its own label away.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            parts = zip(*(row.field(name).to_pylist() for name in ("url", "host", "path")), strict=True)
            values = [lexical_features(url or "", host, path) for url, host, path in parts]
            yield pa.RecordBatch.from_arrays([row, pa.array(values, pa.list_(pa.float64()))], ["row", "values"])

    rows = urls.select(F.struct(*urls.columns).alias("row"))
    schema = StructType([*rows.schema, StructField("values", ArrayType(DoubleType()))])
    found = rows.mapInArrow(measured, schema).select("row.*", "values")
    for name, labels in _ENDS.items():
        n, blocked = F.col("n"), F.col("blocked")
        if fitting:
            n = F.when(_half(), n - F.col("half_n")).otherwise(F.col("half_n"))
            blocked = F.when(_half(), blocked - F.col("half_blocked")).otherwise(F.col("half_blocked"))
        # Ten examples' worth of the usual share keep rare ends near it.
        share = F.coalesce((blocked + 10 * usual) / (n + 10), F.lit(usual)).alias(name)
        known = found.withColumn("end", _host_end(labels)).join(counts, "end", "left")
        found = known.select(*found.columns, share)
    return found.select(*urls.columns, array_to_vector(F.concat("values", F.array(*_ENDS))).alias("features"))


def filter_urls(
    pages: DataFrame, rules: dict[str, str], training_urls: int = 20_000, trees: int = 20, depth: int = 4
) -> DataFrame:
    """Verdict on every page's url: (page_id, host, path, rule, verdict).

    ``rules`` maps a host and path to ``allow`` or ``block``.  The longest rule that fits
    decides; elsewhere, trees trained on the URLs that rules decide.  They see at most about
    ``training_urls`` distinct URLs, picked by a hash; the shares of blocked URLs by suffix and
    domain are counted over all of them.  Null urls are judged as empty ones.
    When the rules decide no URL, or all alike, there is nothing to learn and the rest gets
    the one verdict seen, or ``allow``.  Other columns of ``pages`` are ignored.
    """
    ship_package(pages.sparkSession)
    known = longest_rule(rules)
    decided = F.element_at(F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)), F.col("rule"))
    urls = with_host_and_path(pages.select("page_id", "url")).withColumn("rule", known)
    urls = urls.withColumn("decided", decided if rules else F.lit(None).cast("string"))

    is_blocked = (F.col("decided") == "block").cast("double").alias("label")
    examples = urls.where("decided IS NOT NULL").select("url", "host", "path", is_blocked)
    labelled = examples.distinct()
    share = min(1.0, training_urls / max(labelled.count(), 1))
    sample = written(labelled.where(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < share * (1 << 20)), "url-examples")

    seen = {row["label"] for row in sample.select("label").distinct().collect()}
    if len(seen) < 2:
        learned = urls.withColumn("learned", F.lit("block" if seen == {1.0} else "allow"))
    else:
        usual = sample.agg(F.avg("label")).first()[0]
        counts = small(written(count_blocked(examples), "url-host-ends"))
        # Both verdicts weigh the same, however many examples the rules give of each.
        weight = F.when(F.col("label") == 1, 0.5 / usual).otherwise(0.5 / (1 - usual)).alias("weight")
        trainer = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, weightCol="weight")
        model = trainer.fit(_with_features(sample, counts, usual, fitting=True).select("features", "label", weight))
        judged = model.transform(_with_features(urls, counts, usual))
        learned = judged.withColumn("learned", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return learned.select("page_id", "host", "path", "rule", F.coalesce("decided", "learned").alias("verdict"))

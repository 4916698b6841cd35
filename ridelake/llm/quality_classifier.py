"""Document quality scores from labelled examples.

Random Fourier features of a document's surface statistics approximate a Gaussian
kernel, so a linear fit on them is a kernel regression.  Each partition sums its part of
the normal equations, Spark adds the parts, and the ridge solution has the size of the
features, whatever the number of documents.  Isotonic regression then turns raw scores
into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import written
from ridelake.llm.text_statistics import with_text_statistics
from ridelake.session import ship_package

#: Inputs of the score.  Ratios with a count of zero below them are zero.
FEATURES = {
    "words": "ln(1 + n_words)",
    "symbols": "sqrt(try_divide(n_symbols, word_chars))",
    "upper": "sqrt(try_divide(n_upper, word_chars))",
    "marks": "sqrt(try_divide(n_marks, n_words))",
    "length": "ln(try_divide(word_chars, n_words))",
    "repeats": "sqrt(try_divide(n_repeat_words, n_words))",
    "lines": "sqrt(try_divide(n_dup_lines, n_lines))",
    "line_words": "ln(try_divide(n_words, n_lines))",
}


@dataclass
class QualityModel:
    """Scaling, random frequencies, ridge weights and calibration steps."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray = field(default_factory=lambda: np.zeros(1))
    calibrated: np.ndarray = field(default_factory=lambda: np.full(1, 0.5))

    def features(self, batch: pa.RecordBatch) -> np.ndarray:
        values = np.column_stack([batch.column(name).to_numpy(zero_copy_only=False) for name in FEATURES])
        # Far outliers would only add noise to the cosines.
        scaled = np.clip((values - self.centre) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(values))])

    def raw_scores(self, batch: pa.RecordBatch) -> np.ndarray:
        return self.features(batch) @ self.weights if self.weights is not None else np.zeros(batch.num_rows)

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.interp(self.raw_scores(batch), self.raw, self.calibrated)


def _inputs(docs: DataFrame) -> DataFrame:
    return with_text_statistics(docs).select(
        "doc_id", *(F.coalesce(F.expr(value), F.lit(0.0)).alias(name) for name, value in FEATURES.items())
    )


def _normal_equations(model: QualityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = len(model.phases) + 1
    total = np.zeros((size, size + 1))
    for batch in batches:
        features = model.features(batch)
        total += features.T @ np.column_stack([features, batch.column("label").to_numpy(zero_copy_only=False)])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])


def _rising_steps(bins: list[tuple[float, int, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of (raw score, rows, label sum) in rising order of score."""
    pools: list[list[float]] = []
    for raw, rows, labels in bins:
        pools.append([raw, raw, rows, labels])
        while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
            _, high, rows_above, labels_above = pools.pop()
            pools[-1][1] = high
            pools[-1][2] += rows_above
            pools[-1][3] += labels_above
    ends = np.array([end for pool in pools for end in pool[:2]])
    return ends, np.repeat([pool[3] / pool[2] for pool in pools], 2)


def fit_quality_model(examples: DataFrame, features: int = 200, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit on rows of ``FEATURES`` and a ``label`` between 0 and 1.

    Without any example the model scores everything 0.5.
    """
    stats = examples.agg(
        F.count("*"), *(f(name) for name in FEATURES for f in (F.avg, F.stddev_pop))
    ).first()
    random = np.random.default_rng(seed)
    dimensions = len(FEATURES)
    # A kernel as wide as the typical distance between two scaled vectors.
    frequencies = random.normal(size=(dimensions, features)) / np.sqrt(dimensions)
    phases = random.uniform(0, 2 * np.pi, features)
    centre, scale = (np.array([value or 0.0 for value in stats[first::2]]) for first in (1, 2))
    model = QualityModel(centre, np.maximum(scale, 1e-3), frequencies, phases)
    rows = stats[0]
    if not rows:
        return model
    sums = examples.mapInArrow(lambda batches: _normal_equations(model, batches), "cell bigint, value double")
    cells = np.zeros((features + 1) * (features + 2))
    for cell, value in sums.groupBy("cell").agg(F.sum("value")).collect():
        cells[cell] = value
    table = cells.reshape(features + 1, features + 2)
    model.weights = np.linalg.solve(table[:, :-1] + ridge * rows * np.eye(features + 1) / features, table[:, -1])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.round(model.raw_scores(batch), 3)), batch.column("label")], ["raw", "label"]
            )

    bins = examples.mapInArrow(scored, "raw double, label double").groupBy("raw").agg(F.count("*"), F.sum("label"))
    model.raw, model.calibrated = _rising_steps(sorted(map(tuple, bins.collect())))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, features: int = 200) -> DataFrame:
    """Quality score of every document: (doc_id, score, predicted).

    ``docs`` needs doc_id and text, ``labels`` doc_id and a quality between 0 and 1; other
    columns are ignored.  Only the text decides a score.  Several labels of one document
    count as their mean, and null labels not at all.  Empty and null texts are scored
    like others, by statistics of zero.  predicted is 1 from ``threshold`` on, else 0.
    """
    ship_package(docs.sparkSession)
    inputs = written(_inputs(docs), "quality-inputs")
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    model = fit_quality_model(written(inputs.join(known, "doc_id"), "quality-examples"), features)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.clip(model.scores(batch), 0, 1))], ["doc_id", "score"]
            )

    return inputs.mapInArrow(scored, "doc_id bigint, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )

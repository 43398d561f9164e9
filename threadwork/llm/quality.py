"""Quality classifier: kernel ridge regression on text statistics, calibrated.

Random Fourier features turn a text's statistics into a vector whose products
approximate a Gaussian kernel. Each partition sums its share of the normal
equations, so fitting moves one small matrix per partition. The ridge scores
are then made probabilities by isotonic regression on rows kept out of the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadwork.llm.labels import labelled_sample
from threadwork.llm.textstats import NAMES, text_statistics
from threadwork.session import materialize

FEATURES = 384
FIT_PARTITIONS = 16
#: Rows whose features are held at once; a row takes 3 KB, several times over.
SCORED_ROWS = 1024


@dataclass
class QualityModel:
    """Everything needed to score a text; a few hundred kilobytes."""
    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.centre) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        raw = np.zeros(len(stats))
        for at in range(0, len(stats), SCORED_ROWS):
            raw[at:at + SCORED_ROWS] = self.features(stats[at:at + SCORED_ROWS]) @ self.weights
        return np.clip(np.interp(raw, self.knots, self.levels), 0.0, 1.0)


def _pool(ones: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Merge steps that are not above the one before them; rows of (ones, size, sum of ``at``)."""
    steps: list[list[float]] = []
    for step in zip(ones.tolist(), sizes.tolist(), at.tolist()):
        steps.append(list(step))
        while len(steps) > 1 and steps[-2][0] / steps[-2][1] >= steps[-1][0] / steps[-1][1]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    return np.array(steps)


def isotonic_steps(raw: np.ndarray, label: np.ndarray, prior: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Rising step levels for the labels in order of ``raw``, and each step's mean raw score.

    Without ``prior`` they are the non-decreasing levels closest to the labels.
    With it, each step also counts that many labels of the overall rate, so
    that no step is certain. Steps that then no longer rise are merged again.
    """
    order = np.argsort(raw, kind="stable")
    ones, sizes, at = _pool(label[order], np.ones(len(raw)), raw[order]).T
    # The place of a step does not depend on the prior.
    ones, weight, at = _pool(ones + prior * label.mean(), sizes + prior, at / sizes * (sizes + prior)).T
    return at / weight, ones / weight


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000,
                bandwidth: float = 4.0, ridge: float = 1e-4, seed: int = 11) -> QualityModel:
    """Fit on at most about ``sample_rows`` labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (0 or 1). Rows
    without id or label are left out. A fifth of the sample calibrates. An
    empty ``docs`` gives a model that scores everything 0.5; documents without
    any label are an error.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = text_statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(stats), pa.list_(pa.float64())), batch.column(2)],
                ["doc_id", "stats", "label"])

    rows = materialize(labelled_sample(docs, labels, sample_rows).mapInArrow(
        measure, "doc_id bigint, stats array<double>, label int"), "quality-sample")
    moments = rows.select(*[F.avg(F.col("stats")[i]) for i in range(len(NAMES))],
                          *[F.stddev_pop(F.col("stats")[i]) for i in range(len(NAMES))]).first()
    if moments[0] is None:
        if not docs.isEmpty():
            raise ValueError("no document has a label to learn from")
        none = np.zeros(len(NAMES))
        return QualityModel(none, none + 1, np.zeros((len(NAMES), 1)), np.zeros(1), np.zeros(2), np.zeros(1),
                            np.full(1, 0.5))
    moments = np.array(moments, dtype=float)
    scale = moments[len(NAMES):]
    rng = np.random.default_rng(seed)
    model = QualityModel(
        centre=moments[:len(NAMES)], scale=np.where(scale > 1e-9, scale, 1.0),
        directions=rng.standard_normal((len(NAMES), FEATURES)) / bandwidth,
        phases=rng.uniform(0, 2 * np.pi, FEATURES), weights=np.zeros(FEATURES + 1),
        knots=np.zeros(1), levels=np.zeros(1))
    fifth = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(5)) == 0
    size = FEATURES + 2

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = model.features(np.array(batch.column("stats").to_pylist()).reshape(-1, len(NAMES)))
            both = np.hstack([x, batch.column("label").to_numpy()[:, None].astype(float)])
            total += both.T @ both
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    # The sample is bounded, and so is the number of partial sums.
    parts = rows.where(~fifth).coalesce(FIT_PARTITIONS).mapInArrow(add_up, "sums binary").collect()
    sums = sum(np.frombuffer(r["sums"]).reshape(size, size) for r in parts)
    n = max(float(sums[-2, -2]), 1.0)
    model.weights = np.linalg.solve(sums[:-1, :-1] / n + ridge * np.eye(size - 1), sums[:-1, -1] / n)
    kept = rows.where(fifth).select("stats", "label").toPandas()
    if len(kept) == 0:
        kept = rows.select("stats", "label").toPandas()
    raw = model.features(np.stack(kept["stats"])) @ model.weights
    model.knots, model.levels = isotonic_steps(raw, kept["label"].to_numpy(dtype=float))
    return model


def score_quality(docs: DataFrame, model: QualityModel, name: str = "score",
                  text_column: str | Column = "text") -> DataFrame:
    """Add the probability that a document is of good quality.

    Whole texts are measured. Null and empty texts get the score of an empty
    text. A column called ``name`` is replaced. Repeated rows score alike.
    """
    docs = docs.drop(name)
    kept = docs.columns
    text = F.col(text_column) if isinstance(text_column, str) else text_column

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(text_statistics(batch.column(len(kept))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], [*kept, name])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), f"`{name}` double"])
    return docs.withColumn("_measured text", text).mapInArrow(run, schema)

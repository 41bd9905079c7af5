"""A text quality classifier: ridge regression on random Fourier features of text statistics.

The features approximate a Gaussian kernel, so the linear fit can follow curved
borders. Workers sum the normal equations of their rows; the solved scores are
then calibrated to shares of good texts by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichloop.session import ship_package


def statistics(text: str | None) -> np.ndarray:
    """Statistics of a whole text that tell prose from noise, each of the order of one."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n = max(1, len(raw))
    words = raw.split()
    m = max(1, len(words))
    lines = raw.count(b"\n") + 1
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    spaces = counts[9:14].sum() + counts[32]
    high = counts[128:].sum()
    ends = counts[[44, 46]].sum()
    marks = n - upper - lower - digits - spaces - high - ends
    pairs = set(zip(words, words[1:]))
    return np.array(
        [
            np.log1p(len(words)) / 4,
            len(set(words)) / m,
            len(pairs) / max(1, len(words) - 1),
            (n - spaces) / m / 10,
            upper / max(1, upper + lower),
            3 * np.sqrt(digits / n),
            3 * np.sqrt(max(0, marks) / n),
            3 * np.sqrt(ends / n),
            high / n * 3,
            np.log1p(m / lines) / 4,
            sum(len(w) <= 3 for w in words) / m,
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Everything a worker needs to score a text."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_scores: np.ndarray
    shares: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        waves = np.cos((x - self.centre) / self.scale @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.raw_scores, self.shares)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing least-squares fit of y on x: the mean x and y of each pooled block."""
    blocks: list[list[float]] = []
    for a, b in sorted(zip(x.tolist(), y.tolist())):
        blocks.append([a, b, 1.0])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [p + q for p, q in zip(blocks[-1], last)]
    return np.array([a / n for a, _, n in blocks]), np.array([b / n for _, b, n in blocks])


def fit_quality(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    max_rows: int = 20_000, waves: int = 256, width: float = 3.0, ridge: float = 1e-3, parts: int = 12, seed: int = 5,
) -> QualityModel:
    """Learn from at most ``max_rows`` labelled texts, picked by a hash of their key.

    ``labels`` has ``key`` and ``label`` (0 or 1); rows with a null in either, and
    those without a document, are ignored. A fifth of the sample calibrates the
    scores. Without any usable label every text gets the score 1.
    """
    ship_package(documents.sparkSession)
    picked = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).cast("double").alias("y"))
    picked = picked.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(max_rows)

    @F.pandas_udf("array<double>")
    def stats(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("t")).join(F.broadcast(picked), "id")
    rows = rows.select("y", stats("t").alias("x"), F.pmod(F.xxhash64("id"), F.lit(5)).alias("fold")).persist()
    try:
        size = len(statistics(""))
        moments = rows.agg(
            *[F.avg(F.col("x")[i]) for i in range(size)], *[F.stddev_pop(F.col("x")[i]) for i in range(size)], F.count("y")
        ).first()
        random = np.random.default_rng(seed)
        none = moments[-1] == 0
        model = QualityModel(
            np.zeros(size) if none else np.array(moments[:size]),
            np.ones(size) if none else np.maximum(np.array(moments[size:-1]), 1e-3),
            random.standard_normal((size, waves)) / width,
            random.uniform(0, 2 * np.pi, waves),
            np.zeros(waves + 1),
            np.zeros(1),
            np.ones(1),
        )
        if none:
            return model

        def normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((waves + 1, waves + 2))
            for batch in batches:
                if len(batch):
                    z = model.features(np.stack(batch["x"]))
                    total += z.T @ np.column_stack([z, batch["y"]])
            yield pd.DataFrame({"sums": [total.tobytes()]})

        # One fixed-size matrix per part, however many rows there are.
        sums = rows.where("fold > 0").coalesce(parts).mapInPandas(normal_equations, "sums binary").collect()
        total = sum(np.frombuffer(s.sums).reshape(waves + 1, -1) for s in sums)
        penalty = ridge * max(1.0, total[-1, -2]) * np.eye(waves + 1)
        penalty[-1, -1] = 1e-9
        object.__setattr__(model, "weights", np.linalg.solve(total[:, :-1] + penalty, total[:, -1]))
        held = rows.where("fold = 0").select("x", "y").toPandas()
        if len(held):
            x, y = isotonic(model.raw(np.stack(held["x"])), held["y"].to_numpy())
            object.__setattr__(model, "raw_scores", x)
            object.__setattr__(model, "shares", y)
        return model
    finally:
        rows.unpersist()


def quality_score(model: QualityModel, text: str) -> Column:
    """Estimated share of good texts among those like this one, from 0 to 1; never null."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([statistics(t) for t in texts])) if len(texts) else [], dtype="float64")

    return score(F.col(text))

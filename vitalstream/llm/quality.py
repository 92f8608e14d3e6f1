"""A document quality classifier: kernel ridge regression on text statistics.

Random Fourier features turn a Gaussian kernel over a document's statistics
into a plain dot product, so a ridge fit needs only sums over rows: every
partition sums its share of the normal equations.  Isotonic regression then
maps the raw output to the observed share of good documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vitalstream.llm.common import read_table, sampled, ship_package, stored

#: Documents that score at least this are kept.
KEEP_FROM = 0.3

_SYMBOLS = re.compile(r"[^\w\s.,;:'’\"()-]")
_LOWER = re.compile(r"[a-zß-öø-ÿ]")


def _line_statistics(line: str) -> tuple[float, ...]:
    words = line.split()
    n, chars = len(words), len(line)
    return (len(_SYMBOLS.findall(line)) / chars,  # symbols that prose hardly uses
            sum(map(str.__eq__, words, words[1:])) / n,  # words said twice in a row
            1 - len(_LOWER.findall(line)) / chars,  # capitals, digits, signs, other scripts
            sum(len(w) < 4 for w in words) / n)  # short function words


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text: size, vocabulary, and mean and extreme values over its lines.

    Junk often fills only a few lines of a text, which the extremes show.
    Lines of under five words count only towards the means.  Null and blank
    texts have zeros throughout.
    """
    words = (text or "").split()
    if not words:
        return [0.0] * 15
    lines = [(line, n) for line in text.split("\n") if (n := len(line.split()))]
    each = np.array([_line_statistics(line) for line, _ in lines])
    sizes = np.array([n for _, n in lines], dtype=float)
    long = each[sizes >= 5] if (sizes >= 5).any() else each
    return [math.log1p(len(words)), len(set(words)) / len(words) ** 0.9, sum(map(len, words)) / len(words),
            *(sizes @ each / sizes.sum()), *long.max(axis=0), *long.min(axis=0)]


@dataclass(frozen=True)
class QualityModel:
    """Fitted scaling, random features, ridge weights and calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, with a constant in front."""
        z = np.cos((statistics - self.mean) / self.scale @ self.frequencies + self.phases)
        return np.hstack([np.ones((len(z), 1)), z * math.sqrt(2 / len(self.phases))])

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.calibrated)

    def score(self, text: Column) -> Column:
        """Probability, 0 to 1, that a document with this text is good."""
        def scores(texts: pd.Series) -> pd.Series:
            rows = np.array([text_statistics(t) for t in texts], dtype=float).reshape(len(texts), -1)
            return pd.Series(self.predict(rows))

        return pandas_udf(scores, "double")(text)


def isotonic(raw: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres and levels of the blocks of the best rising fit (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for x, y, w in zip(raw, good, weight, strict=True):
        blocks.append([x * w, y * w, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    done = np.array(blocks)
    return done[:, 0] / done[:, 2], done[:, 1] / done[:, 2]


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 100_000, n_features: int = 192,
                width: float = 4.0, ridge: float = 1e-3, parts: int = 12, seed: int = 7) -> QualityModel:
    """Fit on the documents (``doc_id, text``) that ``labels`` (``doc_id, quality``) marks 0 or 1.

    At most about ``most_rows`` labelled rows take part, chosen by a hash of
    their id; with that, what is summed and sent to the driver is bounded.
    Labels that are null don't count, and several labels of one id are
    averaged.  Without any label every document scores 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    marked = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        F.avg("quality").cast("double").alias("good"))
    share = min(1.0, most_rows / max(1, marked.count()))
    chosen = marked.where(sampled("doc_id", share))
    statistics = pandas_udf(lambda texts: pd.Series([text_statistics(t) for t in texts]), "array<double>")
    # about most_rows labels at most, so only their documents are looked at
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select(statistics("text").alias("x"), "good").repartition(parts), "quality-rows")

    size = len(text_statistics(None))
    draw = np.random.default_rng(seed)
    seen = rows.select(*[F.struct(F.avg(F.col("x")[i]), F.stddev_pop(F.col("x")[i])) for i in range(size)]).first()
    mean, scale = np.array([[m or 0.0, s or 1.0] for m, s in seen]).T
    model = QualityModel(mean, scale, draw.normal(size=(size, n_features)) / width,
                         draw.uniform(0, 2 * math.pi, n_features), np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5))
    if not rows.take(1):
        return model

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for b in batches:
            if b.num_rows:
                yield model.features(np.array(b.column(0).to_pylist())), b.column(1).to_numpy()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features + 1, n_features + 2))
        for z, y in matrices(batches):
            total += z.T @ np.column_stack([z, y])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    total = sum(np.frombuffer(r[0]) for r in rows.mapInArrow(sums, "sums binary").collect()).reshape(n_features + 1, -1)
    penalty = ridge * total[0, 0] * np.eye(n_features + 1)
    penalty[0, 0] = 0
    weights = np.linalg.solve(total[:, :-1] + penalty + 1e-9 * np.eye(n_features + 1), total[:, -1])

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for z, y in matrices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.clip(z @ weights, -1, 2).round(3)), pa.array(y)], ["raw", "good"])

    levels = np.array(rows.mapInArrow(outputs, "raw double, good double").groupBy("raw").agg(
        F.avg("good"), F.count("*").cast("double")).orderBy("raw").collect(), dtype=float)  # 3,001 rows at most
    raw, calibrated = isotonic(*levels.T)
    return QualityModel(mean, scale, model.frequencies, model.phases, weights, raw, calibrated)


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``keep_from``; columns stay as they are."""
    return docs.where(fit_quality(docs, labels).score(F.col("text")) >= keep_from)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed fifth, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model that never saw the labels of the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    model = fit_quality(docs.where(~held_out(F.col("doc_id"))), labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))

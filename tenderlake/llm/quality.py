"""Text quality scores from a generalised additive model with pairwise interactions.

A text becomes some twenty numbers about its characters, words, lines and
repetition.  For each number the model holds a lookup table over its bins,
and for some pairs of numbers a table over pairs of bins; the score is the
sum of the looked-up values, so every part of it can be read and plotted.
The tables are learned by cyclic boosting: each shallow tree may cut only one
number (or one pair), in turn, and is added to that number's table.

Labels are joined to the features, not to the texts, and the model is fitted
on a bounded sample of the labelled rows.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.samples import about_per_class
from tenderlake.session import WorkTables

FEATURES = ("chars", "words", "word_length", "lower", "upper", "digits", "spaces", "stops", "marks", "other",
            "distinct_words", "commonest_word", "doubled_words", "distinct_trigrams", "line_words", "distinct_lines",
            "capitalized_words", "words_with_marks", "compressed")


@cache
def _character_classes() -> np.ndarray:
    """Class of each character: 0 lower, 1 upper, 2 digit, 3 space, 4 sentence punctuation, 5 other mark, 6 rest."""
    classes = np.full(0x10000, 6, np.int8)
    for point in range(0x10000):
        character, kind = chr(point), unicodedata.category(chr(point))
        if kind in ("Ll", "Lu", "Nd"):
            classes[point] = ("Ll", "Lu", "Nd").index(kind)
        elif character.isspace():
            classes[point] = 3
        elif character in ".,;:?'\"()-":
            classes[point] = 4
        elif kind[0] in "PS":
            classes[point] = 5
    return classes


def text_features(text: str) -> tuple[float, ...]:
    """The numbers named in ``FEATURES``; an empty text has zeros."""
    if not text:
        return (0.0,) * len(FEATURES)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.bincount(_character_classes()[np.minimum(points, 0xFFFF)], minlength=7) / len(text)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    counts = Counter(words)
    trigrams = max(1, len(words) - 2)
    raw = text.encode("utf-8", "surrogatepass")
    return (np.log1p(len(text)), np.log1p(len(words)), sum(map(len, words)) / n, *kinds.tolist(),
            len(counts) / n, max(counts.values(), default=0) / n,
            sum(map(str.__eq__, words, words[1:])) / n, len(set(zip(words, words[1:], words[2:]))) / trigrams,
            np.log1p(len(words) / len(lines)), len(set(lines)) / len(lines),
            sum(map(str.istitle, words)) / n, 1 - sum(map(str.isalnum, words)) / n,
            len(zlib.compress(raw, 1)) / len(raw))


def with_features(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the array ``features`` of every whole text; a null text counts as empty."""

    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(text) for text in texts])

    measured = F.pandas_udf(measure, "array<double>")
    return docs.select(*keep, measured(F.coalesce("text", F.lit(""))).alias("features"))


def _best_cut(g: np.ndarray, h: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Gain of the best cut along the last axis, and the bin after which it cuts (-1: none).

    ``g`` and ``h`` are running sums of gradients and curvatures over the bins.
    """
    all_g, all_h = g[..., -1:], h[..., -1:]
    gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
    gain = np.where((h >= least) & (all_h - h >= least), gain, 0.0)
    at = gain.argmax(-1)
    best = np.take_along_axis(gain, at[..., None], -1)[..., 0]
    return best, np.where(best > 0, at, -1)


def _steps(g: np.ndarray, h: np.ndarray, cuts: list[int]) -> np.ndarray:
    """A value for every bin: the Newton step of the leaf it falls in."""
    out, start = np.zeros(len(g)), 0
    for end in [*sorted(c + 1 for c in cuts if c >= 0), len(g)]:
        out[start:end] = g[start:end].sum() / (h[start:end].sum() + 1)
        start = end
    return out


def _tree(g: np.ndarray, h: np.ndarray, least: float) -> np.ndarray:
    """A tree of depth two over one number's bins."""
    _, first = _best_cut(g.cumsum(), h.cumsum(), least)
    cuts = [int(first)]
    if first >= 0:
        _, low = _best_cut(g[:first + 1].cumsum(), h[:first + 1].cumsum(), least)
        _, high = _best_cut(g[first + 1:].cumsum(), h[first + 1:].cumsum(), least)
        cuts += [int(low), int(high) + int(first) + 1 if high >= 0 else -1]
    return _steps(g, h, cuts)


def _pair_tree(g: np.ndarray, h: np.ndarray, least: float) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts the first number once, then the second once on either side."""
    low_g, low_h = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    low, low_at = _best_cut(low_g, low_h, least)
    high, high_at = _best_cut(low_g[-1] - low_g, low_h[-1] - low_h, least)
    cut = int((low + high)[:-1].argmax())
    values = np.zeros_like(g)
    for rows, at in ((slice(0, cut + 1), low_at[cut]), (slice(cut + 1, None), high_at[cut])):
        values[rows] = _steps(g[rows].sum(0), h[rows].sum(0), [int(at)])
    return float(low[cut] + high[cut]), values


@dataclass
class QualityModel:
    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, features[:, f], "right") for f, edges in enumerate(self.edges)]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(features)
        total = np.full(len(features), self.intercept)
        for table, at in zip(self.tables, bins):
            total += table[at]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 8,
                       rate: float = 0.1, least: float = 2.0) -> QualityModel:
    """Learn one table per feature, then tables for the ``pairs`` that explain most of what is left."""
    chance = (labels.sum() + 1) / (len(labels) + 2)
    model = QualityModel(float(np.log(chance / (1 - chance))))
    if len(np.unique(labels)) < 2:
        return model
    model.edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in features.T]
    at, shape = model.bins(features), [len(e) + 1 for e in model.edges]
    model.tables = [np.zeros(n) for n in shape]
    total = np.full(len(labels), model.intercept)

    def sums(where: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(where, labels - p, size), np.bincount(where, p * (1 - p), size)

    for _ in range(rounds):
        for f, n in enumerate(shape):
            step = rate * _tree(*sums(at[f], n), least)
            model.tables[f] += step
            total += step[at[f]]

    def pair_tree(a: int, b: int) -> tuple[float, np.ndarray]:
        size = (shape[a], shape[b])
        g, h = sums(at[a] * size[1] + at[b], size[0] * size[1])
        return _pair_tree(g.reshape(size), h.reshape(size), least)

    able = [f for f, n in enumerate(shape) if n > 1]
    ranked = sorted(combinations(able, 2), key=lambda ab: -pair_tree(*ab)[0])[:pairs]
    model.pairs = {ab: np.zeros((shape[ab[0]], shape[ab[1]])) for ab in ranked}
    for _ in range(rounds // 3):
        for a, b in ranked:
            step = rate * pair_tree(a, b)[1]
            model.pairs[a, b] += step
            total += step[at[a], at[b]]
    return model


def fit_quality_model(features: DataFrame, labels: DataFrame, rows_per_label: int = 15_000) -> QualityModel:
    """Learn from about ``rows_per_label`` rows of either label.

    ``features`` has ``doc_id`` and ``features``; ``labels`` has ``doc_id``
    and ``quality`` (0 or 1).  A document labelled more than once counts with
    its lowest label.  Sampling the labels apart shifts the scores, which the
    intercept takes back.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = features.join(known, "doc_id")
    counts = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    sample = about_per_class(labelled, "quality", "doc_id", rows_per_label).toPandas().sort_values("doc_id")
    if sample.empty:
        return QualityModel()
    y = sample["quality"].to_numpy(float)
    model = fit_additive_model(np.stack(sample["features"].to_numpy()), y)
    if 0 < y.sum() < len(y):
        model.intercept += float(np.log(counts[1] / counts[0]) - np.log(y.sum() / (len(y) - y.sum())))
    return model


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """``features`` with the column ``quality_score`` in place of ``features``."""

    def score(rows: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in rows:
            yield pd.Series(model.score(np.stack(batch.to_numpy())) if len(batch) else [], dtype=float)

    scored = F.pandas_udf(score, "double")
    return features.withColumn("quality_score", scored("features")).drop("features")


def document_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, quality_score) of every row of ``docs``, learned from ``labels``.

    The features are measured once and written, for the fit and the scores.
    """
    features = WorkTables(docs.sparkSession, "quality").save(with_features(docs), "features")
    return score_quality(features, fit_quality_model(features, labels))

"""Language identification by sparse multinomial logistic regression on character n-grams.

A text is a TF-IDF vector of hashed character 1- to 3-grams.  The document
frequencies count every training text.  The weights are learned with the
follow-the-regularised-leader rule, whose elastic-net penalty keeps rarely
useful n-grams at exactly zero, on a bounded sample of each language; a held
back part of that sample sets the temperature that makes the scores
probabilities.  Prediction reads every text once and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.samples import about_per_class

BUCKETS = 1 << 15
UNDETERMINED = "und"
HAS_LETTER = r"\p{L}"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of a text (lower case) and how often each occurs."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    grams, hashes = points * np.uint64(0x9E3779B97F4A7C15), []
    for n in (1, 2, 3):
        if len(points) >= n:
            hashes.append((grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(49))
            grams = grams[:-1] * np.uint64(0x100000001B3) + points[n:] * np.uint64(0x9E3779B97F4A7C15)
    if not hashes:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    counts = np.bincount(np.concatenate(hashes).astype(np.int64), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of a text's vector, of length 1 unless the text is empty."""
    found, counts = ngram_counts(text)
    values = (1 + np.log(counts)) * idf[found]
    return found, values / max(np.sqrt(values @ values), 1e-12)


def inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Smoothed idf of every bucket over all rows of ``texts`` (one column, ``text``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen[ngram_counts(text)[0]] += 1
            seen[BUCKETS] += len(batch)
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": found, "n": seen[found]})

    total = np.zeros(BUCKETS + 1)
    for row in texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return np.log((1 + total[BUCKETS]) / (1 + total[:BUCKETS])) + 1


def _softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int, alpha: float = 0.5,
             beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, epochs: int = 3, seed: int = 7) -> np.ndarray:
    """Weights (bucket, class) after following the regularised leader over the rows."""
    z, n = np.zeros((BUCKETS, n_classes)), np.zeros((BUCKETS, n_classes))

    def weights(at: np.ndarray) -> np.ndarray:
        lead = z[at]
        return np.where(np.abs(lead) <= l1, 0.0,
                        (np.sign(lead) * l1 - lead) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for row in order.permutation(len(rows)):
            at, values = rows[row]
            w = weights(at)
            error = _softmax(values @ w)
            error[classes[row]] -= 1
            gradient = values[:, None] * error
            grown = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(np.arange(BUCKETS))


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the logits under which the held-back rows are likeliest."""
    tried = np.geomspace(0.02, 20, 121)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        at, values = tf_idf(text, self.idf)
        chances = _softmax(values @ self.weights[at] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def fit_language_model(docs: DataFrame, key: str = "doc_id", rows_per_language: int = 1500) -> LanguageModel:
    """Learn from the rows of ``docs`` (``text``, ``lang``) that have a language and a letter.

    Document frequencies cover all of them; the weights about
    ``rows_per_language`` of each language, a fifth of which sets the temperature.
    """
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER)).select(key, "text", "lang")
    idf = inverse_document_frequencies(usable.select("text"))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [tf_idf(text, idf) for text in batch["text"]]
            yield pd.DataFrame({"key": batch[key], "lang": batch["lang"], "at": [a.astype(np.int32) for a, _ in found],
                                "value": [v.astype(np.float32) for _, v in found]})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        langs, rows = [], []
        for batch in batches:
            langs += batch["lang"].tolist()
            rows += [(np.array(a), np.array(v)) for a, v in zip(batch["at"], batch["value"])]
        if rows:
            languages = sorted(set(langs))
            classes, held = np.searchsorted(languages, langs), np.arange(len(rows)) % 5 == 4
            weights = fit_ftrl([r for r, h in zip(rows, held) if not h], classes[~held], len(languages))
            logits = np.array([v @ weights[a] for (a, v), h in zip(rows, held) if h])
            yield pd.DataFrame({"languages": [languages], "weights": [weights.astype(np.float32).tobytes()],
                                "temperature": [fit_temperature(logits, classes[held]) if held.any() else 1.0]})

    # The sample is bounded, so one task can learn from it; only the weights come to the driver.
    # Its order decides the weights, so it is sorted to learn the same ones every time.
    fitted = (about_per_class(usable, "lang", key, rows_per_language)
              .mapInPandas(vectors, f"key {usable.dtypes[0][1]}, lang string, at array<int>, value array<float>")
              .repartition(1).sortWithinPartitions("key")
              .mapInPandas(fit, "languages array<string>, weights binary, temperature double").first())
    if fitted is None:
        return LanguageModel([UNDETERMINED], idf, np.zeros((BUCKETS, 1)), 1.0)
    weights = np.frombuffer(fitted["weights"], np.float32).reshape(BUCKETS, -1)
    return LanguageModel(list(fitted["languages"]), idf.astype(np.float32), weights, fitted["temperature"])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs``, then ``lang_pred`` and its probability ``lang_score``.

    A text that is null or has no letter is ``und`` with score 0.  Columns of
    ``docs`` with the names of the two new ones are replaced.
    """
    text = F.when(F.col("text").rlike(HAS_LETTER), F.col("text"))

    def predict(texts_of: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts_of:
            yield pd.DataFrame([(UNDETERMINED, 0.0) if text is None else model.predict(text) for text in batch],
                               columns=["lang_pred", "lang_score"])

    predicted = F.pandas_udf(predict, "lang_pred string, lang_score double")
    given = docs.drop("lang_pred", "lang_score")
    return (given.select(F.struct("*").alias("given"), predicted(text).alias("predicted"))
            .select("given.*", "predicted.lang_pred", "predicted.lang_score"))

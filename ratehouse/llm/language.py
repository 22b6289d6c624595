"""Language identification with a small byte convolutional network, trained in numpy.

Texts are lower-cased, everything but letters becomes a single space, and the bytes
are cut into windows of fixed length. Filters of several widths slide over a window;
their largest responses feed a softmax over the languages seen in training. A text's
probabilities are those of all its windows, weighted by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNDETERMINED = "und"
EXCERPT = 600
#: ASCII bytes other than a-z count as space; bytes of other letters stay.
LETTERS_ONLY = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def windows_of(text: str) -> np.ndarray:
    """All bytes of a text as rows of ``WINDOW`` bytes, the last one padded with zeros."""
    raw = b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split())
    rows = max(1, -(-len(raw) // WINDOW))
    return np.frombuffer(raw.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


class ByteConvNet:
    """Multi-width byte filters, max pooling and a softmax."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.offset = np.zeros(len(languages), np.float32)

    def pool(self, windows: np.ndarray, with_places: bool = False):
        """The largest response of each filter in each window, and where it lies."""
        peaks, places = [], []
        for filters in self.filters:
            width = len(filters)
            length = WINDOW - width + 1
            response = filters[0][windows[:, :length]]
            for k in range(1, width):
                response += filters[k][windows[:, k : k + length]]
            if with_places:
                places.append(response.argmax(1))
            peaks.append(response.max(1))
        hidden = np.maximum(np.concatenate(peaks, 1) + self.bias, 0)
        return (hidden, places) if with_places else hidden

    def softmax(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.dense + self.offset
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window, some windows at a time."""
        parts = [self.softmax(self.pool(windows[i : i + 128])) for i in range(0, len(windows), 128)]
        return np.concatenate(parts)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 8, rate: float = 0.01) -> None:
        """Adam on the cross-entropy; some windows are shortened so that short texts are learned too."""
        rng = np.random.default_rng(1)
        weights = [*self.filters, self.bias, self.dense, self.offset]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), 64):
                rows = order[i : i + 64]
                x = windows[rows].copy()
                cut = np.where(rng.random(len(rows)) < 0.3, rng.integers(8, WINDOW, len(rows)), WINDOW)
                x[np.arange(WINDOW) >= cut[:, None]] = 0
                step += 1
                for w, g, m, v in zip(weights, self._gradients(x, labels[rows]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)

    def _gradients(self, x: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        hidden, places = self.pool(x, with_places=True)
        error = self.softmax(hidden)
        error[np.arange(len(x)), labels] -= 1
        error /= len(x)
        back = (error @ self.dense.T) * (hidden > 0)
        out, row, column = [], np.arange(len(x))[:, None], np.arange(FILTERS)[None, :]
        for n, (filters, place) in enumerate(zip(self.filters, places)):
            gradient = np.zeros_like(filters)
            for k in range(len(filters)):
                np.add.at(gradient[k], (x[row, place + k], column), back[:, n * FILTERS : (n + 1) * FILTERS])
            out.append(gradient)
        return [*out, back.sum(0), hidden.T @ error, error.sum(0)]


def train_language_model(labelled: DataFrame, max_rows: int = 4000, max_languages: int = 200) -> ByteConvNet | None:
    """Fit a network on at most ``max_rows`` rows of ``labelled`` (text, lang), about as many of each language.

    Copies of a text in one language count once. Rows are drawn by a hash of their text,
    the bound holds for each language by itself, and one excerpt of each row is used. The
    most frequent ``max_languages`` languages are learned. None without usable rows.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    distinct = known.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = distinct.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    counts = {r["lang"]: r["count"] for r in sizes.limit(max_languages).collect()}
    if not counts:
        return None
    share = max(1, max_rows // len(counts))
    aim = share + 4 * share**0.5  # so that chance hardly ever leaves a language short of its share
    cut = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, aim / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    begin = F.pmod(F.xxhash64("text", F.lit("excerpt")), F.greatest(F.length("text") - EXCERPT, F.lit(1)))
    rows = (
        known.where(draw < F.element_at(cut, F.col("lang")) * (1 << 30))
        .select("lang", F.substring("text", begin.cast("int") + 1, F.lit(EXCERPT)).alias("text"), draw.alias("draw"))
        .distinct()
        .withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")))
        .where(F.col("nth") <= share)
        .orderBy("draw", "lang", "text")
        .collect()
    )
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    cut_up = [windows_of(r["text"]) for r in rows]
    labels = np.repeat([languages.index(r["lang"]) for r in rows], [len(w) for w in cut_up])
    model = ByteConvNet(languages)
    model.train(np.concatenate(cut_up), labels)
    return model


def language_of(text: Column, model: ByteConvNet | None) -> Column:
    """Struct (lang, score) for a whole text; ``und`` with score 0 for null, no letter, or no model."""

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for t in texts:
                windows = windows_of(t)
                weight = np.count_nonzero(windows, axis=1) + 1e-3
                chance = weight @ model.probabilities(windows).astype(np.float64) / weight.sum()
                best = int(chance.argmax())
                rows.append((model.languages[best], min(1.0, float(chance[best]))))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    return F.when(text.rlike(r"\p{L}"), predict(F.coalesce(text, F.lit("")))).otherwise(unknown)

"""Identify languages with a small convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of several widths slide
over the bytes of a window, each keeps its strongest response, and a softmax
over these gives the languages.  A text's probabilities are the mean over all of
its windows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Windows that the network learns from, for each language.
SAMPLE = 1500
UNKNOWN = "und"
#: What the pattern finds is a letter, or one of the few numbers and marks that count as word characters.
_MAYBE_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class Network:
    """``filters[width]`` has a weight for each place, byte and filter."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest response of each filter in each window, and where it was."""
        best, places = [], []
        for width, filters in self.filters.items():
            steps = windows.shape[1] - width + 1
            response = filters[0][windows[:, :steps]]
            for i in range(1, width):
                response += filters[i][windows[:, i : i + steps]]
            places.append(response.argmax(1))
            best.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
        return np.concatenate(best, 1), places

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.weights + self.bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _MAYBE_LETTER.finditer(text))


def cut(text: str) -> np.ndarray:
    """All bytes of ``text`` in windows; the last is filled up with zeros."""
    data = np.frombuffer(text.encode(), np.uint8)
    return np.pad(data, (0, -len(data) % WINDOW)).reshape(-1, WINDOW)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6, seed: int = 0) -> Network:
    """Fit a network by gradient steps whose size follows each weight's past gradients."""
    rng = np.random.default_rng(seed)
    net = Network(
        languages,
        {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        rng.normal(0, 0.3, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    past: dict[int, np.ndarray] = {}

    def step(value: np.ndarray, gradient: np.ndarray) -> None:
        seen = past.setdefault(id(value), np.full_like(value, 1e-6))
        seen += gradient**2
        value -= 0.1 * gradient / np.sqrt(seen)

    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 64)):
            # Short texts must be known as well: half of the windows end early.
            x = np.where(np.arange(WINDOW) < rng.integers(16, 2 * WINDOW, (len(batch), 1)), windows[batch], 0)
            pooled, places = net.pooled(x)
            wrong = net.probabilities(pooled)
            wrong[np.arange(len(batch)), labels[batch]] -= 1
            wrong /= len(batch)
            back = (wrong @ net.weights.T) * (pooled > 0)
            for k, (width, at) in enumerate(zip(WIDTHS, places)):
                # Only the bytes under the strongest response have a gradient.
                gradient, part = np.zeros_like(net.filters[width]), back[:, k * FILTERS : (k + 1) * FILTERS]
                for i in range(width):
                    np.add.at(gradient[i], (np.take_along_axis(x, at + i, 1), np.arange(FILTERS)), part)
                step(net.filters[width], gradient)
            step(net.weights, np.maximum(pooled, 0).T @ wrong)
            step(net.bias, wrong.sum(0))
    return net


def fit(docs: DataFrame, sample: int = SAMPLE) -> Network | None:
    """A network for the non-null languages of ``docs`` (text and lang); None without any.

    It learns from one window each of up to ``sample`` texts per language: texts
    are dealt to that many buckets by a hash, and one of each bucket is taken.  A
    text delivered many times counts once.
    """
    letters = docs.filter("lang is not null").filter(F.col("text").rlike(r"\p{L}")).select("lang", "text")
    chance = F.xxhash64("text")
    # A quarter of the bytes may be needed for one character.
    spot = F.pmod(chance, F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    window = F.substring("text", spot.cast("int"), F.lit(WINDOW))
    picked = letters.select("lang", F.pmod(chance, F.lit(sample)).alias("bucket"), F.struct(chance.alias("chance"), window.alias("window")).alias("pick"))
    rows = picked.groupBy("lang", "bucket").agg(F.min("pick").alias("pick")).select("lang", "pick.window").collect()
    if not rows:
        return None
    rows.sort()
    languages = sorted({r.lang for r in rows})
    labels = np.array([languages.index(r.lang) for r in rows])
    return train(np.concatenate([cut(r.window)[:1] for r in rows]), labels, languages)


def predict(net: Network | None, text: str | Column = "text") -> Column:
    """Struct of lang (``UNKNOWN`` for null texts and texts without a letter) and score, from 0 to 1."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def guess(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text in texts.to_pylist():
            if net is None or text is None or not has_letter(text):
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            windows = cut(text)
            total = sum(net.probabilities(net.pooled(windows[i : i + 64])[0]).sum(0) for i in range(0, len(windows), 64))
            langs.append(net.languages[int(total.argmax())])
            scores.append(float(min(total.max() / len(windows), 1.0)))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return guess(text)

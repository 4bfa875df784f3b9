"""Language identification from character n-grams.

A sparse multinomial logistic regression over TF-IDF weights of hashed
character 1- to 3-grams.  It is trained with follow-the-regularised-leader
(FTRL-proximal) steps under an elastic-net penalty, then its scores are
calibrated with a temperature fitted on rows that the training left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 15
"""Features are hashed into 2**BITS bins."""
ROWS_PER_LANGUAGE = 1000
"""Most labelled rows of one language that the model is fitted on."""
UNDETERMINED = "und"
GUESS = "struct<lang:string,score:double>"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature bins of a text and how often each occurs."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    shift = np.uint32(32 - BITS)
    grams = [c * np.uint32(0x9E3779B1)]
    for _ in range(2):
        previous = grams[-1][:-1]
        grams.append((previous ^ (previous >> np.uint32(15))) * np.uint32(0x85EBCA6B) + c[-len(previous):] * np.uint32(0x9E3779B1))
    counts = np.bincount(np.concatenate([g >> shift for g in grams]), minlength=1 << BITS)
    bins = np.flatnonzero(counts)
    return bins, counts[bins]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, bins: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[bins]
        return x / np.sqrt(x @ x)

    def probabilities(self, bins: np.ndarray, counts: np.ndarray) -> np.ndarray:
        z = self.vector(bins, counts) @ self.weights[bins] / self.temperature
        p = np.exp(z - z.max())
        return p / p.sum()


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 3, alpha: float = 1.0, beta: float = 1.0,
        l1: float = 0.02, l2: float = 0.02, seed: int = 7) -> LanguageModel:
    """Fits the model to (language, bins, counts) rows; every fifth row only sets the temperature."""
    names = sorted({r[0] for r in rows})
    order = np.random.default_rng(seed).permutation(len(rows))
    held = [rows[i] for i in order[::5]] if len(rows) >= 20 else []
    train = [rows[i] for k, i in enumerate(order) if k % 5 or not held]
    seen = np.zeros(1 << BITS)
    for _, bins, _ in train:
        seen[bins] += 1
    model = LanguageModel(names, np.log((1 + len(train)) / (1 + seen)) + 1, np.zeros((1 << BITS, len(names))))
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(epochs if len(names) > 1 else 0):
        for lang, bins, counts in train:
            zb, nb = z[bins], n[bins]
            w = np.where(np.abs(zb) <= l1, 0, -(zb - np.sign(zb) * l1) / ((beta + np.sqrt(nb)) / alpha + l2))
            x = model.vector(bins, counts)
            s = x @ w
            p = np.exp(s - s.max())
            p /= p.sum()
            p[names.index(lang)] -= 1
            g = x[:, None] * p
            grown = nb + g * g
            z[bins] = zb + g - (np.sqrt(grown) - np.sqrt(nb)) / alpha * w
            n[bins] = grown
    model.weights = np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))
    if held and len(names) > 1:
        scores = np.array([model.vector(b, c) @ model.weights[b] for _, b, c in held])
        truth = np.array([names.index(lang) for lang, _, _ in held])

        def loss(t: float) -> float:
            s = scores / t
            top = s.max(axis=1)
            return float((np.log(np.exp(s - top[:, None]).sum(axis=1)) + top - s[np.arange(len(s)), truth]).mean())

        model.temperature = min(np.geomspace(0.05, 5, 60), key=loss)
    return model


@F.arrow_udf(T.StructType().add("bins", T.BinaryType()).add("counts", T.BinaryType()))
def _features(texts: pa.Array) -> pa.Array:
    pairs = [ngram_counts(t) for t in texts.to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array([b.astype(np.int32).tobytes() for b, _ in pairs], pa.binary()),
         pa.array([c.astype(np.int32).tobytes() for _, c in pairs], pa.binary())], ["bins", "counts"])


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel | None:
    """Learns from at most ``rows_per_language`` labelled rows of each language, chosen by a hash of their id.

    Rows without a label or a text are not used; None when there are none left.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "id is not null and lang is not null and text is not null")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = labelled.select("id", "lang").withColumn("n", F.row_number().over(first)).where(F.col("n") <= rows_per_language)
    sample = labelled.join(F.broadcast(chosen.select("id").distinct()), "id").select("lang", _features("text").alias("f"))
    table = sample.select("lang", "f.bins", "f.counts").toArrow()
    rows = [(lang, np.frombuffer(b, np.int32), np.frombuffer(c, np.int32))
            for lang, b, c in zip(*(table[k].to_pylist() for k in ("lang", "bins", "counts")), strict=True)]
    rows.sort(key=lambda r: (r[0], r[1].tobytes(), r[2].tobytes()))
    return fit(rows) if rows else None


def predicted_language(text: Column, model: LanguageModel | None) -> Column:
    """A struct of the likeliest language and its calibrated probability.

    ``und`` with score 0 for a text that is null, empty or without any letter,
    and for every text if there is no model.
    """

    @F.arrow_udf(GUESS)
    def guess(texts: pa.Array) -> pa.Array:
        import re

        wordlike = re.compile(r"[^\W\d_]")  # also finds numerals such as fractions, which are no letters
        langs, scores = [], []
        for t in texts.to_pylist():
            if model is None or not t or not any(m[0].isalpha() for m in wordlike.finditer(t)):
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            p = model.probabilities(*ngram_counts(t))
            best = int(p.argmax())
            langs.append(model.languages[best])
            scores.append(float(p[best]))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return guess(text)


def identify_languages(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Trains on the rows that are not ``held_out`` and predicts every row.

    Returns doc_id, held_out, lang_pred and score, one row per input row.
    """
    held = F.coalesce(held_out, F.lit(False))
    model = train_language_model(docs.where(~held), id_col, text_col, lang_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), held.alias("held_out"),
                       predicted_language(F.col(text_col), model).alias("guess"))
    return rows.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """``docs`` without the texts whose language stays open: no letters, or a calibrated score under ``min_score``.

    Null and empty texts go.  Repeated rows are judged alike, and a tie between
    languages has a score too low to stay.  Without a single labelled text there is
    nothing to learn from, and all rows stay.
    """
    model = train_language_model(docs)
    if model is None:
        return docs
    guess = predicted_language(F.col("text"), model)
    return docs.where((guess["lang"] != UNDETERMINED) & (guess["score"] >= min_score))

"""Language identification by multinomial logistic regression over the TF-IDF weights of character n-grams.

N-gram frequencies across documents are counted over all training texts. The regression is fitted on a bounded
sample with the follow-the-regularised-leader update, whose elastic-net penalty leaves most weights at zero, and a
temperature fitted on texts kept apart from it turns its outputs into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.ngrams import characters, slots
from wardlake.llm.sampling import bounded_sample
from wardlake.llm.words import slices

SIZES = (2, 3)
BITS = 16
#: Texts of each language that the regression is fitted on, at most (about).
SAMPLE_PER_LANGUAGE = 1500
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``weights[l, s]``: what an n-gram of slot s adds to language l, inverse document frequency included."""

    languages: list[str]
    weights: np.ndarray
    temperature: float


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, docs = np.zeros(1 << BITS, np.int64), 0
    for batch in slices(batches):
        code, offsets = characters(batch.column("text"))
        grams = [slots(code, size, BITS) for size in SIZES]
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            seen = np.zeros(1 << BITS, bool)
            for size, g in zip(SIZES, grams, strict=True):
                seen[g[a : max(a, b - size + 1)]] = True
            found += seen
        docs += batch.num_rows
    yield pa.RecordBatch.from_arrays([pa.array([np.append(found, docs)], pa.list_(pa.int64()))], ["found"])


def _vectors(batches: Iterator[pa.RecordBatch], idf: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Relative frequency times inverse document frequency, for the n-grams that a text has."""
    for batch in slices(batches):
        code, offsets = characters(batch.column("text"))
        grams, at, values = [slots(code, size, BITS) for size in SIZES], [], []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            slot, count = np.unique(np.concatenate([g[a : max(a, b - n + 1)] for n, g in zip(SIZES, grams, strict=True)]), return_counts=True)
            at.append(slot.astype(np.int32))
            values.append((count / max(1, count.sum()) * idf[slot]).astype(np.float32))
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(at, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))], ["lang", "slots", "values"])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _fit(rows: list[tuple[int, np.ndarray, np.ndarray]], n_labels: int, rate: float = 0.5, l1: float = 1e-4, l2: float = 1e-3, epochs: int = 4) -> np.ndarray:
    """Follow the regularised leader: each weight comes in closed form from its summed gradients ``z`` and squared
    gradients ``n``, and is zero while ``|z|`` is within the L1 penalty."""
    z, n = np.zeros((n_labels, 1 << BITS)), np.zeros((n_labels, 1 << BITS))
    weights = lambda z, n: np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((1e-3 + np.sqrt(n)) / rate + l2))
    order = np.random.default_rng(1)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            label, at, x = rows[k]
            w = weights(z[:, at], n[:, at])
            error = _softmax(w @ x)
            error[label] -= 1
            gradient = error[:, None] * x
            squares = n[:, at] + gradient**2
            z[:, at] += gradient - (np.sqrt(squares) - np.sqrt(n[:, at])) / rate * w
            n[:, at] = squares
    return weights(z, n)


def fit_languages(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs`` (``doc_id``, ``text``, ``lang``); rows without text or language teach nothing. Without
    any, the model knows no language."""
    docs = docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    found = docs.select("text").mapInArrow(_document_frequencies, "found array<long>").select(F.posexplode("found").alias("slot", "n"))
    counts = np.zeros((1 << BITS) + 1)
    for slot, n in found.groupBy("slot").agg(F.sum("n")).collect():  # one row per slot of the table
        counts[slot] = n
    idf = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1
    sample = bounded_sample(docs, "doc_id", "lang", sample_per_language).select("lang", "text")
    schema = "lang string, slots array<int>, values array<float>"
    table = sample.mapInArrow(lambda batches: _vectors(batches, idf), schema).toArrow()
    labels = table["lang"].to_pylist()
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BITS), np.float32), 1.0)
    at, values = table["slots"].combine_chunks(), table["values"].combine_chunks()
    rows = [(languages.index(lang), at[i].values.to_numpy(), values[i].values.to_numpy() * 10) for i, lang in enumerate(labels)]
    rows = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
    apart = rows[: len(rows) // 5]
    weights = _fit(rows[len(apart) :], len(languages))
    outputs, truth = np.array([weights[:, a] @ x for _, a, x in apart]).reshape(len(apart), len(languages)), [label for label, _, _ in apart]
    loss = lambda t: -np.log(_softmax(outputs / t)[np.arange(len(apart)), truth] + 1e-12).sum()
    temperature = min(np.geomspace(0.05, 20, 120), key=loss) if apart else 1.0
    return LanguageModel(languages, (weights * idf * 10).astype(np.float32), float(temperature))


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNDETERMINED], object)
    for batch in slices(batches):
        code, offsets = characters(batch.column("text"))
        sums, total = np.zeros((batch.num_rows, len(model.languages))), np.zeros(batch.num_rows)
        for size in SIZES:
            grams = slots(code, size, BITS)
            first, last = np.minimum(offsets[:-1], len(grams)), np.maximum(offsets[1:] - size + 1, 0)
            last = np.maximum(first, last)
            total += last - first
            for k, weights in enumerate(model.weights):
                sum_to = np.concatenate([[0], np.cumsum(weights[grams], dtype=np.float64)])
                sums[:, k] += sum_to[last] - sum_to[first]
        if model.languages:
            chance = _softmax(sums / np.maximum(total, 1)[:, None] / model.temperature)
            best = np.where(batch.column("letters").to_numpy(zero_copy_only=False), chance.argmax(axis=1), len(model.languages))
            score = np.where(best < len(model.languages), chance.max(axis=1), 0.0)
        else:
            best, score = np.zeros(batch.num_rows, int), np.zeros(batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the model's probability) for each row of ``docs`` (``doc_id``,
    ``text``). A text that is null or has no letter is ``und`` with score 0. Whole texts count, whatever their length."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return rows.mapInArrow(lambda batches: _predict(batches, shared.value), f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")

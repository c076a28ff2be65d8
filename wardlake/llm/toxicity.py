"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the n-grams that it has, each scaled by its naive Bayes log-count ratio: how much more often
toxic training texts have it than others. A logistic regression over the scaled features gives the score. It weighs every
n-gram of the training texts, under a penalty that leaves those at zero that tell nothing.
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
from wardlake.session import run_dir

SIZES = (4, 5, 6)
BITS = 20
#: Labelled texts of each class that the classifier is fitted on, at most (about). All their n-grams are weighed.
SAMPLE_PER_CLASS = 1000
#: What an n-gram's weight costs in training. A few texts alone can't pay for one.
PENALTY = 3e-4
AT_ONCE = 500  # n-grams that join the fit between two looks at all of them
BLOCK = 1 << 20  # pairs of text and n-gram that are added up at a time, to keep copies of them small


@dataclass
class ToxicityModel:
    """``weights`` by n-gram slot (0: the n-gram tells nothing) and the ``bias``."""

    weights: np.ndarray
    bias: float


def present(column: pa.Array, telling: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of each text, as (row, slot), sorted; only those that are ``telling``, if given."""
    code, offsets = characters(column)
    found = []
    for size in SIZES:
        grams = slots(code, size, BITS)
        at = np.arange(len(grams)) if telling is None else np.flatnonzero(telling[grams])
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + size <= offsets[row + 1]
        found.append((row[inside] << BITS) | grams[at[inside]])
    found = np.unique(np.concatenate(found))
    return found >> BITS, found & ((1 << BITS) - 1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=1 << 19):
        row, slot = present(batch.column("text"))
        first = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.ListArray.from_arrays(pa.array(first), pa.array(slot.astype(np.int32)))], ["toxic", "slots"])


def _sigmoid(outputs: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(outputs, -30, 30)))


def _sums(to: np.ndarray, of: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places, the sum of ``values[of[i]]`` over all i with that place in ``to[i]``."""
    sums = np.zeros(size)
    for at in range(0, len(to), BLOCK):
        sums += np.bincount(to[at : at + BLOCK], values[of[at : at + BLOCK]], size)
    return sums


def _descend(toxic: np.ndarray, row: np.ndarray, column: np.ndarray, scale: np.ndarray, w: np.ndarray, penalty: float, steps: int = 400) -> np.ndarray:
    """Weights that minimise the mean logistic loss plus ``penalty`` times their absolute sum, by accelerated proximal
    gradient steps from ``w``. The last weight is the bias, which isn't penalised."""
    n, size = len(toxic), len(scale)
    outputs = lambda v: _sums(row, column, v[:-1] * scale, n) + v[-1]
    back = lambda error: np.append(scale * _sums(column, row, error, size), error.sum()) / n
    probe = np.ones(size + 1)
    for _ in range(15):
        probe = back(outputs(probe / np.linalg.norm(probe)))
    rate = 3 / np.linalg.norm(probe)  # the loss bends at most a quarter as much as the features' products
    ahead, momentum = w, 1.0
    for _ in range(steps):
        moved = ahead - rate * back(_sigmoid(outputs(ahead)) - toxic)
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - rate * penalty, 0)
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = moved + (momentum - 1) / after * (moved - w), moved, after
    return w


def _logistic(toxic: np.ndarray, row: np.ndarray, column: np.ndarray, scale: np.ndarray, penalty: float = PENALTY) -> tuple[np.ndarray, float]:
    """Weights of the scaled features, most of them zero, and the bias.

    Only features whose weight would leave zero are worked on, the most telling first. After each fit all others are
    looked at again, until none is left out that would."""
    n, w, bias, active = len(toxic), np.zeros(len(scale)), float(np.log(toxic.mean() / (1 - toxic.mean()))), np.zeros(len(scale), bool)
    while True:
        error = _sigmoid(_sums(row, column, w * scale, n) + bias) - toxic
        pull = np.abs(scale * _sums(column, row, error, len(scale))) / n
        added = np.flatnonzero(~active & (pull > 1.02 * penalty))
        if not len(added):
            return w * scale, bias
        active[added[np.argsort(-pull[added])[:AT_ONCE]]] = True
        worked, inside = np.flatnonzero(active), active[column]
        fitted = _descend(toxic, row[inside], np.searchsorted(worked, column[inside]), scale[worked], np.append(w[worked], bias), penalty)
        w[worked], bias = fitted[:-1], float(fitted[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    Rows without a label or text teach nothing, and if only one class is left, every text gets that class's share as
    its score. The sample's ids are few enough to be sent to every task, so documents aren't shuffled.
    """
    spark = docs.sparkSession
    marked = bounded_sample(labels.filter("toxic in (0, 1)").select("doc_id", "toxic").distinct(), "doc_id", "toxic", sample_per_class)
    path = run_dir(spark, "toxicity-sample")
    docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(marked), "doc_id").select("text", F.col("toxic").cast("int")).write.parquet(path)
    sample = spark.read.parquet(path)
    table = spark.read.parquet(path).mapInArrow(_features, "toxic int, slots array<int>").toArrow().combine_chunks()
    toxic = table["toxic"].to_numpy()
    docs_of = np.bincount(toxic, minlength=2)
    if docs_of.min() == 0:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), -30.0 if docs_of[1] == 0 else 30.0)
    own = table["slots"].combine_chunks()
    row, slot = np.repeat(np.arange(len(own), dtype=np.int32), own.value_lengths().to_numpy()), own.flatten().to_numpy()
    found = np.stack([_sums(slot, row, (toxic == label).astype(float), 1 << BITS) for label in (0, 1)])
    seen = np.flatnonzero(found.sum(axis=0))
    share = (found[:, seen] + 1) / (docs_of[:, None] + 2)
    place, weights = np.zeros(1 << BITS, np.int32), np.zeros(1 << BITS, np.float32)
    place[seen] = np.arange(len(seen))
    column = place[slot]
    del table, own, slot
    weights[seen], bias = _logistic(toxic, row, column, np.log(share[1] / share[0]))
    return ToxicityModel(weights, bias)


def _scored(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    telling = model.weights != 0
    for batch in slices(batches):
        row, slot = present(batch.column("text"), telling)
        yield batch, _sigmoid(np.bincount(row, model.weights[slot], batch.num_rows) + model.bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) of each whole text. A null text counts as empty and
    gets the score of a text without any telling n-gram."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in _scored(batches, shared.value):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more, all columns as they were."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in _scored(batches, shared.value):
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(keep, docs.schema)

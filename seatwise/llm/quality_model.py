"""Text quality by a factorisation machine.

Features of a text are its words, hashed into buckets, and statistics of its
structure and metadata. The machine weighs every feature and, through a short
vector per feature, every pair of features; the pair terms are summed in
linear time as half the square of the summed vectors less the sum of their
squares.

The model is fitted on a bounded sample of labelled texts, of which only
features leave the tasks; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.textscan import Words, scan_words, slices

BUCKETS, RANK = 4096, 6
#: Text bytes whose features are held at once, in every Python worker of an executor.
SLICE_BYTES = 1 << 19
#: Labelled texts that a model learns from, chosen by a hash of their ids.
SAMPLE_ROWS = 12_000
EPOCHS, BATCH, RATE, DECAY = 8, 128, 0.02, 1e-5
#: Small samples are read more often, until the model has taken so many steps.
STEPS = 600

_CLASSES = {
    "symbols": b"#*$%&|<>", "capitals": bytes(range(ord("A"), ord("Z") + 1)), "digits": b"0123456789",
    "stops": b".?", "commas": b",;:", "calls": b"!", "lines": b"\n", "other_bytes": bytes(range(128, 256)),
}
#: Statistics after the classes' shares: words, letters per word, distinct
#: words, share of the most frequent word, and the metadata.
N_STATISTICS = len(_CLASSES) + 4


def statistics(words: Words) -> np.ndarray:
    """Structure of each text, as numbers near 0 to 1. An empty text has 0s."""
    data, offsets = words.data, words.offsets
    size = np.maximum(np.diff(offsets), 1)
    out = np.zeros((len(offsets) - 1, N_STATISTICS), np.float32)
    for i, members in enumerate(_CLASSES.values()):
        table = np.zeros(256, bool)
        table[list(members)] = True
        so_far = np.concatenate(([0], np.cumsum(table[data], dtype=np.int64)))
        out[:, i] = np.sqrt(np.diff(so_far[offsets]) / size)
    n = words.counts
    out[:, -4] = np.log1p(n) / 10
    out[:, -3] = size / np.maximum(n, 1) / 20 * (n > 0)
    return out


def features(texts: pa.Array, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features as (text, feature, value), ordered by text."""
    words = scan_words(texts)
    n_texts = len(words.counts)
    cells = words.text_of_word() * BUCKETS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64)
    cells, counts = np.unique(cells, return_counts=True)
    text, bucket = np.divmod(cells, BUCKETS)
    weight = np.sqrt(counts).astype(np.float32)
    norm = np.sqrt(np.bincount(text, counts, minlength=n_texts))
    dense = statistics(words)
    total = np.maximum(words.counts, 1)
    dense[:, -2] = np.bincount(text, minlength=n_texts) / total
    top = np.zeros(n_texts)
    np.maximum.at(top, text, counts)
    dense[:, -1] = top / total
    dense = np.concatenate((dense, metadata.astype(np.float32)), axis=1)
    width = dense.shape[1]
    where = np.concatenate((text, np.repeat(np.arange(n_texts), width)))
    order = np.argsort(where, kind="stable")
    return (where[order], np.concatenate((bucket, np.tile(BUCKETS + np.arange(width), n_texts)))[order],
            np.concatenate((weight / norm[text], dense.ravel())).astype(np.float32)[order])


def _metadata(columns: list[pa.Array], rows: int) -> np.ndarray:
    """Numbers about a text, on a logarithmic scale; missing ones are 0."""
    if not columns:
        return np.zeros((rows, 0))
    return np.stack([np.log1p(np.abs(np.nan_to_num(
        pc.fill_null(c.cast(pa.float64()), 0).to_numpy(zero_copy_only=False), posinf=0, neginf=0))) / 20
        for c in columns], axis=1)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  #: one per feature
    factors: np.ndarray  #: a row per feature

    def score(self, text: np.ndarray, feature: np.ndarray, value: np.ndarray, n_texts: int) -> np.ndarray:
        """Chance of label 1 for each text."""
        starts = np.searchsorted(text, np.arange(n_texts))
        parts = self.factors[feature] * value[:, None]
        summed = np.add.reduceat(parts, starts)
        squares = np.add.reduceat((parts * parts).sum(axis=1), starts)
        line = np.add.reduceat(self.weights[feature] * value, starts)
        z = self.bias + line + 0.5 * ((summed * summed).sum(axis=1) - squares)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30).astype(np.float64)))


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_features: int) -> FactorisationMachine:
    """Fit by Adam on the log loss; ``rows`` hold each text's features and values."""
    rng = np.random.default_rng(1)
    chance = (labels.sum() + 1) / (len(labels) + 2)
    state = np.zeros((n_features, RANK + 1), np.float32)  # weight, then factors
    state[:, 1:] = rng.normal(0, 0.05, (n_features, RANK))
    first, second, step = np.zeros_like(state), np.zeros_like(state), 0
    bias = float(np.log(chance / (1 - chance)))
    for _ in range(max(EPOCHS, -(-STEPS * BATCH // len(rows))) if len(rows) else 0):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), BATCH):
            chosen = order[at:at + BATCH]
            x = np.zeros((len(chosen), n_features), np.float32)
            for i, row in enumerate(chosen):
                x[i, rows[row][0]] = rows[row][1]
            v = state[:, 1:]
            summed, squared = x @ v, x * x
            z = bias + x @ state[:, 0] + 0.5 * ((summed ** 2).sum(1) - squared @ (v * v).sum(1))
            error = ((1 / (1 + np.exp(-np.clip(z, -30, 30)))) - labels[chosen]).astype(np.float32) / len(chosen)
            slope = np.empty_like(state)
            slope[:, 0] = x.T @ error
            slope[:, 1:] = x.T @ (summed * error[:, None]) - v * (squared.T @ error)[:, None]
            slope += DECAY * state
            step += 1
            first += 0.1 * (slope - first)
            second += 0.001 * (slope * slope - second)
            state -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
            bias -= RATE * float(error.sum())
    return FactorisationMachine(bias, state[:, 0].copy(), state[:, 1:].copy())


def fit(documents: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), id_column: str = "doc_id",
        text_column: str = "text") -> FactorisationMachine:
    """Fit on at most ``SAMPLE_ROWS`` documents of ``labels(id, label)``.

    The sample is drawn from the ids alone; then each task takes the chosen
    texts from its own part of the documents. Of several texts with one id the
    smallest counts. Labels other than 0 and 1 and documents without one are
    left out. Without any labelled document the model gives every text a chance
    of one half.
    """
    known = labels.select(F.col(id_column), F.col("label").cast("int").alias("_label")).where("_label in (0, 1)").distinct()
    order = F.xxhash64(id_column)
    chosen = known.join(documents.select(id_column), id_column, "left_semi").orderBy(
        order, id_column, "_label").limit(SAMPLE_ROWS)
    sample = documents.select(id_column, F.struct(F.col(text_column).alias("text"), *metadata).alias("document")).join(
        F.broadcast(chosen), id_column).groupBy(order.alias("_order"), id_column, "_label").agg(
        F.min("document").alias("document")).select("_order", "_label", "document.*")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                text, feature, value = features(
                    part.column("text"), _metadata([part.column(c) for c in metadata], part.num_rows))
                ends = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("_order"), part.column("_label"), pa.ListArray.from_arrays(ends, pa.array(feature.astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(value))], names=["order", "label", "features", "values"])

    rows = sample.mapInArrow(extract, "order bigint, label int, features array<int>, values array<float>").toArrow().sort_by(
        [("order", "ascending"), ("label", "ascending")])
    found = [(f.values.to_numpy(), v.values.to_numpy()) for f, v in zip(rows.column("features"), rows.column("values"))]
    return fit_machine(found, rows.column("label").to_numpy(), BUCKETS + N_STATISTICS + len(metadata))


def quality(model: FactorisationMachine, text: Column, *metadata: Column) -> Column:
    """Score of a text between 0 and 1; higher means label 1 is likelier.

    ``metadata`` are the columns that the model was fitted with, in their
    order. Missing texts score as empty ones, equal rows score alike.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, *columns], names=["text", *map(str, range(len(columns)))])
        out = [np.zeros(0)]
        for part in slices(batch, "text", SLICE_BYTES):
            found = features(part.column("text"), _metadata(part.columns[1:], part.num_rows))
            out.append(model.score(*found, part.num_rows))
        return pa.array(np.concatenate(out))

    return score(text, *metadata)

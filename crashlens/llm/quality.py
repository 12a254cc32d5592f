"""Scoring document quality with supervised subword embeddings.

Every word and every run of ``GRAM`` bytes of a text is hashed to one of
``BUCKETS`` learned vectors. A word also adds one of two vectors that tell
whether it repeats the word before it. The document is the average of its vectors, and a
softmax layer turns that into the chance of either label. Vectors and layer are
trained together by stochastic gradient descent in NumPy, on a bounded sample
of labelled documents.

The layer is linear, so for scoring each bucket's vector shrinks to one number:
its pull towards label 1. The table sent to the executors has a fixed size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.bytehash import Words, slices, text_buffer
from crashlens.llm.common import documents_of, labelled_sample

BUCKETS = 1 << 16
GRAM = 4


@dataclass(frozen=True)
class QualityModel:
    """``pull`` of each bucket towards label 1, and the constant added to their average."""

    pull: np.ndarray
    bias: float


def subword_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and all byte runs, each with the first entry of every text plus the total."""
    words = Words(data, offsets)
    hashes = words.hashes(lower=False)
    # Two entries a word: the word, and whether it repeats the one before it.
    word_buckets = np.empty(2 * len(hashes), np.int32)
    word_buckets[::2] = hashes >> np.uint64(48)
    word_buckets[1::2] = 0
    lowered = words.hashes()
    word_buckets[3::2] = lowered[1:] == lowered[:-1]
    size = np.maximum(len(data) - GRAM + 1, 0)
    runs = np.zeros(size, np.uint32)
    for i in range(GRAM):
        runs |= data[i : i + size].astype(np.uint32) << np.uint32(8 * i)
    run_buckets = ((runs * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int32)
    # A run that reaches into the next text belongs to none; it gets the last place of its text's span.
    first = np.minimum(offsets, size)
    last = np.minimum(np.maximum(offsets[1:] - GRAM + 1, offsets[:-1]), size)
    return word_buckets, 2 * words.first, run_buckets, np.stack([first[:-1], last])


def _sums(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The sum of ``values`` from each ``first`` up to each ``last``."""
    running = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return running[last] - running[first]


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct buckets and their shares of all its entries."""
    for batch in batches:
        ids, shares = [], []
        for text in batch.column("text"):
            data, offsets = text_buffer(pa.array([text.as_py()], pa.string()))
            word_buckets, _, run_buckets, span = subword_buckets(data, offsets)
            entries = np.concatenate([word_buckets, run_buckets[span[0, 0] : span[1, 0]]])
            found, counts = np.unique(entries, return_counts=True)
            ids.append(found.astype(np.int32).tobytes())
            shares.append((counts / max(1, len(entries))).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(ids, pa.binary()), pa.array(shares, pa.binary())], ["label", "ids", "shares"]
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 4000,
    dims: int = 8,
    epochs: int = 12,
    rate: float = 30.0,
    batch: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Learn from the texts of labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; null rows are skipped). At
    most ``sample_rows`` of them are used, picked by a hash of doc_id, so that
    the training set fits on the driver whatever the corpus. Whole texts are
    read. Without labelled documents every score is 0.5.
    """
    rows = labelled_sample(docs, labels, sample_rows).mapInArrow(_count_buckets, "label int, ids binary, shares binary")
    table = rows.toPandas().sort_values(["label", "ids", "shares"])  # tasks end in any order
    if table.empty:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    y = table["label"].to_numpy(np.float64)
    ids = [np.frombuffer(x, np.int32) for x in table["ids"]]
    shares = [np.frombuffer(x, np.float32) for x in table["shares"]]
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, dims))
    layer = rng.normal(0, 0.5, (dims, 2))
    bias = np.log([(y == 0).mean() + 1e-3, (y == 1).mean() + 1e-3])
    steps, step = epochs * -(-len(y) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            rows_now = order[at : at + batch]
            size = [len(ids[i]) for i in rows_now]
            flat, part = np.concatenate([ids[i] for i in rows_now]), np.concatenate([shares[i] for i in rows_now])
            owner = np.repeat(np.arange(len(rows_now)), size)
            weights = np.zeros((len(rows_now), dims))
            used = vectors[flat] * part[:, None]
            for d in range(dims):
                weights[:, d] = np.bincount(owner, used[:, d], len(rows_now))
            scores = weights @ layer + bias
            chance = np.exp(scores - scores.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            error = chance.copy()
            error[np.arange(len(rows_now)), y[rows_now].astype(int)] -= 1
            now = rate * (1 - step / steps) / len(rows_now)
            # Two labels: the errors are opposite, so one count of buckets serves all dimensions.
            hit = np.bincount(flat, part * error[owner, 1], BUCKETS)
            seen = np.flatnonzero(hit)
            change = np.outer(hit[seen], layer[:, 1] - layer[:, 0])
            layer -= now / rate * (weights.T @ error)
            bias -= now / rate * error.sum(0)
            vectors[seen] -= now * change
            step += 1
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def scorer(model: QualityModel) -> Callable[[Column], Column]:
    """A column function from a text to its chance, 0 to 1, of label 1."""
    pull, bias = model.pull, model.bias

    @F.arrow_udf("double")
    def chance(text: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in slices(pa.RecordBatch.from_arrays([text], ["text"])):
            data, offsets = text_buffer(part.column(0))
            word_buckets, first, run_buckets, span = subword_buckets(data, offsets)
            total = _sums(pull[word_buckets], first[:-1], first[1:]) + _sums(pull[run_buckets], span[0], span[1])
            entries = np.diff(first) + span[1] - span[0]
            out.append(1 / (1 + np.exp(-np.clip(total / np.maximum(entries, 1) + bias, -500, 500))))
        return pa.array(np.concatenate(out))

    return chance


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document: the chance, 0 to 1, of label 1.

    Whole texts count. A null or empty text has no vectors and gets the chance
    that the layer's constant gives. One row comes back for every input row.
    """
    return documents_of(docs).select("doc_id", scorer(model)(F.col("text")).alias("score"))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    return docs.where(scorer(model)(F.col("text")) >= threshold)

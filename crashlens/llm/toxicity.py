"""Scoring toxicity with a counterfactually regularised linear classifier.

The model is a logistic regression on how densely words and word stems occur
in a text, with an L1 penalty that leaves only telling ones. Training also takes
every labelled text that names a group of people, makes versions of it that name
each other group of the kind, and one with an unknown word there, and penalises
the difference between the scores of a text and its versions. A group's mere
mention therefore moves a score neither up nor down, which keeps neutral texts
about people from being called toxic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashlens.llm.bytehash import LOWER, Words, slices, span_hashes, text_buffer
from crashlens.llm.common import documents_of, labelled_sample

BITS = 18

#: Lengths in bytes of the word beginnings that stand for a stem with any ending.
STEM_BYTES = (5, 6, 7, 8, 9)

#: Terms that can stand for one another in a sentence, by kind.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives", "citizens"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)

#: A feature's value is its occurrences times this, over this plus the text's words:
#: about 1 for one word in 50, and little for a single chance hit in a long text.
PER_WORDS = 50.0

#: Words are runs of ASCII letters and of bytes beyond ASCII; all else separates them.
_SEPARATES = np.ones(256, bool)
_SEPARATES[128:] = False
_SEPARATES[65:91] = _SEPARATES[97:123] = False


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each hashed word or stem, and the constant."""

    weights: np.ndarray
    bias: float


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed words and stems of all texts, the number of the text each is in, and the value of one occurrence by text."""
    words = Words(*text_buffer(column), _SEPARATES)
    length = words.end - words.start
    text = np.repeat(np.arange(len(column)), words.count)
    longer = [np.flatnonzero(length > n) for n in STEM_BYTES]
    which = np.concatenate([np.arange(len(length)), *longer])
    end = np.concatenate([words.end, *[words.start[i] + n for i, n in zip(longer, STEM_BYTES, strict=True)]])
    hashes = span_hashes(LOWER[words.data], words.start[which], end)
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64), text[which], PER_WORDS / (PER_WORDS + words.count)


def _words_of(column: pa.Array) -> np.ndarray:
    """The hash of every whole word, in order."""
    words = Words(*text_buffer(column), _SEPARATES)
    return span_hashes(LOWER[words.data], words.start, words.end)


class Swaps:
    """Rewrites texts by swapping the terms of one kind for one another."""

    def __init__(self, kinds: Sequence[Sequence[str]]):
        terms = [(kind, term) for kind, terms in enumerate(kinds) for term in terms]
        self.kind = np.array([kind for kind, _ in terms], np.int64)
        self.features = [features(pa.array([term]))[0] for _, term in terms]
        hashes = np.concatenate([np.zeros(0, np.uint64), *[_words_of(pa.array([term])) for _, term in terms]])
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def versions(self, text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """What changes in a text's feature counts, for each version of it.

        A version has one term in all places where the text names any of its
        kind, or an unknown word. The other words stay, so only the features of
        the swapped words differ between the text and its version.
        """
        if not len(self.hashes):
            return
        words = _words_of(text)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        named = np.bincount(self.order[at[self.hashes[at] == words]], minlength=len(self.kind))
        for kind in np.unique(self.kind[named > 0]):
            of_kind = np.flatnonzero(self.kind == kind)
            gone = np.concatenate([np.repeat(self.features[term], named[term]) for term in of_kind])
            for put in [*of_kind, None]:
                new = np.zeros(0, np.int64) if put is None else np.repeat(self.features[put], named[of_kind].sum())
                changed, place = np.unique(np.concatenate([gone, new]), return_inverse=True)
                count = np.bincount(place, np.repeat([-1.0, 1.0], [len(gone), len(new)]))
                if count.any():
                    yield changed[count != 0], count[count != 0]


def _describe(kinds: Sequence[Sequence[str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The distinct features of each text with their values, and what each swapped version changes in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        swaps = Swaps(kinds)
        for batch in batches:
            rows = []
            for i, label in enumerate(batch.column("label").to_pylist()):
                text = batch.column("text").slice(i, 1)
                found, _, value = features(text)
                found, counts = np.unique(found, return_counts=True)
                versions = list(swaps.versions(text))
                rows.append(
                    {
                        "label": label,
                        "ids": found.astype(np.int32).tobytes(),
                        "values": (counts * value[0]).astype(np.float32).tobytes(),
                        "changed": [ids.astype(np.int32).tobytes() for ids, _ in versions],
                        "changes": [(count * value[0]).astype(np.float32).tobytes() for _, count in versions],
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, _DESCRIBED)

    return run


_DESCRIBED = pa.schema(
    [
        ("label", pa.int32()),
        ("ids", pa.binary()),
        ("values", pa.binary()),
        ("changed", pa.list_(pa.binary())),
        ("changes", pa.list_(pa.binary())),
    ]
)


def _joined(parts: Sequence[bytes], kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Packed arrays end to end, and the number of the one that each entry is from."""
    arrays = [np.frombuffer(part, kind) for part in parts]
    return np.concatenate([np.zeros(0, kind), *arrays]), np.repeat(np.arange(len(arrays)), [len(x) for x in arrays])


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 6000,
    steps: int = 200,
    sparsity: float = 2e-4,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Learn from the texts of labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1: toxic; null rows are skipped). At
    most ``sample_rows`` of them are used, picked by a hash of doc_id, so that
    the training set fits on the driver whatever the corpus. Whole texts are
    read. Without labelled documents every score is 0.5.

    Minimises the logistic loss, plus ``sparsity`` times the absolute weights,
    plus ``fairness`` times the squared difference in score between a text and
    its swapped versions, before the logistic curve. That is a mean over all texts
    of the mean over a text's versions, and 0 for a text that names no group.
    Uses accelerated proximal gradient steps.
    """
    rows = labelled_sample(docs, labels, sample_rows).mapInArrow(
        _describe(identity_terms), "label int, ids binary, values binary, changed array<binary>, changes array<binary>"
    )
    table = rows.toPandas().sort_values(["label", "ids", "values"])  # tasks end in any order
    size = 1 << BITS
    if table.empty:
        return ToxicityModel(np.zeros(size, np.float32), 0.0)
    y = table["label"].to_numpy(np.float64)
    flat, owner = _joined(table["ids"], np.int32)
    value = _joined(table["values"], np.float32)[0].astype(float)
    versions = table["changed"].str.len().to_numpy(np.int64)
    swapped, swap = _joined([part for parts in table["changed"] for part in parts], np.int32)
    change = _joined([part for parts in table["changes"] for part in parts], np.float32)[0].astype(float)
    # How much each version's squared difference counts.
    share = fairness / len(y) / np.repeat(versions, versions)
    # A feature found in one or two texts cannot be told from noise.
    often = np.bincount(flat, minlength=size)
    shared = often[flat] > 2
    flat, owner, value = flat[shared], owner[shared], value[shared]
    # Each label weighs as much as the other, so rare toxic texts are not drowned.
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    weights, bias = np.zeros(size), 0.0
    ahead, ahead_bias, speed = weights.copy(), bias, 1.0

    def slope(w: np.ndarray, b: float) -> tuple[np.ndarray, float]:
        error = weight * (1 / (1 + np.exp(-np.clip(np.bincount(owner, value * w[flat], len(y)) + b, -500, 500))) - y)
        gradient = np.bincount(flat, value * error[owner], size)
        apart = np.bincount(swap, change * w[swapped], len(share))
        gradient += np.bincount(swapped, change * (2 * share * apart)[swap], size)
        return gradient, error.sum()

    # The step size comes from the loss's largest curvature, found by power iteration.
    direction = np.bincount(flat, minlength=size).astype(float)
    curvature = 1.0
    for _ in range(8):
        direction /= np.linalg.norm(direction) or 1.0
        along = 0.25 * weight * np.bincount(owner, value * direction[flat], len(y))
        direction = np.bincount(flat, value * along[owner], size)
        curvature = np.linalg.norm(direction) or 1.0
    # The penalty's curvature is at most the largest sum of absolute values in a row of its matrix.
    spread = 2 * share * np.bincount(swap, np.abs(change), len(share))
    step = 1 / (1.1 * curvature + 0.25 + np.bincount(swapped, np.abs(change) * spread[swap], size).max())
    for _ in range(steps):
        gradient, bias_gradient = slope(ahead, ahead_bias)
        moved = ahead - step * gradient
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        moved_bias = ahead_bias - step * bias_gradient
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead = moved + (speed - 1) / faster * (moved - weights)
        ahead_bias = moved_bias + (speed - 1) / faster * (moved_bias - bias)
        weights, bias, speed = moved, moved_bias, faster
    return ToxicityModel(weights.astype(np.float32), float(bias))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document: 0 to 1, higher for likelier toxic.

    Whole texts count. A null or empty text has no words and gets the score of
    the model's constant. One row comes back for every input row.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = sent.value.weights, sent.value.bias
        for batch in batches:
            for part in slices(batch):
                ids, text, value = features(part.column("text"))
                total = np.bincount(text, weights[ids], part.num_rows) * value
                chance = 1 / (1 + np.exp(-np.clip(total + bias, -500, 500)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(chance)], ["doc_id", "score"])

    return documents_of(docs).mapInArrow(run, "doc_id long, score double")

"""Scoring document quality with attention over passages.

Every passage is encoded; gated attention, learned from labels of whole
documents, decides how much each passage says about its document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the classifier is fitted on, at most about.
SAMPLE_DOCS = 6000
#: Bytes in a passage.
PASSAGE = 512
#: Bytes encoded at once.
CHUNK = 1 << 20
#: Classes of bytes: each letter in either case, digit, line break, white space, common and other punctuation, UTF-8 parts.
_CLASSES = 12
_CLASS = np.full(256, 9, np.int64)
_CLASS[128:192], _CLASS[192:] = 10, 11
for _k, _chars in enumerate(
    [b"aeiou", b"bcdfghjklmnpqrstvwxyz", b"AEIOU", b"BCDFGHJKLMNPQRSTVWXYZ", b"0123456789", b"\n", b" \t\r", b".,", b"'\"-:;?()"]
):
    _CLASS[list(_chars)] = _k
#: Hashed byte pairs counted as present or absent: texts that repeat themselves have few.
_PAIRS = 1024
FEATURES = 2 * _CLASSES + 2


def encode_passages(text: str | None) -> np.ndarray:
    """One row of features for each passage of the whole text; none for an empty one."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    parts = []
    for lo in range(0, len(data), CHUNK):
        part = data[lo : lo + CHUNK]
        owner = np.arange(len(part)) // PASSAGE
        count = int(owner[-1]) + 1
        size = np.bincount(owner, minlength=count)[:, None]
        share = np.bincount(owner * _CLASSES + _CLASS[part], minlength=count * _CLASSES).reshape(count, -1) / size
        pair = (part[:-1].astype(np.int64) * 31 + part[1:]) % _PAIRS
        seen = np.zeros((count, _PAIRS), bool)
        seen[owner[:-1], pair] = True
        variety = seen.sum(axis=1, keepdims=True) / np.sqrt(size)
        parts.append(np.hstack([share, np.sqrt(share), variety / 10, np.log(size) / 6]))
    return np.vstack(parts).astype(np.float32) if parts else np.empty((0, FEATURES), np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionClassifier:
    """Gated-attention multiple-instance learning: a bag of passages gets one label.

    Passage x becomes e = tanh(W x); its weight is the softmax over the bag of
    w * (tanh(V e) * sigmoid(U e)); the weighted mean of e is classified.
    """

    def __init__(self, hidden: int = 16, gate: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"W": (FEATURES, hidden), "V": (hidden, gate), "U": (hidden, gate), "w": (gate,), "c": (hidden,)}
        self.p = {k: rng.normal(0, 1 / math.sqrt(s[0]), s) for k, s in shapes.items()} | {"a": np.zeros(hidden), "b": np.zeros(1)}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        p, owner = self.p, np.repeat(np.arange(len(sizes)), sizes)
        e = np.tanh(x @ p["W"] + p["a"])
        t, g = np.tanh(e @ p["V"]), _sigmoid(e @ p["U"])
        s = (t * g) @ p["w"]
        s = np.exp(s - np.maximum.reduceat(s, starts)[owner])
        weight = s / np.add.reduceat(s, starts)[owner]
        z = np.add.reduceat(weight[:, None] * e, starts, axis=0)
        return owner, e, t, g, weight, z, _sigmoid(z @ p["c"] + p["b"])

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 400, rate: float = 0.02) -> AttentionClassifier:
        """Full-batch Adam on the log loss, both labels weighing the same; bags must not be empty."""
        x = np.vstack(bags).astype(np.float64)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = (x - self.mean) / self.scale
        sizes = np.array([len(b) for b in bags])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        share = labels.mean()
        weights = np.where(labels == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9)) / len(labels)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            p = self.p
            owner, e, t, g, weight, z, out = self._forward(x, starts, sizes)
            d_out = (out - labels) * weights
            d_z = d_out[:, None] * p["c"]
            d_weight = (e * d_z[owner]).sum(axis=1)
            d_s = weight * (d_weight - np.add.reduceat(weight * d_weight, starts)[owner])
            d_t, d_g = d_s[:, None] * p["w"] * g * (1 - t**2), d_s[:, None] * p["w"] * t * g * (1 - g)
            d_e = weight[:, None] * d_z[owner] + d_t @ p["V"].T + d_g @ p["U"].T
            d_h = d_e * (1 - e**2)
            grads = {
                "W": x.T @ d_h, "a": d_h.sum(axis=0), "V": e.T @ d_t, "U": e.T @ d_g,
                "w": (t * g).T @ d_s, "c": z.T @ d_out, "b": d_out.sum(keepdims=True),
            }
            for k, grad in grads.items():
                grad = grad + 1e-4 * p[k]
                first[k] = 0.9 * first[k] + 0.1 * grad
                second[k] = 0.999 * second[k] + 0.001 * grad**2
                p[k] = p[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def score(self, bag: np.ndarray) -> float:
        """Probability of label 1; a bag without passages gets that of no evidence."""
        if not len(bag):
            return float(_sigmoid(self.p["b"])[0])
        x = (bag - self.mean) / self.scale
        return float(self._forward(x, np.array([0]), np.array([len(x)]))[-1][0])


def fit_quality(labelled: DataFrame) -> AttentionClassifier:
    """Fit the classifier on ``labelled(text, quality)``, of which about ``SAMPLE_DOCS`` rows are used.

    The sample is chosen by a hash of the text and, if there is one, ``doc_id``,
    so that copies are thinned like other rows.  The executors encode it; the
    driver gets feature rows only.  Rows without label or text say nothing.
    Without both labels the classifier stays untrained.
    """
    chosen_by = F.xxhash64(*[c for c in ("doc_id", "text") if c in labelled.columns])
    labelled = labelled.where("quality IN (0, 1) AND length(text) > 0")
    labelled = labelled.select("text", F.col("quality").cast("int"), chosen_by.alias("hash"))
    share = max(1, math.ceil(labelled.count() / SAMPLE_DOCS))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [encode_passages(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(bags, pa.binary()), batch.column("quality")], ["bag", "quality"])

    sample = labelled.where(F.pmod("hash", F.lit(share)) == 0).drop("hash")
    rows = sorted(map(tuple, sample.mapInArrow(encode, "bag binary, quality int").collect()))
    labels = np.array([label for _, label in rows])
    if len(set(labels.tolist())) < 2:
        return AttentionClassifier()
    return AttentionClassifier().fit([np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b, _ in rows], labels)


def score_quality(docs: DataFrame, model: AttentionClassifier) -> DataFrame:
    """Add ``score``, the probability that a document is good, from its whole text.

    Null and empty texts get the score of no evidence.  All other columns stay
    as they are; an existing ``score`` is replaced.
    """
    docs = docs.drop("score")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(encode_passages(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)

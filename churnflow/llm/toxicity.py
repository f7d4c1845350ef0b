"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of all character 3- to 5-grams of its
words, so a misspelt or inflected word shares most of its vectors with the
form seen in training. Embeddings and softmax are trained together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.arrays import starts_of, text_slices

BUCKETS = 1 << 18
SIZES = (3, 4, 5)
DIMENSIONS = 8
MAX_LABELLED = 2400
MIN_TEXTS = 3  # texts that must hold a subword before it gets a vector
SHRINK = 0.7  # pull of unhelpful subword vectors towards zero
SCORES = "doc_id long, score double, predicted int"


def subwords(parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of each part's words, and the part each comes from."""
    clean = pc.replace_substring_regex(pc.utf8_lower(parts), r"[^\p{L}\p{N}]+", " ")
    lengths = pc.utf8_length(clean).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    joined = "".join(f" {p} " for p in clean.to_pylist())
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(parts)), lengths)
    blank = np.concatenate([[0], np.cumsum(codes == 32)])
    found, owners = [], []
    for size in SIZES:
        n = len(codes) - size + 1
        if n <= 0:
            continue
        mixed = np.full(n, size, dtype=np.uint64)
        for i in range(size):
            mixed = (mixed ^ codes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        inner = blank[size - 1:size - 1 + n] - blank[1:n + 1]
        good = (inner == 0) & (owner[:n] == owner[size - 1:])
        found.append((mixed[good] % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(owner[:n][good])
    return (np.concatenate(found), np.concatenate(owners)) if found else (np.zeros(0, np.int64),) * 2


@dataclass
class ToxicityModel:
    """Weight of each subword bucket in the log-odds of a toxic text, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; a text without words gets the bias alone."""
        split = pc.split_pattern(texts, " ")
        ends = split.offsets.to_numpy().astype(np.int64)
        parts = split.flatten().dictionary_encode()
        buckets, owner = subwords(parts.dictionary)
        sums = np.bincount(owner, weights=self.weights[buckets], minlength=len(parts.dictionary))
        counts = np.bincount(owner, minlength=len(parts.dictionary))
        at, ends = parts.indices.to_numpy(), ends - ends[0]
        total = np.diff(np.concatenate([[0.0], np.cumsum(sums[at])])[ends])
        number = np.diff(starts_of(counts[at])[ends])
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(number, 1) + self.bias, -50, 50)))


def train(texts: list[str], toxic: np.ndarray, epochs: int = 200, rate: float = 0.3) -> ToxicityModel:
    """Fit embeddings and softmax on whole texts by full-batch Adam; the same rows give the same model.

    After each step every subword vector shrinks by a fixed length, so only
    subwords that help to tell the classes apart keep one.
    """
    cells, shares = [], []
    for i, text in enumerate(texts):
        buckets, _ = subwords(pa.array([text or ""], pa.large_string()))
        own, counts = np.unique(buckets, return_counts=True)
        cells.append(own + i * BUCKETS)
        shares.append(counts / max(1, counts.sum()))
    cell, share = np.concatenate(cells), np.concatenate(shares)
    text, bucket = cell // BUCKETS, cell % BUCKETS
    common = np.bincount(bucket, minlength=BUCKETS)[bucket] >= MIN_TEXTS
    text, share = text[common], share[common]
    used, bucket = np.unique(bucket[common], return_inverse=True)
    rng = np.random.default_rng(0)
    values = [rng.normal(0, 0.1, (len(used), DIMENSIONS)), rng.normal(0, 0.3, (DIMENSIONS, 2)), np.zeros(2)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, epochs + 1):
        vectors, softmax, bias = values
        # With two classes the softmax depends on the difference of the logits alone.
        logit = np.bincount(text, share * (vectors @ (softmax[:, 1] - softmax[:, 0]))[bucket], len(texts))
        chance = 1 / (1 + np.exp(-np.clip(logit + bias[1] - bias[0], -50, 50)))
        error = (chance - toxic) / len(texts)
        pulled = np.bincount(bucket, share * error[text], len(used))
        pulled = np.stack([-pulled, pulled], 1)
        slopes = [pulled @ softmax.T, vectors.T @ pulled, np.array([-error.sum(), error.sum()])]
        for i, slope in enumerate(slopes):
            mean, square = moments[i]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            values[i] = values[i] - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        norms = np.linalg.norm(values[0], axis=1, keepdims=True)
        values[0] *= np.maximum(0, 1 - rate * SHRINK / np.maximum(norms, 1e-9))
        if step % 20 == 0:
            live = values[0].any(axis=1)
            kept = live[bucket]
            text, share, bucket = text[kept], share[kept], (np.cumsum(live) - 1)[bucket[kept]]
            used, values[0], moments[0] = used[live], values[0][live], tuple(m[live] for m in moments[0])
    vectors, softmax, bias = values
    weights = np.zeros(BUCKETS)
    weights[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Train on at most ``max_labelled`` labelled documents, up to a third of them toxic.

    A fifth of all documents, those whose id as text has a CRC-32 divisible
    by 5, never takes part. Without labelled rows every text gets a score of 0.
    """
    key = F.col("doc_id").cast("long")
    open_labels = labels.select(key.alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where(
        ~held_out("doc_id") & F.col("toxic").isin(0, 1))
    third = max_labelled // 3
    chosen = [open_labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
              for c, n in ((0, max_labelled - third), (1, third))]
    rows = docs.select(key.alias("doc_id"), "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").toPandas()
    if rows.empty:
        return ToxicityModel(np.zeros(BUCKETS), -50.0)
    rows = rows.sort_values("doc_id", kind="stable")
    return train(rows["text"].tolist(), rows["toxic"].to_numpy())


def held_out(column: str) -> Column:
    """Whether a document is kept out of training."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (doc_id, text) with a toxicity ``score`` from 0 to 1 and ``predicted`` 0 or 1.

    Null texts count as empty; every row is kept, repeated ids included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                chance = shared.value.score(texts)
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "score": chance,
                                                  "predicted": pa.array(chance >= 0.5, pa.bool_()).cast(pa.int32())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORES)

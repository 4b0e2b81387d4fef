"""Text quality from supervised subword embeddings.

Every word, word pair and run of three or four bytes has a vector in a hashed
table. A text is the average of its vectors; a softmax layer turns that into
the probability of good quality. Vectors and layer are learned together by
stochastic gradient descent on labelled texts.

The layer is linear, so once trained each feature has one number: its vector's
part in the difference of the two outputs. Scoring averages these numbers over
a whole text, which gives the same result as averaging the vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.words import hash_words, mix, text_slices

BUCKETS = 1 << 17
WIDTH = 8
#: Labelled texts that the model is fitted on, at most; all when there are fewer.
TRAINING_TEXTS = 6000
#: A feature's share in a text is small, so vectors move this much faster than the layer.
VECTOR_GAIN = 50.0


@dataclass(frozen=True)
class QualityModel:
    """Score of each feature bucket and of a text without features."""

    scores: np.ndarray
    bias: float


def features(offsets: np.ndarray, data: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(buckets, first, end) of words, word pairs and byte runs; text i has the buckets from first[i] to end[i]."""
    words, bounds = hash_words(offsets, data)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) > 1 else words[:0]
    out = [((hashes % np.uint64(BUCKETS)).astype(np.int32), *_inside(bounds, size)) for size, hashes in ((1, words), (2, pairs))]
    value = data.astype(np.uint32)
    for size in (3, 4):
        runs = np.zeros(max(0, len(data) - size + 1), np.uint32)
        for k in range(size):
            runs = runs * np.uint32(0x01000193) + value[k : k + len(runs)]
        runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(33 - BUCKETS.bit_length())
        out.append((runs.astype(np.int32), *_inside(offsets, size)))
    return out


def _inside(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``size`` begin and end that lie within one text; both equal for a text that is too short."""
    end = np.maximum(bounds[1:] - size + 1, 0)
    return np.minimum(bounds[:-1], end), end


def _counts(batches):
    """Each text's feature buckets with their share in the average; at most one entry for each bucket."""
    for batch in batches:
        buckets, shares = [], []
        for _, offsets, data in text_slices(batch.column(1)):
            for i in range(len(offsets) - 1):
                own = features(np.array([0, offsets[i + 1] - offsets[i]]), data[offsets[i] : offsets[i + 1]])
                found, times = np.unique(np.concatenate([b for b, _, _ in own]), return_counts=True)
                buckets.append(found.astype(np.int32).tobytes())
                shares.append((times / max(1, times.sum())).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())], names=["label", "buckets", "shares"])


def train_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", epochs: int = 8, rate: float = 0.5) -> QualityModel:
    """Fit on the rows of ``labelled``; the caller bounds their number.

    Only hashed features, a fixed number for each text at most, reach the
    driver. Rows whose label is neither 0 nor 1 are left out; with no rows the
    model gives every text 0.5.
    """
    rows = labelled.select(F.col(label_col).cast("int"), F.col(text_col).cast("string")).filter(F.col(label_col).isin(0, 1))
    found = rows.mapInArrow(_counts, "label int, buckets binary, shares binary").toArrow()
    model = _fitted(found, epochs, rate)
    # Give the features' memory back before the next stage needs it.
    del found
    pa.default_memory_pool().release_unused()
    return model


def _fitted(found: pa.Table, epochs: int, rate: float) -> QualityModel:
    """Stochastic gradient descent over the hashed features of some texts."""
    labels = found["label"].to_numpy()
    # The features stay where they arrived; these only point to them.
    texts = [(np.frombuffer(b.as_buffer(), np.int32), np.frombuffer(s.as_buffer(), np.float32)) for b, s in zip(found["buckets"], found["shares"], strict=True)]
    rng = np.random.default_rng(7)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(texts), 0
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            buckets, shares = texts[i]
            now = rate * (1 - step / steps)
            step += 1
            hidden = shares @ vectors[buckets]
            out = np.exp((logits := hidden @ layer + bias) - logits.max())
            error = out / out.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= now * np.outer(hidden, error)
            bias -= now * 0.1 * error
            vectors[buckets] -= (now * VECTOR_GAIN) * np.outer(shares, back)
    towards = layer[:, 1] - layer[:, 0]
    return QualityModel((vectors @ towards).astype(np.float32), float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row: the probability of good quality, read from the whole text.

    A null or empty text gets the score of a text without features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        for batch in batches:
            scores = []
            for _, offsets, data in text_slices(batch.column(1)):
                total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
                for buckets, first, end in features(offsets, data):
                    summed = np.concatenate([[0.0], np.cumsum(model.scores[buckets], dtype=np.float64)])
                    total += summed[end] - summed[first]
                    count += end - first
                scores.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + model.bias, -50, 50))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores or [np.zeros(0)]))], names=["doc_id", "score"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(score, f"doc_id {kind}, score double")


def fold(id_col: str, folds: int) -> Column:
    """A row's fold from 0, by the checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def fit_from_labels(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS, held_out: int = 1) -> QualityModel:
    """Train on up to ``texts`` labelled documents, half of each label where possible, none of fold ``held_out`` of 3."""
    usable = labels.filter((fold("doc_id", 3) != held_out) & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    chosen = [usable.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts // 2) for q in (0, 1)]
    return train_quality(docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and class of every document, learned from the labelled ones outside the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_from_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_quality(docs, model)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Find training documents that contain benchmark items.

The benchmark items form a small inverted index with BM25 weights. Every
document is read in overlapping passages, each long enough to hold an item
whole, and each passage is a query. Items are grouped into blocks with the
largest weight that each term reaches in a block. Terms found in many items
are not looked up at first: a block keeps their largest possible sum. A passage
only scores the items of blocks whose bound reaches the threshold, so every
item above the threshold is found. What is found is verified: the passage must
hold enough of the item's question and of its answer, as runs of five words; a
shorter question or answer is one run of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.words import SHINGLE_WORDS, Words, shingles, word_slices

K1, B = 1.2, 0.75
#: Least share of an item's own BM25 score, and of its question's and answer's word runs.
SCORE, OVERLAP = 0.5, 0.5
BLOCK_ITEMS = 2
#: Items in one index; further ones go into further indexes.
INDEX_ITEMS = 10_000


class ItemIndex:
    """Inverted index over items of similar length; weights are shares of each item's score against itself."""

    def __init__(self, ids: list[int], questions: list[np.ndarray], answers: list[np.ndarray]):
        words = [np.concatenate(pair) for pair in zip(questions, answers, strict=True)]
        self.ids = np.array(ids)
        self.stride = max(len(w) for w in words)
        self.parts = [[(min(len(part), SHINGLE_WORDS), _runs(part)) for part in pair] for pair in zip(questions, answers, strict=True)]
        counted = [np.unique(w, return_counts=True) for w in words]
        self.terms, spread = np.unique(np.concatenate([t for t, _ in counted]), return_counts=True)
        rarity = np.log1p((len(ids) - spread + 0.5) / (spread + 0.5))
        mean = np.mean([len(w) for w in words])
        self.items = []
        for (terms, times), own in zip(counted, words, strict=True):
            weight = rarity[np.searchsorted(self.terms, terms)] * times * (K1 + 1) / (times + K1 * (1 - B + B * len(own) / mean))
            self.items.append((terms, weight / weight.sum()))

        blocks = -(-len(ids) // BLOCK_ITEMS)
        common = spread > max(2, len(ids) // 10)
        self.rest = np.zeros(blocks)
        best: dict[tuple[int, int], float] = {}
        for i, (terms, weights) in enumerate(self.items):
            at = np.searchsorted(self.terms, terms)
            self.rest[i // BLOCK_ITEMS] = max(self.rest[i // BLOCK_ITEMS], weights[common[at]].sum())
            for t, w in zip(at[~common[at]].tolist(), weights[~common[at]].tolist(), strict=True):
                best[t, i // BLOCK_ITEMS] = max(w, best.get((t, i // BLOCK_ITEMS), 0.0))
        entries = sorted(best)
        self.block = np.array([b for _, b in entries], np.int64)
        self.most = np.array([best[e] for e in entries])
        self.first = np.searchsorted([t for t, _ in entries], np.arange(len(self.terms) + 1))

    def matches(self, words: Words) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item id, score, question overlap, answer overlap) for each passage that holds an item."""
        counts = np.diff(words.bounds)
        passages = np.where(counts > 0, np.maximum(1, -(-counts // self.stride) - 1), 0)
        starts = np.concatenate([[0], np.cumsum(passages)])
        term = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        hit = np.flatnonzero((self.terms[term] == words.hashes) & (self.first[term + 1] > self.first[term]))
        term, text = term[hit], np.searchsorted(words.bounds, hit, side="right") - 1
        place = (hit - words.bounds[text]) // self.stride
        fan = self.first[term + 1] - self.first[term]
        entry = np.arange(fan.sum()) + np.repeat(self.first[term] - np.cumsum(fan) + fan, fan)
        text, place = np.repeat(text, fan), np.repeat(place, fan)
        bound = np.zeros(starts[-1] * len(self.rest))
        for passage in (place, place - 1):
            inside = (passage >= 0) & (passage < passages[text])
            key = (starts[text[inside]] + passage[inside]) * len(self.rest) + self.block[entry[inside]]
            bound += np.bincount(key, weights=self.most[entry[inside]], minlength=len(bound))
        bound = bound.reshape(-1, len(self.rest)) + self.rest
        for passage, block in zip(*np.nonzero(bound >= SCORE), strict=True):
            i = int(np.searchsorted(starts, passage, side="right")) - 1
            begin = (passage - starts[i]) * self.stride
            held = words.of(i)[begin : begin + 2 * self.stride]
            ordered, found = np.sort(held), {}
            for item in range(block * BLOCK_ITEMS, min(len(self.ids), (block + 1) * BLOCK_ITEMS)):
                terms, weights = self.items[item]
                score = weights[_among(terms, ordered)].sum()
                if score >= SCORE:
                    for size, _ in self.parts[item]:
                        if size and size not in found:
                            found[size] = _runs(held, size)
                    question, answer = (_among(part, found[size]).mean() if size else 1.0 for size, part in self.parts[item])
                    if question >= OVERLAP and answer >= OVERLAP:
                        yield i, int(self.ids[item]), float(score), float(question), float(answer)


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted, non-empty array."""
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _runs(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of all runs of ``size`` words; fewer words are one run."""
    size = min(size, len(words))
    return np.unique(shingles(Words(0, words, np.array([0, len(words)])), size).hashes) if size else np.zeros(0, np.uint64)


def build_indexes(items: DataFrame, id_col: str, question_col: str, answer_col: str | None) -> Iterator[ItemIndex]:
    """Indexes of at most ``INDEX_ITEMS`` items each, whose lengths differ by less than four times."""
    columns = [F.col(id_col).cast("long").alias("id"), F.col(question_col).cast("string").alias("q")]
    columns.append((F.col(answer_col) if answer_col else F.lit(None)).cast("string").alias("a"))
    waiting: dict[int, list] = {}
    for row in items.select(*columns).filter("id is not null").distinct().toLocalIterator():
        question, answer = (next(word_slices(pa.array([t or ""]))).hashes for t in (row.q, row.a))
        if not answer_col:
            question, answer = question[: -(-len(question) // 2)], question[-(-len(question) // 2) :]
        if not len(question) + len(answer):
            continue
        group = waiting.setdefault((len(question) + len(answer)).bit_length() // 2, [])
        group.append((row.id, question, answer))
        if len(group) == INDEX_ITEMS:
            yield ItemIndex(*zip(*group, strict=True))
            group.clear()
    for group in waiting.values():
        if group:
            yield ItemIndex(*zip(*sorted(group, key=lambda item: item[0]), strict=True))


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) for every document that holds an item.

    ``score`` is the passage's BM25 score as a share of the item's own. Without
    an answer column an item's first half is its question, the rest its answer.
    Null and empty texts hold nothing; null and empty items are in no document.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    leaks = spark.createDataFrame([], schema)
    for index in build_indexes(items, item_id_col, question_col, answer_col):
        leaks = leaks.union(texts.mapInArrow(_search(spark.sparkContext.broadcast(index)), schema))
    return leaks


def _search(index):
    def search(batches):
        for batch in batches:
            best = {}
            for words in word_slices(batch.column(1)):
                for text, item, *scores in index.value.matches(words):
                    best[words.first + text, item] = max(best.get((words.first + text, item), []), scores)
            rows = [best[key] for key in best]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array([text for text, _ in best], pa.int64())),
                    pa.array([item for _, item in best], pa.int64()),
                    *[pa.array([row[k] for row in rows], pa.float64()) for k in range(3)],
                ],
                names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
            )

    return search


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains an item of ``benchmark``, with the item and how much of it was found."""
    read = spark.read.parquet
    return benchmark_leaks(read(f"{data_dir}/documents.parquet"), read(f"{data_dir}/benchmark.parquet"))

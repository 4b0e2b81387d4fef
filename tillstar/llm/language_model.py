"""Hidden Markov language model of word sequences.

A latent state follows each word and chooses the next word's class; the class
chooses the word. Frequent words are classes of their own, other words share
one by their last letters. Within a class a word's probability comes from its
count in all training texts, with one added and room for one unseen word.

Training is Baum-Welch: every task adds up expected transitions and emissions
over its texts, the sums over all tasks give the next model. Only tables of
fixed size (states times classes) reach the driver. Counts of rare words stay
distributed and meet the scored texts in a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.storage import stored
from tillstar.llm.words import LOWER, SPACE, hash_words, text_slices

STATES = 8
ROUNDS = 2
#: Frequent words whose counts every task knows, and how many of them are classes of their own.
KNOWN_WORDS, WORD_CLASSES = 1 << 16, 8192
ENDINGS = 4096
CLASSES = WORD_CLASSES + ENDINGS + 1
END_CLASS = CLASSES - 1
END = np.uint64(1)
#: Texts that only choose the states' starting points, and words in a piece of training text.
STARTING_TEXTS, PIECE = 600, 512


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words by hash, with their counts and classes, and the logarithm of each class's size."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_size: np.ndarray


@dataclass(frozen=True)
class Model:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # class, state


def endings(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Class number, from 0, of the last two bytes of each word."""
    last = ~SPACE[data]
    last[:-1] &= SPACE[data[1:]]
    edges = offsets[1:][offsets[1:] > 0] - 1
    last[edges] = ~SPACE[data[edges]]
    at = np.flatnonzero(last)
    low = LOWER[data].astype(np.uint32)
    return ((low[at] * np.uint32(31) + low[np.maximum(at - 1, 0)]) % ENDINGS).astype(np.int32)


def _tokens(column: pa.Array):
    """(first row, tokens, endings, bounds) of some texts; every text closes with one end token."""
    for first, offsets, data in text_slices(column):
        words, bounds = hash_words(offsets, data)
        closed = bounds + np.arange(len(bounds))
        tokens = np.full(closed[-1], END)
        kinds = np.full(closed[-1], -1, np.int32)
        inner = np.ones(closed[-1], bool)
        inner[closed[1:] - 1] = False
        tokens[inner], kinds[inner] = words, endings(offsets, data) if len(words) else kinds[:0]
        yield first, tokens, kinds, closed


def _find(vocabulary: Vocabulary, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each token among the frequent words, and whether it is there."""
    place = np.minimum(np.searchsorted(vocabulary.words, tokens), len(vocabulary.words) - 1)
    return place, vocabulary.words[place] == tokens


def _classes(vocabulary: Vocabulary, tokens: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    place, known = _find(vocabulary, tokens)
    classes = np.where(kinds < 0, END_CLASS, WORD_CLASSES + kinds)
    return np.where(known & (vocabulary.classes[place] >= 0), vocabulary.classes[place], classes)


def _count_words(batches):
    for batch in batches:
        for _, tokens, kinds, _ in _tokens(batch.column(0)):
            words, at, times = np.unique(tokens, return_index=True, return_counts=True)
            yield _batch(word=words.view(np.int64), kind=kinds[at], times=times)


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _vocabulary(counts: DataFrame) -> tuple[Vocabulary, int, int]:
    """The frequent words with the sizes of all classes; the training tokens and distinct words."""
    top = counts.orderBy(F.desc("times"), "word").limit(KNOWN_WORDS).toPandas()
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    classes = np.where(np.arange(len(top)) < WORD_CLASSES, np.arange(len(top)), -1)
    classes[words == END] = -1
    own = top[classes >= 0]
    by_kind = counts.groupBy("kind").agg(F.sum("times").alias("times"), F.count("*").alias("words")).toPandas()
    size = np.ones(CLASSES)
    total, distinct = int(by_kind["times"].sum()), int(by_kind["words"].sum())
    at = np.where(by_kind["kind"] < 0, END_CLASS, WORD_CLASSES + by_kind["kind"])
    size[at] += by_kind["times"] + by_kind["words"]
    np.subtract.at(size, WORD_CLASSES + own["kind"].to_numpy(), own["times"].to_numpy() + 1)
    size[classes[classes >= 0]] += own["times"].to_numpy() + 1
    if not len(words):
        words, top_counts, classes = np.array([END]), np.zeros(1), np.array([-1])
    else:
        top_counts = top["times"].to_numpy(np.float64)
    order = np.argsort(words)
    return Vocabulary(words[order], top_counts[order], classes[order], np.log10(size)), total, distinct


def _starting_model(texts: DataFrame, vocabulary: Vocabulary, states: int) -> Model:
    """States that each favour the classes of one group of texts, from a fixed number of texts."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def histograms(batches):
        for batch in batches:
            for _, tokens, kinds, bounds in _tokens(batch.column(0)):
                classes = _classes(shared.value, tokens, kinds)
                rows = [np.bincount(classes[a:b], minlength=CLASSES).astype(np.float32).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                yield _batch(classes=rows)

    rows = texts.mapInArrow(histograms, "classes binary").toArrow()["classes"]
    seen = np.array([np.frombuffer(r.as_py(), np.float32) for r in rows]).reshape(-1, CLASSES)
    rng = np.random.default_rng(11)
    overall = seen.sum(axis=0) + 0.1
    emits = np.tile(overall / overall.sum(), (states, 1)) * rng.uniform(0.5, 1.5, (states, CLASSES))
    long = seen[seen.sum(axis=1) >= 30]
    if len(long):
        shares = np.sqrt(long / long.sum(axis=1, keepdims=True))
        chosen = [0]
        while len(chosen) < min(states, len(long)):
            chosen.append(int((shares @ shares[chosen].T).max(axis=1).argmin()))
        emits[: len(chosen)] = long[chosen] + 30 * overall / overall.sum()
    for _ in range(20):
        emits /= emits.sum(axis=1, keepdims=True)
        fit = seen @ np.log(emits).T
        belongs = np.exp(fit - fit.max(axis=1, keepdims=True, initial=-np.inf))
        belongs /= belongs.sum(axis=1, keepdims=True)
        emits = belongs.T @ seen + overall / overall.sum()
    emits /= emits.sum(axis=1, keepdims=True)
    moves = np.full((states, states), 0.1 / max(1, states - 1))
    np.fill_diagonal(moves, 0.9 if states > 1 else 1.0)
    return Model(np.full(states, 1 / states), moves, emits.T.copy())


def forward(model: Model, classes: np.ndarray, bounds: np.ndarray, keep: bool = False):
    """Scaled forward recursion over many sequences at once, all longest first.

    Returns the order, how many sequences are still running at each step, the
    natural log-likelihoods and, with ``keep``, each step's state shares and scales.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    first, running = bounds[:-1][order], len(order) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    likelihood = np.zeros(len(order))
    steps, shares = [], None
    for t, n in enumerate(running.tolist()):
        ahead = shares[:n] @ model.moves if t else model.start
        shares = ahead * model.emits[classes[first[:n] + t]]
        scale = shares.sum(axis=1)
        shares /= scale[:, None]
        likelihood[:n] += np.log(scale)
        if keep:
            steps.append((shares, scale))
    out = np.empty(len(order))
    out[order] = likelihood
    return first, running, out, steps


def expected_counts(model: Model, classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions (class, state) of the sequences under the model."""
    first, running, _, steps = forward(model, classes, bounds, keep=True)
    states = len(model.start)
    weights = np.zeros((len(classes), states))
    moves, start = np.zeros((states, states)), np.zeros(states)
    after = None
    for t in range(len(running) - 1, -1, -1):
        shares, _ = steps[t]
        n = running[t]
        back = np.ones((n, states))
        if after is not None:
            m = len(after)
            back[:m] = after @ model.moves.T
            moves += shares[:m].T @ after
        at = first[:n] + t
        weights[at] = shares * back
        after = model.emits[classes[at]] * back / steps[t][1][:, None]
        if t == 0:
            start = weights[at].sum(axis=0)
    emits = np.column_stack([np.bincount(classes, weights=weights[:, k], minlength=CLASSES) for k in range(states)])
    return start, moves * model.moves, emits


def _train(texts: DataFrame, vocabulary, model: Model) -> Model:
    """One Baum-Welch round over all texts; long texts are read in pieces of ``PIECE`` words."""
    states = len(model.start)
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def count(batches):
        total = np.zeros((CLASSES + states + 1, states))
        for batch in batches:
            for _, tokens, kinds, bounds in _tokens(batch.column(0)):
                cuts = np.unique(np.concatenate([bounds, np.arange(0, bounds[-1], PIECE)]))
                start, moves, emits = expected_counts(shared.value, _classes(vocabulary.value, tokens, kinds), cuts)
                total += np.vstack([emits, moves, start])
        used = np.flatnonzero(total.any(axis=1))
        yield _batch(row=used.astype(np.int32), **{f"s{k}": total[used, k] for k in range(states)})

    names = [f"s{k}" for k in range(states)]
    counted = texts.mapInArrow(count, "row int, " + ", ".join(f"{n} double" for n in names))
    rows = counted.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    total = np.zeros((CLASSES + states + 1, states))
    total[rows["row"].to_numpy(np.int64)] = rows[names].to_numpy()
    emits, moves, start = total[:CLASSES], total[CLASSES:-1] + 0.1, total[-1] + 0.1
    overall = emits.sum(axis=1, keepdims=True) + 0.1
    emits = emits + overall / overall.sum()
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def _score(vocabulary, model):
    """For each text: sums over its end and frequent words, and its other words for the join."""

    def score(batches):
        known = vocabulary.value
        for batch in batches:
            for row, tokens, kinds, bounds in _tokens(batch.column(1)):
                ids = batch.column(0).slice(row, len(bounds) - 1)
                place, found = _find(known, tokens)
                classes = _classes(known, tokens, kinds)
                _, _, likelihood, _ = forward(model.value, classes, bounds)
                logs = np.where(found, np.log10(known.counts[place] + 1), 0.0)
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (logs, found.astype(np.int64), known.class_size[classes])]
                size = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.nulls(size, pa.int64()), pa.array(np.diff(bounds)), pa.array(sums[1]), pa.array(sums[0]), pa.array(likelihood / np.log(10) - sums[2])],
                    names=["doc_id", "word", "times", "n_known", "logs", "path"],
                )
                owner = np.repeat(np.arange(size), np.diff(bounds))[~found]
                order = np.lexsort((tokens[~found], owner))
                owner, words = owner[order], tokens[~found][order]
                fresh = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (words[1:] != words[:-1])])[: len(owner)])
                none = pa.nulls(len(fresh), pa.int64()), pa.nulls(len(fresh), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(owner[fresh])), pa.array(words[fresh].view(np.int64)), pa.array(np.diff(fresh, append=len(owner))), none[0], none[1], none[1]],
                    names=["doc_id", "word", "times", "n_known", "logs", "path"],
                )

    return score


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Log10 probability of every whole text, learned from the rows where ``training`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (single words, one added to each count)
    and score (the model's). Null and empty texts are an end alone. Without
    training texts every token is unknown. Ids must be unique.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    lessons = docs.filter(training).select(F.col(text_col).cast("string").alias("text"))
    counts = lessons.mapInArrow(_count_words, "word long, kind int, times long")
    counts = stored(counts.groupBy("word").agg(F.first("kind").alias("kind"), F.sum("times").alias("times")))
    vocabulary, total, distinct = _vocabulary(counts)
    shared = spark.sparkContext.broadcast(vocabulary)
    sample = docs.filter(training).orderBy(F.xxhash64(id_col)).select(F.col(id_col).alias("doc_id")).limit(STARTING_TEXTS)
    model = _starting_model(texts.join(F.broadcast(sample), "doc_id", "left_semi").select("text"), vocabulary, states)
    for _ in range(rounds):
        model = _train(lessons, shared, model)

    kind = dict(texts.dtypes)["doc_id"]
    parts = texts.mapInArrow(
        _score(shared, spark.sparkContext.broadcast(model)), f"doc_id {kind}, word long, times long, n_known long, logs double, path double"
    )
    parts = stored(parts)
    rare = parts.filter("word is not null").select("doc_id", "word", "times").join(counts.select("word", F.col("times").alias("count")), "word")
    rare = rare.groupBy("doc_id").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("more_logs"))
    whole = parts.filter("word is null").withColumnRenamed("times", "n_tokens").join(rare, "doc_id", "left")
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return whole.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (logs + F.col("path")).alias("score"),
    )


def run_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one document in seven, by its id's checksum, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(docs, ~held_out)
    columns = [c for c in scored.columns if c != "doc_id"]
    return scored.select("doc_id", held_out.alias("held_out"), *columns)

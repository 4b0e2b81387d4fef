"""Removal of repeated passages against a version that compares every string; all texts are made up."""

import random
from hashlib import sha256

import pytest

from tillstar.llm.repeated_passages import run_unrepeated_passages, without_repeats


def expected(rows):
    first = {}
    texts = [(i, (t or "").encode()) for i, t, _ in rows]
    for i, text in texts:
        for at in range(len(text) - 49):
            string = text[at : at + 50]
            first[string] = min(first.get(string, i), i)
    out = []
    for i, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < i:
                gone[at : at + 50] = [True] * 50
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((i, len(text), sum(gone), spans, sha256(kept).hexdigest()))
    return sorted(out)


def check(spark, tmp_path, rows, parts=4):
    spark.createDataFrame(rows, "doc_id long, text string, id int").repartition(parts).write.parquet(f"{tmp_path}/documents.parquet")
    got = run_unrepeated_passages(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert sorted(map(tuple, got.collect())) == expected(rows)


@pytest.mark.parametrize("letters", ["ab", "abcdefghij é"])
def test_shared_passages_of_all_lengths(spark, tmp_path, letters):
    rng = random.Random(len(letters))
    word = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passages = [word(n) for n in (30, 48, 49, 50, 51, 52, 75, 99, 400)]
    rows = []
    for i in range(300):
        text = "".join(word(rng.randrange(40)) + rng.choice(passages)[rng.randrange(3):] for _ in range(rng.randrange(6)))
        rows.append((1000 - i, text, None))
    rows += [(2000 + i, rows[7][1] + word(5), 1) for i in range(20)]
    check(spark, tmp_path, rows)


def test_crowded_anchors_give_the_same(spark):
    rng = random.Random(3)
    passage = "".join(rng.choice("abcdefgh") for _ in range(90))
    rows = [(i, "".join(rng.choice("abcdefgh") for _ in range(30)) + passage[rng.randrange(9):] + str(i % 40) * 30, None) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int")
    whole, split = (sorted(map(str, without_repeats(docs, group=group).collect())) for group in (1000, 20))
    assert whole == split


def test_odd_texts(spark, tmp_path):
    line = "The same line stands in each of these documents, word by word. "
    rows = [(1, None, None), (2, "", None), (3, "x" * 49, None), (4, "x" * 49, None), (5, "x" * 50, None), (6, "x" * 300, None), (7, "xy" * 40_000, None),
            (8, "y" + "xy" * 100, None), (9, line * 3, None), (10, "é" + line, None), (10, line, None), (10, "other " + line, None), (-5, line[:-1], None)]
    check(spark, tmp_path, rows)


def test_empty_table(spark, tmp_path):
    check(spark, tmp_path, [], 1)

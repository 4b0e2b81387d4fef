"""The region join against all pairs of small invented texts."""

import itertools
import random

import pytest

from tillstar.llm.jaccard_join import similar_documents


def brute_force(texts):
    """{doc_id: (set size, smallest reachable doc_id)} from every pair."""
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def invented_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "one", "One", "a b c d", "A B\x0bC D", "a b c d e", "zero width joined"]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([6, 12, 40, 150, 400]))
        for _ in range(rng.choice([1, 3, 12])):
            texts.append(" ".join(edited(rng, base, rng.choice([0, 1, 2, len(base) // 40, len(base) // 25]))))
    chain = rng.choices(vocabulary, k=200)  # neighbours are similar, the ends are not
    for _ in range(12):
        chain = edited(rng, chain, 3)
        texts.append(" ".join(chain))
    texts += ["same words in very many rows of the table"] * 30
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [1000, 3])
def test_equals_all_pairs(spark, block):
    rows = invented_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, region string")
    got = similar_documents(docs, block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []

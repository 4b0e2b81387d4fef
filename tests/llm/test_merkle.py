"""Merkle proofs against a plain recursive version; all rows are made up."""

from collections import defaultdict
from hashlib import sha256
from zlib import crc32

from tillstar.llm.merkle import run_merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, size int"


def digest(*parts):
    return sha256("".join("-" if p is None else f"{len(str(p).encode())}:{p}" for p in parts).encode()).hexdigest()


def joined(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def tree(nodes):
    """The root of a list of nodes, and for each of them its siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i // 16 * 16
            path.append((nodes[run:i], nodes[i + 1 : run + 16]))
        nodes, at = [joined(nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], paths


def expected(rows):
    groups = defaultdict(list)
    for doc_id, source, lang, n_chars, text, *_ in rows:
        lower = text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        shown = lower if crc32(str(doc_id).encode()) % 5 == 0 and doc_id is not None else text
        groups[source].append((doc_id is not None, doc_id or 0, digest(doc_id, source, lang, n_chars, text), digest(doc_id, source, lang, n_chars, shown)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for *_, leaf, _ in sorted(groups[s])]) for s in order}
    root, over = tree([trees[s][0] for s in order])
    out = []
    for s, above in zip(order, over):
        for (known, doc_id, leaf, shown), path in zip(sorted(groups[s]), trees[s][1]):
            node, proof = shown, path + above
            for before, after in proof:
                node = joined([*before, node, *after])
            siblings = joined([h for before, after in proof for h in before + after])
            out.append((doc_id if known else None, leaf, trees[s][0], root, siblings, node, node == root))
    return sorted(out, key=str)


def check(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = run_merkle_manifest(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=str) == (expected(rows) if rows else [])


def test_groups_of_all_sizes_nulls_and_repeated_rows(spark, tmp_path):
    rows = [(i, "hot", "en", 4, f"Text {i}", None, 1) for i in range(4096 + 17)]
    rows += [(10_000 + i, f"source {i % 18}", None, i, "É A" * (i % 3), "x", None) for i in range(300)]
    rows += [(20_000, None, "de", None, None, None, None), (20_001, "", "de", 0, "", None, None), (20_002, "one", "de", 1, "Long " * 40_000, None, None)]
    rows += [(None, "hot", "en", 1, "A", None, None)] * 2 + [(7, "hot", "en", 4, "Text 7", None, 1), (7, "hot", "en", 4, "other", None, 1)]
    check(spark, tmp_path, rows)


def test_one_row_is_its_own_root(spark, tmp_path):
    check(spark, tmp_path, [(0, "a", "en", 1, "B", None, None)])


def test_empty_table(spark, tmp_path):
    check(spark, tmp_path, [])

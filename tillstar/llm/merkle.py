"""Merkle manifest of a table: one hash that fixes every row, and a proof for each of them.

Rows are the leaves. Every group of rows has its own tree, and the roots of all
groups, in order, are the leaves of one more tree above them. A node is the
SHA-256 of up to 16 consecutive nodes below it. A group's tree ends when one
node is left, so the tree of a single row is that row's leaf.

Proofs are made block by block. A block is 4,096 consecutive leaves of a group
and holds the lowest three levels of their proofs. What else its leaves need is
the same for all of them: the nodes beside the block's own path to the root.
Each block names these coordinates, fetches the nodes once and puts the proofs
of its leaves together from both.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.running import with_running_totals
from tillstar.llm.storage import stored

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS
# Levels that any long number of leaves can need.
MAX_HEIGHT = 16
# Number of the tree above all groups; groups are numbered from 0.
TOP = -1

PROOF = "array<struct<before: string, after: string>>"


def row_hash(*columns: Column) -> Column:
    """SHA-256 of the columns: each as UTF-8 byte length, colon and value, a null as a hyphen."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf to the root and left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda s: F.concat(s["before"], s["after"]))), 256)


def merkle_proofs(leaves: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, leaf, subroot, root, proof) and the columns ``keep`` for every row of ``leaves`` (group, id, leaf).

    Leaves are in order of ``id`` within their group and groups in order of
    ``group``; null comes first in both. Rows with equal ids are in order of
    their leaves, and rows equal in both are interchangeable. ``proof`` holds the
    siblings before and after the path at each level, as joined hashes. An empty
    table gives no rows. Other columns are ignored.
    """
    placed = with_running_totals(leaves.select("group", "id", "leaf", *keep), ["group", "id", "leaf"], {"place": F.lit(1).cast("long")}, "group")
    groups = stored(with_running_totals(placed.groupBy("group").agg(F.count("*").alias("size")), ["group"], {"tree": F.lit(1).cast("long")}))
    count = groups.count()
    trees = groups.select(F.col("group").alias("_group"), "tree", "size")
    placed = stored(placed.join(trees, F.col("group").eqNullSafe(F.col("_group"))).drop("group", "_group"))

    own = _nodes_above(placed.select("tree", F.lit(0).alias("level"), "place", "size", F.col("leaf").alias("hash")))
    tops = own.filter("size = 1").select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"),
                                         F.lit(count).cast("long").alias("size"), "hash")
    nodes = own.filter(F.col("level") >= BLOCK_LEVELS).union(_nodes_above(tops))

    block = F.floor(F.col("place") / BLOCK).cast("long").alias("block")
    dealt = placed.select("*", block)
    fetched = _missing(dealt.select("tree", "block", "size").distinct(), count).join(nodes.drop("size"), ["tree", "level", "place"])
    fetched = stored(fetched.select(F.col("of").alias("tree"), "block", (F.col("tree") == TOP).alias("top"), "level", "later", "place", "hash"))
    kept = {f.name: f for f in leaves.select(*keep).schema}
    schema = f"id {leaves.schema['id'].dataType.simpleString()}, leaf string, " + "".join(
        f"`{name}` {f.dataType.simpleString()}, " for name, f in kept.items()) + f"subroot string, root string, proof {PROOF}"

    def expand(rows: pa.Table, siblings: pa.Table) -> pa.Table:
        return _block_proofs(rows, siblings, ["id", "leaf", *keep], count)

    return dealt.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(expand, schema)


def _nodes_above(nodes: DataFrame) -> DataFrame:
    """``nodes`` of some trees' lowest level with all nodes above them; ``size`` counts the nodes on a level of a tree."""
    found = nodes
    while nodes.filter("size > 1").limit(1).count():
        run = F.floor(F.col("place") / FANOUT).cast("long").alias("place")
        joined = F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.struct("place", "hash"))), lambda x: x["hash"]))
        runs = nodes.filter("size > 1").groupBy("tree", "level", run, F.ceil(F.col("size") / FANOUT).cast("long").alias("size"))
        above = runs.agg(F.sha2(joined, 256).alias("hash"))
        nodes = stored(above.select("tree", (F.col("level") + 1).alias("level"), "place", "size", "hash"))
        found = found.union(nodes)
    return found


def _missing(blocks: DataFrame, groups: int) -> DataFrame:
    """Coordinates of the nodes beside each block's path to the root.

    (of, block) names the block, (tree, level, place) the node and ``later``
    whether the node comes after the path.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(MAX_HEIGHT))).alias("level")
    own = blocks.select(F.col("tree").alias("of"), "block", "tree", (F.col("block") * BLOCK).alias("leaf"), "size", levels)
    top = blocks.select(F.col("tree").alias("of"), "block", F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("leaf"),
                        F.lit(groups).cast("long").alias("size"), levels)
    width = F.pow(F.lit(float(FANOUT)), F.col("level"))
    path = own.filter(F.col("level") >= BLOCK_LEVELS).union(top).select(
        "of", "block", "tree", "level", F.floor(F.col("leaf") / width).cast("long").alias("at"), F.ceil(F.col("size") / width).cast("long").alias("size"))
    first = F.col("at") - F.col("at") % FANOUT
    run = F.sequence(first, F.least(first + FANOUT, F.col("size")) - 1)
    beside = path.filter("size > 1").withColumn("place", F.explode(run)).filter("place <> at")
    return beside.select("of", "block", "tree", "level", "place", (F.col("place") > F.col("at")).alias("later"))


def _height(size: int) -> int:
    """Levels above the leaves of a tree with ``size`` leaves."""
    height = 0
    while size > 1:
        size, height = -(-size // FANOUT), height + 1
    return height


def _parent(before: str, node: str, after: str) -> str:
    return sha256((before + node + after).encode()).hexdigest()


def _block_proofs(rows: pa.Table, siblings: pa.Table, names: list[str], groups: int) -> pa.Table:
    """The leaves of one block with their proofs, from the block itself and the fetched siblings of its path."""
    rows = rows.sort_by("place")
    height = _height(rows.column("size")[0].as_py()) if len(rows) else 0
    beside: dict[tuple[bool, int], list[str]] = {}
    for node in siblings.sort_by("place").to_pylist():
        beside.setdefault((node["top"], node["level"]), ["", ""])[node["later"]] += node["hash"]

    nodes, inside = rows.column("leaf").to_pylist(), []
    for _ in range(min(height, BLOCK_LEVELS)):
        runs = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        inside.append([("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))])
        nodes = [_parent("", "".join(run), "") for run in runs]
    # From here on the path is the same for all leaves of the block.
    path = [(False, level) for level in range(len(inside), height)] + [(True, level) for level in range(_height(groups))]
    shared = [tuple(beside.get(step, ("", ""))) for step in path]
    tops = nodes[:1]
    for before, after in shared:
        tops.append(_parent(before, tops[-1], after))
    proofs = [[level[i // FANOUT**k] for k, level in enumerate(inside)] + shared for i in range(len(rows))]
    before, after = (pa.array([step[side] for proof in proofs for step in proof], pa.string()) for side in (0, 1))
    length = len(inside) + len(shared)
    offsets = pa.array(range(0, length * len(rows) + 1, length) if length else [0] * (len(rows) + 1), pa.int32())
    return pa.table({
        **{name: rows.column(name) for name in names},
        "subroot": pa.array([tops[height - len(inside)]] * len(rows) if len(rows) else [], pa.string()),
        "root": pa.array(tops[-1:] * len(rows), pa.string()),
        "proof": pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([before, after], ["before", "after"])),
    })


def run_merkle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether its proof still holds after some texts were changed.

    A fifth of the documents, chosen by a checksum of their id, are presented with
    their text's letters A-Z in lower case; only those that had any fail.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    upper, fields = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ["doc_id", "source", "lang", "n_chars"]
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    changed = row_hash(*[F.col(c) for c in fields], F.translate("text", upper, upper.lower()))
    leaves = stored(docs.select(F.col("source").alias("group"), F.col("doc_id").alias("id"), row_hash(*[F.col(c) for c in fields], F.col("text")).alias("leaf"),
                                F.when(chosen, changed).alias("changed")))
    proofs = merkle_proofs(leaves, keep=("changed",))
    root = folded(F.coalesce("changed", "leaf"), F.col("proof"))
    checked = proofs.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), root.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))

"""Corrections to dictionary labels, and finding labels that need them.

A label edit names a dictionary, the label as stored and the label to store
instead. Edits apply in ``edit_id`` order and keep every entry's id; a later
edit sees earlier ones, so X to Y then Y to Z ends at Z. Applying edits is
set-based: every entry follows its chain of matching edits, one join per
link of the longest chain, so the number of passes depends on how edits
chain, never on the number of entries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.text import fold_label
from tillstar.operators.scd2 import empty_dimension, scd2_merge, versions_on_days
from tillstar.plans import star
from tillstar.plans.built import full_warehouse
from tillstar.sources.layers import LayerStore, landed, scratch_root
from tillstar.sources.tables import read_table

# Dictionaries whose labels can be edited.
EDITABLE = ["city", "customer_type", "gender", "product_line", "payment"]


def stacked_dictionaries(dictionaries: dict[str, DataFrame]) -> DataFrame:
    """``(dictionary, id, label)`` for every entry of the editable dictionaries."""
    parts = [dictionaries[n].select(F.lit(n).alias("dictionary"), "id", F.col(n).alias("label")) for n in EDITABLE]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def followed_edits(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Every label that ``(dictionary, id, label)`` entries hold over the edits: ``dictionary, id, label, edit_id``.

    ``edit_id`` is the edit that set the label, -1 for the label an entry starts with.
    """
    e = edits.select(
        F.col("dictionary").alias("_d"), F.col("edit_id").alias("_e"),
        F.col("old_label").alias("_old"), F.col("new_label").alias("_new"),
    )
    reached = entries.select("dictionary", "id", "label", F.lit(-1).cast("long").alias("edit_id"))
    held = reached
    while True:
        next_edit = F.min(F.struct("_e", "_new")).alias("_next")
        step = reached.join(e, (reached["dictionary"] == e["_d"]) & (reached["label"] == e["_old"]) & (e["_e"] > reached["edit_id"]))
        step = step.groupBy("dictionary", "id").agg(next_edit)
        reached = landed(step.select("dictionary", "id", F.col("_next._new").alias("label"), F.col("_next._e").alias("edit_id")))
        if not reached.limit(1).count():
            return held
        held = held.unionByName(reached)


def apply_edits(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Labels of ``(dictionary, id, label)`` entries after the edits, in edit order."""
    return followed_edits(entries, edits).groupBy("dictionary", "id").agg(F.max_by("label", "edit_id").alias("label"))


def run_label_dictionary_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The editable dictionaries, rewritten with every label edit applied and all ids kept."""
    store = LayerStore(spark, scratch_root(spark, "edited"))
    store.replace("dictionaries", stacked_dictionaries(full_warehouse(spark, data_dir, "dictionaries").dictionaries()))
    store.replace("dictionaries", apply_edits(store.read("dictionaries"), read_table(spark, data_dir, "label_edits")))
    return store.read("dictionaries")


def variants(entries: DataFrame) -> DataFrame:
    """Entries whose folded label is shared with another entry of the same dictionary."""
    folded = entries.withColumn("folded", fold_label(F.col("label")))
    groups = folded.groupBy("dictionary", "folded").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    return folded.join(groups.filter(F.col("group_size") > 1), ["dictionary", "folded"]).select(
        "dictionary", "id", "label", "folded", "group_size"
    )


def run_label_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary labels differing only in case, surrounding space or Unicode form."""
    return variants(stacked_dictionaries(full_warehouse(spark, data_dir, "dictionaries").dictionaries()))


RELOAD_START = dt.date(2023, 1, 1)


def reload_with_edits(spark: SparkSession, dictionaries: dict[str, DataFrame], dims: dict[str, DataFrame],
                      edits: DataFrame, root: str) -> LayerStore:
    """Apply edits in their order and merge the dimensions after each, as of the edit's date.

    Every edit is a change of the entries that it relabels, and a city edit one of
    each branch in the city. The merge takes changes in edit order, each on its own
    date, so one pass gives the versions that a merge after every single edit gives.
    Stores the edited ``dictionaries`` and all versions (``dimensions``).
    """
    store = LayerStore(spark, root)
    held = landed(followed_edits(stacked_dictionaries(dictionaries), edits))
    dated = edits.select("edit_id", F.to_date("edited_at").alias("day")).dropDuplicates(["edit_id"])
    set_by_edits = held.join(dated, "edit_id")
    cities = set_by_edits.filter("dictionary = 'city'").select(F.col("id").alias("city_id"), "label", "edit_id", "day")
    branches = dictionaries["branch"].join(cities, "city_id").select(
        F.lit("dim_branch").alias("dimension"), F.col("id").alias("key_id"), "branch", "label", "edit_id", "day")
    labels = set_by_edits.filter("dictionary <> 'city'").select(
        F.concat(F.lit("dim_"), F.col("dictionary")).alias("dimension"), F.col("id").alias("key_id"),
        F.lit(None).cast("string").alias("branch"), "label", "edit_id", "day")
    merged, _ = scd2_merge(landed(star.stack_dimensions(dims)), landed(branches.unionByName(labels)), ["dimension", "key_id"], ["branch", "label"],
                           ["edit_id", "key_id"], F.col("day"), group="dimension")
    edited = held.groupBy("dictionary", "id").agg(F.max_by("label", "edit_id").alias("label"))
    store.commit(replaces={"dictionaries": (store.write("dictionaries", edited), edited.schema),
                           "dimensions": (store.write("dimensions", merged), merged.schema)})
    return store


def starting_dimensions(spark: SparkSession, entries: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """The dimensions a full load with load date ``as_of`` builds from these dictionary entries."""
    empty = star.stack_dimensions(
        {name: empty_dimension(spark, key, attrs) for name, (key, attrs) in star.DIMENSIONS.items()})
    return star.unstack_dimensions(star.merge_stacked_dimensions(empty, entries, as_of))


def run_label_edit_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dimension version after applying label edits one at a time.

    The start is the state of a full load dated 2023-01-01: the dictionaries
    of the full load, with every entry's first version starting that day.
    """
    wh = full_warehouse(spark, data_dir, "dictionaries")
    dims = starting_dimensions(spark, wh.read("dictionaries"), RELOAD_START)
    store = reload_with_edits(spark, wh.dictionaries(), dims, read_table(spark, data_dir, "label_edits"),
                              scratch_root(spark, "labels"))
    return store.read("dimensions").filter("id <> 0").withColumn("dimension", F.substring("dimension", 5, 100)).select(
        "dimension", "id", "key_id", "branch", "label", "start_ts", "end_ts", "is_current")


def fact_versions_as_of(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Each fact's dimension versions: those it was loaded with and, as ``*_as_of``, those valid on its sale date.

    ``versions`` are the rows of all dimensions (``dimension, id, key_id,
    start_ts``), named without ``dim_``. Keys and dates are reduced to distinct
    pairs before versions are looked up, so a label that most sales share costs
    one row for each day.
    """
    names = {name.replace("dim_", ""): key for name, (key, _) in star.DIMENSIONS.items()}
    out = facts.select("id", "invoice_id", F.to_date("datetime").alias("date"), *names.values())
    for name, key in names.items():
        entry = versions.filter(F.col("dimension") == name).select(F.col("id").alias(key), F.col("key_id").alias(f"_{name}"))
        out = out.join(entry, key)
    pairs = F.inline(F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(f"_{name}").alias("key_id")) for name in names]))
    found = landed(versions_on_days(versions, out.select(F.col("date").alias("day"), pairs), ["dimension", "key_id"]))
    for name, key in names.items():
        on_day = found.filter(F.col("dimension") == name).select(
            F.col("key_id").alias(f"_{name}"), F.col("day").alias("date"), F.col("version").alias(f"{key}_as_of"))
        out = out.join(on_day, [f"_{name}", "date"])
    return out.select("id", "invoice_id", "date", *[c for key in names.values() for c in (key, f"{key}_as_of")])


def run_fact_version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact's dimension versions as loaded and as valid on the day of the sale, after all label edits."""
    versions = landed(run_label_edit_reload(spark, data_dir))
    return fact_versions_as_of(full_warehouse(spark, data_dir, "facts").read("facts"), versions)

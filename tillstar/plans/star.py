"""The retail star schema: dictionaries, normalized sales, dimensions, facts and the mart.

Each function here is a pure DataFrame transformation; ``warehouse`` decides
what is stored and when. The six dictionaries map labels to ids, normalized
sales refer to them, five type-2 dimensions version the dictionary entries,
facts refer to dimension versions, and the mart flattens the star into 46
columns for reporting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import (
    DAY_ATTRIBUTES, OPEN_END, combine_date_time, date_key, epoch_seconds, from_epoch_seconds,
)
from tillstar.functions.money import MART_DECIMALS, sales_measures, to_decimal
from tillstar.functions.reuse import built_once
from tillstar.operators.keys import null_safe_match, number_rows
from tillstar.operators.scd2 import scd2_merge
from tillstar.sources.layers import landed

# Label dictionaries keyed by a single label column.
LABEL_DICTIONARIES = ["customer_type", "gender", "product_line", "payment"]
ALL_DICTIONARIES = ["city", "branch"] + LABEL_DICTIONARIES

# Dimension name -> (natural key column, attribute columns).
DIMENSIONS = {
    "dim_branch": ("branch_id", ["branch", "city"]),
    "dim_customer_type": ("customer_type_id", ["customer_type"]),
    "dim_gender": ("gender_id", ["gender"]),
    "dim_product_line": ("product_line_id", ["product_line"]),
    "dim_payment": ("payment_id", ["payment"]),
}

# The parts of stored facts.
YEAR = "year"

NDS_SALES_COLUMNS = [
    "src_seq", "invoice_id", "branch_id", "customer_type", "gender", "product_line", "payment",
    "datetime", "unit_price", "quantity", "rating",
]
FACT_COLUMNS = [
    "id", "date", "datetime", "invoice_id", "branch_id", "customer_type_id", "gender_id",
    "product_line_id", "payment_id", "unit_price", "quantity", "rating",
]
LABEL_COLUMNS = ["branch", "city", "customer_type", "gender", "product_line", "payment"]
MEASURES = ["tax", "total", "cogs", "gross_margine_percentage", "gross_income"]
WIDE_COLUMNS = (
    ["id", "invoice_id", "date", "datetime", "epoch", "hour", "minute"]
    + DAY_ATTRIBUTES + LABEL_COLUMNS + ["unit_price", "quantity"] + MEASURES + ["rating"]
)
MART_COLUMNS = WIDE_COLUMNS


# Dictionaries ---------------------------------------------------------------


def label_firsts(valid: DataFrame) -> DataFrame:
    """First arrival of every label and (branch, city) pair, in one pass over the sales.

    One row per (kind, value): ``kind`` names the dictionary, ``branch`` and
    ``label`` hold the value, ``first_seq`` its earliest ``src_seq`` and
    ``since`` the day on which that row was delivered. Each
    sale is expanded into its five labels in one scan, and the aggregate
    reduces each hot label map-side before anything is shuffled.
    """
    def entry(kind, branch, label):
        return F.struct(F.lit(kind).alias("kind"), branch.alias("branch"), label.alias("label"))

    no_branch = F.lit(None).cast("string")
    entries = [entry("branch", F.col("branch"), F.col("city"))] + [
        entry(name, no_branch, F.col(name)) for name in LABEL_DICTIONARIES
    ]
    stacked = valid.withColumn("since", F.to_date("loaded_at")).select("src_seq", "since", F.inline(F.array(*entries)))
    return stacked.groupBy("kind", "branch", "label").agg(
        F.min("src_seq").alias("first_seq"), F.min_by("since", "src_seq").alias("since"))


def branch_labels(branch: DataFrame, city: DataFrame) -> DataFrame:
    """Branch entries with their city label: ``(id, branch, city)``."""
    c = city.select(F.col("id").alias("city_id"), "city")
    return branch.join(c, "city_id").select("id", "branch", "city")


def _branches(dictionaries: dict[str, DataFrame]) -> DataFrame:
    """:func:`branch_labels` to join with sales.

    They land first: Spark knows the size of a stored table, and sends a small one
    to the sales instead of shuffling those, but takes a join's result for large.
    """
    return landed(branch_labels(dictionaries["branch"], dictionaries["city"])).withColumnRenamed("id", "branch_id")


# Normalized sales -----------------------------------------------------------


def nds_sales(valid: DataFrame, dictionaries: dict[str, DataFrame]) -> DataFrame:
    """Swap labels for dictionary ids, merge date and time, drop supplied money columns."""
    out = valid.withColumn("datetime", combine_date_time(F.col("date"), F.col("time")))
    out = out.join(_branches(dictionaries), ["branch", "city"])
    for name in LABEL_DICTIONARIES:
        d = dictionaries[name].select(F.col("id").alias(f"_{name}_id"), name)
        out = out.join(d, name).drop(name).withColumnRenamed(f"_{name}_id", name)
    return out.select("id", *NDS_SALES_COLUMNS)


def snowflake_join(sales: DataFrame, dictionaries: dict[str, DataFrame]) -> DataFrame:
    """Decode normalized sales back to labels through the dictionaries and branch to city."""
    out = sales.join(_branches(dictionaries), "branch_id")
    for name in LABEL_DICTIONARIES:
        d = dictionaries[name].select(F.col("id").alias(name), F.col(name).alias(f"_{name}"))
        out = out.join(d, name).drop(name).withColumnRenamed(f"_{name}", name)
    return out.select(
        "src_seq", "invoice_id", *LABEL_COLUMNS, "datetime", "unit_price", "quantity", "rating"
    )


# Dimensions -----------------------------------------------------------------


def dimension_changes(dictionaries: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every dictionary entry as a change of its dimension: natural key and labels."""
    changes = {
        "dim_branch": branch_labels(dictionaries["branch"], dictionaries["city"]).select(
            F.col("id").alias("branch_id"), "branch", "city"
        )
    }
    for name in LABEL_DICTIONARIES:
        changes[f"dim_{name}"] = dictionaries[name].select(F.col("id").alias(f"{name}_id"), name)
    return changes


# Star, wide view and mart ----------------------------------------------------


def star_join(facts: DataFrame, calendar: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Facts with their calendar day and the labels of the versions they point to.

    The version a fact was loaded with is used even if it is closed since.
    The calendar has one row per day and a dimension one per label version, so they
    are sent to the facts, which stay where they are and keep their order.
    """
    cal = calendar.withColumnRenamed("id", "date_id").withColumnRenamed("date", "cal_date")
    out = facts.join(F.broadcast(cal), facts["date"] == cal["date_id"]).drop("date", "date_id")
    out = out.withColumnRenamed("cal_date", "date")
    for name, (key, attrs) in DIMENSIONS.items():
        d = dims[name].select(F.col("id").alias(f"_{key}"), *attrs)
        out = out.join(F.broadcast(d), out[key] == d[f"_{key}"]).drop(key, f"_{key}")
    return out


def wide_view(star: DataFrame, tax_rate: float = 5) -> DataFrame:
    """The 46-column wide sales view: time parts, calendar attributes, labels, measures."""
    return star.select(*_wide_columns(tax_rate))


@built_once
def _wide_columns(tax_rate: float) -> list[Column]:
    m = sales_measures(F.col("unit_price"), F.col("quantity"), tax_rate)
    epoch = epoch_seconds(F.col("datetime"))
    cols = {
        "id": F.col("id"),
        "invoice_id": F.col("invoice_id"),
        "date": F.col("date"),
        "datetime": epoch,
        "epoch": epoch,
        "hour": F.hour("datetime"),
        "minute": F.minute("datetime"),
        **{a: F.col(a) for a in DAY_ATTRIBUTES},
        **{a: F.col(a) for a in LABEL_COLUMNS},
        "unit_price": F.col("unit_price"),
        "quantity": F.col("quantity"),
        **m,
        "rating": F.col("rating"),
    }
    return [cols[c].alias(c) for c in WIDE_COLUMNS]


def mart_projection(wide: DataFrame) -> DataFrame:
    """Mart types: timestamp ``datetime``, long id and epoch, rounded decimals."""
    return wide.select(*_mart_columns())


@built_once
def _mart_columns() -> list[Column]:
    cols = []
    for c in MART_COLUMNS:
        if c == "datetime":
            cols.append(from_epoch_seconds(F.col("datetime")).alias(c))
        elif c in ("id", "epoch"):
            cols.append(F.col(c).cast("long").alias(c))
        elif c in MART_DECIMALS:
            cols.append(to_decimal(F.col(c), MART_DECIMALS[c]).alias(c))
        else:
            cols.append(F.col(c))
    return cols


# Storage shapes ---------------------------------------------------------------
# All dictionaries are stored as one table with a ``kind`` column, and all
# dimensions as one table with a ``dimension`` column, so that a load step
# writes once instead of once per dictionary or dimension.

VERSION_COLUMNS = ["dimension", "id", "key_id", "branch", "label", "start_ts", "end_ts", "is_current"]


def stack_entries(entries: dict[str, DataFrame]) -> DataFrame:
    """Dictionary entries of every kind in one frame: ``kind, id, label, branch, city_id, since``.

    ``since`` is the day that brought an entry, null where it is not known.
    """
    parts = []
    for name, df in entries.items():
        if name == "branch":
            parts.append(df.select(F.lit(name).alias("kind"), "id", F.lit(None).cast("string").alias("label"),
                                   "branch", F.col("city_id").cast("long")))
        else:
            parts.append(df.select(F.lit(name).alias("kind"), "id", F.col(name).alias("label"),
                                   F.lit(None).cast("string").alias("branch"), F.lit(None).cast("long").alias("city_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("since", F.lit(None).cast("date"))


def unstack_entries(stacked: DataFrame) -> dict[str, DataFrame]:
    """The per-dictionary frames of :func:`stack_entries`."""
    out = {"branch": stacked.filter(F.col("kind") == "branch").select("id", "branch", "city_id")}
    for name in ["city"] + LABEL_DICTIONARIES:
        out[name] = stacked.filter(F.col("kind") == name).select("id", F.col("label").alias(name))
    return out


def stack_dimensions(dims: dict[str, DataFrame]) -> DataFrame:
    """Versions of every dimension in one frame (see ``VERSION_COLUMNS``)."""
    parts = []
    for name, (key, attrs) in DIMENSIONS.items():
        d = dims[name]
        branch = F.col("branch") if name == "dim_branch" else F.lit(None).cast("string")
        label = F.col(attrs[-1])
        parts.append(d.select(F.lit(name).alias("dimension"), "id", F.col(key).alias("key_id"),
                              branch.alias("branch"), label.alias("label"), "start_ts", "end_ts", "is_current"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unstack_dimensions(stacked: DataFrame) -> dict[str, DataFrame]:
    """The per-dimension frames of :func:`stack_dimensions`."""
    out = {}
    for name, (key, attrs) in DIMENSIONS.items():
        d = stacked.filter(F.col("dimension") == name)
        cols = ["branch", F.col("label").alias("city")] if name == "dim_branch" else [F.col("label").alias(attrs[0])]
        out[name] = d.select("id", F.col("key_id").alias(key), *cols, "start_ts", "end_ts", "is_current")
    return out


# Stacked steps -------------------------------------------------------------------
# The load works on the stacked tables directly: one numbering for the new
# entries of all dictionaries, one merge for all dimensions and one resolver
# from entries to versions, instead of one small job per table.


def new_entries(entries: DataFrame, firsts: DataFrame, last_ids: dict[str, int]) -> tuple[DataFrame, dict[str, int]]:
    """New dictionary entries (stacked shape) for a batch's label firsts, and the last id of every kind.

    A branch entry is a code with its city, so new cities come from the same
    firsts. Every kind is numbered after its largest stored id, in order of
    first arrival; branch entries then get the ids of their cities, including
    cities created by this batch.
    """
    firsts = landed(firsts)
    cities = firsts.filter("kind = 'branch'").groupBy("label").agg(F.min(F.struct("first_seq", "since")).alias("seen"))
    cities = cities.select(F.lit("city").alias("kind"), F.lit(None).cast("string").alias("branch"), "label", "seen.*")
    candidates = firsts.unionByName(cities)
    labels = entries.filter("kind = 'city'").select(F.col("id").alias("city_id"), F.col("label").alias("city"))
    known = entries.join(labels, "city_id", "left").select("kind", "branch", F.coalesce("label", "city").alias("label"))
    fresh = candidates.join(known, null_safe_match(candidates, known, ["kind", "branch", "label"]), "left_anti")
    numbered, last = number_rows(fresh, ["first_seq", "branch", "label"], last_ids, "kind")
    new_cities = numbered.filter("kind = 'city'").select(F.col("id").alias("city_id"), F.col("label").alias("city"))
    of_branch = F.when(F.col("kind") == "branch", F.col("label"))
    placed = numbered.withColumn("city", of_branch).join(labels.unionByName(new_cities), "city", "left")
    label = F.when(F.col("kind") != "branch", F.col("label"))
    return placed.select("kind", "id", label.alias("label"), "branch", "city_id", "since"), last


def stacked_changes(entries: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Dictionary entries as changes of their dimension: ``dimension, key_id, branch, label, since``.

    All of ``entries``, or only those in ``of``, whose cities are among ``entries``.
    """
    of = entries if of is None else of
    cities = entries.filter(F.col("kind") == "city").select(F.col("id").alias("city_id"), F.col("label").alias("city"))
    branches = of.filter(F.col("kind") == "branch").join(cities, "city_id").select(
        F.lit("dim_branch").alias("dimension"), F.col("id").alias("key_id"), "branch", F.col("city").alias("label"), "since")
    labels = of.filter(F.col("kind").isin(LABEL_DICTIONARIES)).select(
        F.concat(F.lit("dim_"), F.col("kind")).alias("dimension"), F.col("id").alias("key_id"),
        F.lit(None).cast("string").alias("branch"), "label", "since")
    return branches.unionByName(labels)


def first_versions(new: DataFrame, entries: DataFrame, offsets: dict[str, int], as_of: dt.date | None) -> DataFrame:
    """The first version of each ``new`` dictionary entry, starting at ``as_of`` or else when the entry was delivered.

    Entries are numbered without gaps, so a version's id is its entry's id plus
    its dimension's ``offsets``: the versions that earlier label changes added.
    """
    offset = F.coalesce(*[F.when(F.col("dimension") == name, F.lit(n)) for name, n in offsets.items()])
    return stacked_changes(entries, new).select(
        "dimension", (F.col("key_id") + offset).cast("long").alias("id"), "key_id", "branch", "label",
        (F.col("since") if as_of is None else F.lit(as_of)).alias("start_ts"), F.lit(OPEN_END).alias("end_ts"), F.lit(True).alias("is_current"))


def merge_stacked_dimensions(versions: DataFrame, entries: DataFrame, as_of: dt.date) -> DataFrame:
    """All five dimensions merged with every dictionary entry in one pass."""
    merged, _ = scd2_merge(
        versions, stacked_changes(entries), ["dimension", "key_id"], ["branch", "label"], ["key_id"], as_of,
        group="dimension",
    )
    return merged


def stacked_resolver(versions: DataFrame, entries: DataFrame) -> DataFrame:
    """``dimension, key_id, version``: the version holding each entry's current labels.

    Lands for the same reason as the branches of :func:`nds_sales`.
    """
    changes = stacked_changes(entries)
    v = versions.filter(F.col("key_id").isNotNull()).select(
        "dimension", "key_id", "branch", "label", F.col("id").alias("version"))
    cond = null_safe_match(changes, v, ["dimension", "key_id", "branch", "label"])
    return landed(changes.join(v, cond).select(changes["dimension"], changes["key_id"], v["version"]))


def stacked_fact_rows(sales: DataFrame, resolver: DataFrame) -> DataFrame:
    """Facts from normalized sales and the stacked resolver, with the year of the sale."""
    out = sales.withColumn("date", date_key(F.col("datetime"))).withColumn(YEAR, F.year("datetime"))
    sources = {
        "dim_branch": "branch_id",
        "dim_customer_type": "customer_type",
        "dim_gender": "gender",
        "dim_product_line": "product_line",
        "dim_payment": "payment",
    }
    for name, (key, _) in DIMENSIONS.items():
        r = resolver.filter(F.col("dimension") == name).select(
            F.col("key_id").alias(sources[name]), F.col("version").alias(f"_{key}"))
        out = out.join(r, sources[name]).drop(sources[name]).withColumnRenamed(f"_{key}", key)
    return out.select(*FACT_COLUMNS, "src_seq", YEAR)

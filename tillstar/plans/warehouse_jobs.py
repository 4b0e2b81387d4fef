"""Jobs over the stored warehouse: dictionaries, dimensions, facts, star, mart and loads.

Each ``run_*`` function takes a session and a data folder (see
``tillstar.sources.tables``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.calendar import combine_date_time, date_key, epoch_seconds
from tillstar.functions.money import sales_measures
from tillstar.operators.keys import assign_ids
from tillstar.operators.quality import duplicate_keys, orphans
from tillstar.plans import star
from tillstar.plans.built import full_warehouse, incremental_warehouse
from tillstar.plans.warehouse import LoadStopped, Warehouse, batches_by_arrival, full_refresh, incremental_load
from tillstar.sources.layers import LayerStore, scratch_root
from tillstar.sources.tables import raw_receipts

# Dictionaries and normalized sales -------------------------------------------


def run_nds_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """City dictionary, filled through the branch pairs."""
    return full_warehouse(spark, data_dir, "dictionaries").table("city")


def run_nds_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer type dictionary."""
    return full_warehouse(spark, data_dir, "dictionaries").table("customer_type")


def run_nds_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender dictionary."""
    return full_warehouse(spark, data_dir, "dictionaries").table("gender")


def run_nds_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product line dictionary."""
    return full_warehouse(spark, data_dir, "dictionaries").table("product_line")


def run_nds_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment method dictionary."""
    return full_warehouse(spark, data_dir, "dictionaries").table("payment")


def run_nds_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch dictionary keyed by branch code and city."""
    return full_warehouse(spark, data_dir, "dictionaries").table("branch")


def run_nds_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized sales referring to dictionary ids."""
    return full_warehouse(spark, data_dir, "sales").read("sales").select(*star.NDS_SALES_COLUMNS)


def run_snowflake_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized sales decoded back to labels."""
    wh = full_warehouse(spark, data_dir, "sales")
    return star.snowflake_join(wh.read("sales"), wh.dictionaries())


def run_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids of the valid rows in arrival order."""
    valid = full_warehouse(spark, data_dir, "valid").read("valid").select("src_seq")
    return assign_ids(valid, ["src_seq"], 0).select("src_seq", "id")


# Dimensions and lookups -------------------------------------------------------


def _dimension(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return full_warehouse(spark, data_dir, "dimensions").table(name)

    run.__name__ = f"run_{name.replace('dim_', 'scd2_')}"
    run.__doc__ = f"All versions of {name} after a full load, unknown member included."
    return run


run_scd2_branch = _dimension("dim_branch")
run_scd2_customer_type = _dimension("dim_customer_type")
run_scd2_gender = _dimension("dim_gender")
run_scd2_product_line = _dimension("dim_product_line")
run_scd2_payment = _dimension("dim_payment")


def _lookup(key: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return full_warehouse(spark, data_dir, "facts").read("facts").select("src_seq", key)

    run.__name__ = f"run_{key.replace('_id', '')}_lookup"
    run.__doc__ = f"The {key} dimension version each valid sale resolves to."
    return run


run_dim_branch_lookup = _lookup("branch_id")
run_dim_customer_type_lookup = _lookup("customer_type_id")
run_dim_gender_lookup = _lookup("gender_id")
run_dim_product_line_lookup = _lookup("product_line_id")
run_dim_payment_lookup = _lookup("payment_id")


# Facts, star, wide view and mart ----------------------------------------------


def run_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales facts with dimension version keys."""
    return full_warehouse(spark, data_dir, "facts").read("facts").select(*star.FACT_COLUMNS)


def _star(wh: Warehouse) -> DataFrame:
    return star.star_join(wh.read("facts"), wh.read("calendar"), wh.dimensions())


def run_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with their calendar date and the labels of their versions."""
    return _star(full_warehouse(spark, data_dir, "facts")).select("id", "date", *star.LABEL_COLUMNS)


def run_fact_sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 46-column wide sales view."""
    return star.wide_view(_star(full_warehouse(spark, data_dir, "facts")))


def run_mart_type_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide view's epoch and double columns in mart types."""
    wide = star.wide_view(_star(full_warehouse(spark, data_dir, "facts")))
    return star.mart_projection(wide).select(
        "id", "datetime", "epoch", "unit_price", "quantity", *star.MEASURES, "rating"
    )


def _valid_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = full_warehouse(spark, data_dir, "valid").read("valid")
    return valid.select("src_seq", "date", combine_date_time(F.col("date"), F.col("time")).alias("datetime"),
                        "unit_price", "quantity")


def run_sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money of each valid sale recomputed from price and quantity at 5%."""
    valid = _valid_timestamps(spark, data_dir)
    m = sales_measures(F.col("unit_price"), F.col("quantity"))
    return valid.select("src_seq", *[m[c].alias(c) for c in
                                     ["cogs", "tax", "total", "gross_margine_percentage", "gross_income"]])


def run_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yyyymmdd calendar key of each valid sale."""
    return _valid_timestamps(spark, data_dir).select("src_seq", date_key(F.col("date")).alias("date_key"))


def run_combine_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid sale's date and time of day as one timestamp."""
    return _valid_timestamps(spark, data_dir).select("src_seq", "datetime")


def run_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch seconds, hour and minute of each valid sale."""
    ts = F.col("datetime")
    return _valid_timestamps(spark, data_dir).select(
        "src_seq", epoch_seconds(ts).alias("epoch"), F.hour(ts).alias("hour"), F.minute(ts).alias("minute")
    )


def run_full_refresh_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer and return the published mart."""
    return full_refresh(spark, raw_receipts(spark, data_dir), scratch_root(spark, "refresh")).mart()


def run_mart_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart read back from its year-partitioned folder."""
    return full_warehouse(spark, data_dir).mart().select("id", "date", "year_actual")


# Batch loads ------------------------------------------------------------------

INCREMENTAL_COLUMNS = ["id", "invoice_id", "datetime", "branch", "city", "product_line", "payment", "total"]


def run_incremental_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final mart of a load applied one delivery at a time."""
    return incremental_warehouse(spark, data_dir).mart().select(*INCREMENTAL_COLUMNS)


def run_mart_year_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final mart of a batch load that rewrites only the touched year partitions."""
    return incremental_warehouse(spark, data_dir).mart().select("id", "invoice_id", "date", "year_actual")


def run_layer_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid layer after appending every batch's valid rows."""
    return incremental_warehouse(spark, data_dir).read("valid").select("src_seq", "invoice_id", "loaded_at")


def resume_until_done(spark: SparkSession, raw: DataFrame, root: str, stops: list[int]) -> Warehouse:
    """Run a batch load that is stopped after each number of commits in ``stops``, resuming each time."""
    for budget in stops:
        try:
            return incremental_load(spark, raw, root, stop_after_commits=budget)
        except LoadStopped:
            continue
    return incremental_load(spark, raw, root)


def run_resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A batch load stopped several times, between and during steps, then finished."""
    raw = raw_receipts(spark, data_dir)
    # Stop at uneven points so that stops land inside different steps and batches.
    wh = resume_until_done(spark, raw, scratch_root(spark, "resume"), [3, 5, 8, 13, 21])
    return wh.mart().select(*INCREMENTAL_COLUMNS)


REPLAY_TABLES = [
    "raw", "valid", "errors", "city", "branch", "customer_type", "gender", "product_line", "payment",
    "sales", "dim_branch", "dim_customer_type", "dim_gender", "dim_product_line", "dim_payment",
    "calendar", "facts", "mart",
]


def table_counts(wh: Warehouse) -> dict[str, int]:
    return {t: wh.table(t).count() for t in REPLAY_TABLES}


def run_batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest delivery again and report how much each table grew."""
    raw = raw_receipts(spark, data_dir)
    wh = incremental_load(spark, raw, scratch_root(spark, "replay"))
    before = table_counts(wh)
    name, loaded_at = batches_by_arrival(raw)[0]
    stamp = F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz")
    wh.load_batch(raw.filter(F.col("loaded_at") == stamp), f"replay-{name}", loaded_at.date())
    after = table_counts(wh)
    rows = [(t, after[t] - before[t]) for t in REPLAY_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_added bigint")


def run_layer_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """A layer holding the first file's valid rows, replaced by a full load's valid rows."""
    raw = raw_receipts(spark, data_dir)
    full_valid = full_warehouse(spark, data_dir, "valid").read("valid").select("src_seq", "invoice_id", "src_file")
    first_file = raw.orderBy("loaded_at", "src_file").select("src_file").first()
    store = LayerStore(spark, scratch_root(spark, "replace"))
    if first_file is not None:
        store.replace("valid", full_valid.filter(F.col("src_file") == first_file[0]))
    store.replace("valid", full_valid)
    return store.read("valid").select("src_seq", "invoice_id")


# Checks -------------------------------------------------------------------------


def invariants(wh: Warehouse) -> DataFrame:
    """Cross-layer checks of a finished load, one row per check."""
    counts = {t: wh.read(t).count() for t in ["raw", "valid", "errors", "sales", "facts"]}
    mart = wh.mart()
    mart_count = mart.count()
    one_current = True
    for name, (key, _) in star.DIMENSIONS.items():
        dim = wh.table(name)
        per_key = dim.filter(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.when(F.col("is_current"), 1)).alias("n"))
        one_current &= per_key.filter(F.col("n") != 1).limit(1).count() == 0
    keys_ok = True
    keyed = {name: ["id"] for name in star.ALL_DICTIONARIES + list(star.DIMENSIONS) + ["facts"]}
    keyed["valid"] = ["invoice_id"]
    for name, cols in keyed.items():
        keys_ok &= duplicate_keys(wh.table(name), cols).limit(1).count() == 0
    keys_ok &= duplicate_keys(mart, ["id"]).limit(1).count() == 0
    facts = wh.read("facts")
    orphan_free = orphans(facts, wh.read("calendar"), ["date"], ["id"]).limit(1).count() == 0
    for name, (key, _) in star.DIMENSIONS.items():
        orphan_free &= orphans(facts, wh.table(name), [key], ["id"]).limit(1).count() == 0
    measures_ok = mart.filter(~(F.col("total") == F.col("cogs") + F.col("tax"))).limit(1).count() == 0
    checks = [
        ("raw_split", counts["raw"] == counts["valid"] + counts["errors"]),
        ("layer_counts", counts["valid"] == counts["sales"] == counts["facts"] == mart_count),
        ("one_current", one_current),
        ("keys", keys_ok),
        ("orphans", orphan_free),
        ("measures", measures_ok),
    ]
    return wh.spark.createDataFrame(checks, "check_name string, passed boolean")


def run_load_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-layer invariants of a full load, each passed or failed."""
    return invariants(full_warehouse(spark, data_dir))

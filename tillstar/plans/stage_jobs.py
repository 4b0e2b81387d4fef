"""Jobs over the raw stage: parsing, fitting, validation outcomes and delivery checks.

Each ``run_*`` function takes a session and a data folder (see
``tillstar.sources.tables``) and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import parsing
from tillstar.functions.calendar import date_key
from tillstar.operators.quality import duplicate_keys, orphans
from tillstar.plans import validation as v
from tillstar.plans.built import full_warehouse
from tillstar.sources.tables import raw_receipts, read_table


def run_typed_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed numeric, date and time fields of every raw row and the first failure's SQLSTATE."""
    return v.typed_cast(raw_receipts(spark, data_dir))


def run_bounded_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven labels of every raw row fitted to their stored widths."""
    return v.bounded_strings(raw_receipts(spark, data_dir))


def run_not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a missing field: the first one and how many."""
    return v.not_null_check(raw_receipts(spark, data_dir))


def run_unique_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Otherwise valid raw rows with the earliest per fitted invoice id kept."""
    return v.unique_first_wins(raw_receipts(spark, data_dir))


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(src_seq, outcome, sql_state)`` of every raw row, from the stored valid and error tables."""
    wh = full_warehouse(spark, data_dir, "valid")
    valid = wh.read("valid").select(
        "src_seq", F.lit("valid").alias("outcome"), F.lit(None).cast("string").alias("sql_state")
    )
    errors = wh.read("errors").select("src_seq", F.lit("error").alias("outcome"), "sql_state")
    return valid.unionByName(errors)


def run_validate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row sent to exactly one of the valid and error tables."""
    return outcomes(spark, data_dir)


def run_error_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error log: one row per rejected raw row with its diagnostics."""
    return full_warehouse(spark, data_dir, "valid").read("errors").select(*v.ERROR_COLUMNS)


def reject_counts(errors: DataFrame) -> DataFrame:
    return errors.groupBy("sql_state").agg(F.count(F.lit(1)).alias("rows"))


def run_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per SQLSTATE."""
    return reject_counts(full_warehouse(spark, data_dir, "valid").read("errors"))


def run_primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice ids held by more than one row, and the null id if present."""
    return duplicate_keys(raw_receipts(spark, data_dir).select("invoice_id"), ["invoice_id"])


def run_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphans of two relationships: valid sale date to calendar, raw file to manifest."""
    wh = full_warehouse(spark, data_dir, "valid")
    valid = wh.read("valid").select("src_seq", date_key(F.col("date")).alias("date"))
    calendar = orphans(valid, wh.read("calendar"), ["date"], ["id"]).select(
        F.lit("calendar").alias("relationship"), "src_seq"
    )
    raw = raw_receipts(spark, data_dir).select("src_seq", "src_file")
    manifest = orphans(raw, read_table(spark, data_dir, "drop_manifest"), ["src_file"], ["src_file"]).select(
        F.lit("manifest").alias("relationship"), "src_seq"
    )
    return calendar.unionByName(manifest)


def duplicate_audit(raw: DataFrame, errors: DataFrame, valid: DataFrame) -> DataFrame:
    """Rows rejected as repeated invoice ids, with the kept row and whether the content is identical."""
    dups = errors.filter(F.col("sql_state") == parsing.UNIQUE_VIOLATION).select("src_seq")
    fields = v.FIELD_NAMES
    r = raw.select("src_seq", "loaded_at", *fields)
    dup_rows = dups.join(r, "src_seq").withColumn("fitted", v.fitted_key(F.col("invoice_id")))
    kept = valid.select(F.col("invoice_id").alias("fitted"), F.col("src_seq").alias("kept_src_seq"))
    kept_rows = kept.join(
        r.select(F.col("src_seq").alias("kept_src_seq"), F.col("loaded_at").alias("kept_loaded_at"),
                 *[F.col(c).alias(f"kept_{c}") for c in fields]),
        "kept_src_seq",
    )
    joined = dup_rows.join(kept_rows, "fitted")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in fields])
    return joined.select(
        "src_seq", "kept_src_seq", same.alias("same_content"),
        F.datediff(F.col("loaded_at").cast("date"), F.col("kept_loaded_at").cast("date")).alias("loaded_gap_days"),
    )


def run_duplicate_invoice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated invoice ids: exact replays versus changed corrections."""
    wh = full_warehouse(spark, data_dir, "valid")
    return duplicate_audit(wh.read("raw"), wh.read("errors"), wh.read("valid"))


def reconcile(raw: DataFrame, manifest: DataFrame, results: DataFrame) -> DataFrame:
    """Per announced or delivered file: declared, delivered, valid and rejected lines and a status."""
    per_file = (
        raw.select("src_seq", "src_file")
        .join(results.select("src_seq", "outcome"), "src_seq", "left")
        .groupBy("src_file")
        .agg(
            F.count(F.lit(1)).alias("delivered"),
            F.count(F.when(F.col("outcome") == "valid", 1)).alias("valid"),
            F.count(F.when(F.col("outcome") == "error", 1)).alias("rejected"),
        )
    )
    m = manifest.select("src_file", F.col("declared_rows").alias("declared"), F.lit(True).alias("_announced"))
    out = per_file.join(m, "src_file", "full_outer")
    delivered = F.coalesce(F.col("delivered"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("delivered").isNull(), F.lit("missing"))
        .when(F.col("_announced").isNull(), F.lit("unannounced"))
        .when(F.col("declared").isNull(), F.lit("undeclared"))
        .when(delivered < F.col("declared"), F.lit("short"))
        .when(delivered > F.col("declared"), F.lit("long"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "src_file",
        F.col("declared").cast("long").alias("declared"),
        delivered.alias("delivered"),
        F.coalesce(F.col("valid"), F.lit(0)).cast("long").alias("valid"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
        status.alias("status"),
    )


def run_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile announced and delivered files against their line outcomes."""
    return reconcile(
        raw_receipts(spark, data_dir), read_table(spark, data_dir, "drop_manifest"), outcomes(spark, data_dir)
    )


def resent_files(raw: DataFrame) -> DataFrame:
    """Files whose lines repeat an earlier file's lines exactly: ``(src_file, original)``.

    Each file gets a fingerprint (line count and two order-independent sums
    of line hashes), computed with a partial aggregation, so files are never
    gathered whole. Files sharing a fingerprint are matched to the earliest
    of them by ``(loaded_at, src_file)``, and each candidate pair is then
    confirmed line by line, null-safely, so the result is exact.
    """
    fields = [F.col(c) for c in v.FIELD_NAMES]
    line = raw.select(
        "src_file", "loaded_at", "src_line", *v.FIELD_NAMES,
        F.xxhash64(F.col("src_line"), *[F.coalesce(c, F.lit("\u0000null")) for c in fields]).alias("_h1"),
        F.hash(F.col("src_line"), *[F.coalesce(c, F.lit("\u0000null")) for c in fields]).alias("_h2"),
    )
    prints = line.groupBy("src_file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("_h1").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.col("_h2").cast("decimal(38,0)")).alias("h2"),
    )
    earliest = prints.groupBy("lines", "h1", "h2").agg(
        F.min(F.struct("loaded_at", "src_file")).alias("_first")
    )
    candidates = prints.join(earliest, ["lines", "h1", "h2"]).select(
        "src_file", F.col("_first.src_file").alias("original"), "lines"
    ).filter(F.col("src_file") != F.col("original"))
    copy_lines = line.select("src_file", "src_line", *v.FIELD_NAMES)
    orig_lines = line.select(
        F.col("src_file").alias("original"), "src_line", *[F.col(c).alias(f"o_{c}") for c in v.FIELD_NAMES]
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"o_{c}")) for c in v.FIELD_NAMES])
    matched = (
        candidates.join(copy_lines, "src_file")
        .join(orig_lines, ["original", "src_line"])
        .filter(same)
        .groupBy("src_file", "original", "lines")
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    return matched.filter(F.col("_matched") == F.col("lines")).select("src_file", "original")


def run_resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files that repeat an earlier file's content."""
    return resent_files(raw_receipts(spark, data_dir))


def supplied_tax_audit(valid: DataFrame, manifest: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per sender: valid rows whose supplied tax differs from the recomputed 5%, and the implied rate.

    The warehouse ignores supplied money; this report shows which senders
    compute it differently. ``implied_rate`` is the median of supplied tax
    over price times quantity, in percent, over rows with a non-zero cost.
    A file without a manifest row is reported under the sender ``unannounced``.
    """
    from tillstar.functions.money import sales_measures

    m = manifest.select("src_file", "sender")
    rows = valid.join(m, "src_file", "left").select(
        F.coalesce(F.col("sender"), F.lit("unannounced")).alias("sender"),
        "tax", sales_measures(F.col("unit_price"), F.col("quantity"))["tax"].alias("expected"),
        (F.col("unit_price") * F.col("quantity")).alias("cost"),
    )
    return rows.groupBy("sender").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.abs(F.col("tax") - F.col("expected")) > tolerance, 1)).alias("rows_off"),
        F.percentile_approx(F.when(F.col("cost") != 0, F.col("tax") / F.col("cost") * 100), 0.5).alias("implied_rate"),
    )


def run_supplied_tax_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders whose supplied tax differs from the recomputed tax."""
    wh = full_warehouse(spark, data_dir, "valid")
    return supplied_tax_audit(wh.read("valid"), read_table(spark, data_dir, "drop_manifest"))


def late_sales(valid: DataFrame, days: int = 30) -> DataFrame:
    """Per delivered file: valid sales, and those dated more than ``days`` before the file arrived."""
    age = F.datediff(F.col("loaded_at").cast("date"), F.col("date"))
    return valid.groupBy("src_file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(age > days, 1)).alias("late_sales"),
        F.max(age).alias("oldest_days"),
    )


def run_late_sales_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that arrive long after their sale date, per delivered file."""
    return late_sales(full_warehouse(spark, data_dir, "valid").read("valid"))


def rejected_receipts(errors: DataFrame, valid: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each receipt that was rejected for bad data, with the valid row that repaired it, if any.

    ``status`` is ``open`` while no valid row holds the invoice id, ``known`` if
    one came before every rejected row, else ``repaired``. ``sender`` is that of
    the last rejected row's file.
    """
    failed = errors.filter((F.col("sql_state") != parsing.UNIQUE_VIOLATION) & F.col("invoice_id").isNotNull())
    receipts = failed.groupBy(v.fitted_key(F.col("invoice_id")).alias("invoice_id")).agg(
        F.count(F.lit(1)).alias("failed_rows"), F.min("src_seq").alias("first_failed"), F.max(F.struct("src_seq", "sql_state", "src_file")).alias("last"))
    sold = valid.select("invoice_id", F.col("src_seq").alias("valid_src_seq"))
    out = receipts.select("*", F.col("last.src_file").alias("src_file")).join(manifest.select("src_file", "sender"), "src_file", "left").join(sold, "invoice_id", "left")
    status = (
        F.when(F.col("valid_src_seq").isNull(), "open").when(F.col("valid_src_seq") < F.col("first_failed"), "known").otherwise("repaired")
    )
    return out.select("invoice_id", "failed_rows", F.col("last.src_seq").alias("last_failed"), F.col("last.sql_state").alias("last_state"),
                      "sender", "valid_src_seq", status.alias("status"))


def run_rejected_receipt_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts rejected for bad data, and whether a valid row for them has arrived."""
    wh = full_warehouse(spark, data_dir, "valid")
    return rejected_receipts(wh.read("errors"), wh.read("valid"), read_table(spark, data_dir, "drop_manifest"))

"""Validation of delivered sales rows.

A delivered receipt line has 17 text fields. Seven are labels stored with a
fixed width and ten are parsed: seven decimal numbers, an integer quantity,
a date and a time of day. ``validate_sales`` gives each raw row one outcome;
valid rows go to the valid table with typed columns and rejected rows to the
error log with their SQLSTATE and diagnostics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import fit_char
from tillstar.operators.keys import number_rows
from tillstar.operators.quality import (
    Field, annotate, annotate_for_validation, diagnose, finish_validation, kept_rows, mark_first_wins, validate,
)
from tillstar.sources.layers import landed

# The 17 delivered fields, in file order, with their stored types.
SALES_FIELDS = [
    Field("invoice_id", "char", 11),
    Field("branch", "char", 1),
    Field("city", "varchar", 20),
    Field("customer_type", "varchar", 10),
    Field("gender", "varchar", 10),
    Field("product_line", "varchar", 255),
    Field("unit_price", "double"),
    Field("quantity", "int"),
    Field("tax", "double"),
    Field("total", "double"),
    Field("date", "date"),
    Field("time", "time"),
    Field("payment", "varchar", 32),
    Field("cogs", "double"),
    Field("gross_margin_percentage", "double"),
    Field("gross_income", "double"),
    Field("rating", "double"),
]
FIELD_NAMES = [f.name for f in SALES_FIELDS]
TEXT_FIELDS = [f.name for f in SALES_FIELDS if not f.parsed]
PARSED_FIELDS = [f.name for f in SALES_FIELDS if f.parsed]
# Columns describing where a raw line came from.
LINEAGE = ["src_seq", "src_file", "src_line", "loaded_at"]
RAW_COLUMNS = LINEAGE + FIELD_NAMES

KEY = "invoice_id"
ORDER = "src_seq"

ERROR_COLUMNS = ["id", "src_seq", "invoice_id", "sql_state", "message", "detail", "hint", "context"]
# The columns of the stored valid table and error log.
VALID_COLUMNS = [ORDER, "src_file", "loaded_at", *FIELD_NAMES, "id"]
LOGGED_COLUMNS = [*ERROR_COLUMNS, "src_file", "loaded_at"]


def typed_cast(raw: DataFrame) -> DataFrame:
    """Parse the ten typed fields; ``cast_state`` is the first failure's SQLSTATE."""
    fields = [f for f in SALES_FIELDS if f.parsed]
    return annotate(raw, fields, [ORDER]).select(ORDER, *PARSED_FIELDS, "cast_state")


def bounded_strings(raw: DataFrame) -> DataFrame:
    """Fit the seven labels to their stored widths; never rejects."""
    fields = [f for f in SALES_FIELDS if not f.parsed]
    return annotate(raw, fields, [ORDER]).select(ORDER, *TEXT_FIELDS)


def not_null_check(raw: DataFrame) -> DataFrame:
    """Rows with a null field: the first null field and the number of null fields."""
    return (
        annotate(raw, SALES_FIELDS, [ORDER])
        .filter(F.col("null_column").isNotNull())
        .select(ORDER, "null_column", "null_fields")
    )


def unique_first_wins(raw: DataFrame, stored_ids: DataFrame | None = None) -> DataFrame:
    """Otherwise valid rows, flagging the earliest row per fitted invoice id as kept."""
    annotated = annotate(raw, SALES_FIELDS, [ORDER])
    candidates = annotated.filter(
        F.col("cast_state").isNull() & F.col("null_column").isNull()
    ).select(ORDER, KEY)
    return mark_first_wins(candidates, KEY, ORDER, stored_ids).select(ORDER, KEY, "kept")


def validate_sales(raw: DataFrame, stored_ids: DataFrame | None = None) -> DataFrame:
    """Every raw row with its typed fields, ``outcome`` and ``sql_state``.

    ``stored_ids`` holds the invoice ids of earlier loads (column
    ``invoice_id``); a row repeating one is a duplicate.
    """
    return validate(raw, SALES_FIELDS, KEY, ORDER, LINEAGE, stored_ids)


def parse_sales(raw: DataFrame) -> DataFrame:
    """The parsed and fitted raw rows, the costly first half of :func:`validate_sales`."""
    return annotate_for_validation(raw, SALES_FIELDS, KEY, LINEAGE)


def finish_sales(parsed: DataFrame, stored_ids: DataFrame | None = None) -> DataFrame:
    """The second half of :func:`validate_sales`, over rows from :func:`parse_sales`."""
    return finish_validation(parsed, KEY, ORDER, stored_ids)


OUTCOME_IDS = {"valid": 0, "error": 0}


def number_outcomes(validated: DataFrame, last_ids: dict[str, int] | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Number valid and rejected rows, each on their own, in arrival order after ``last_ids``.

    The frame lands in the shared folder. Also returns the last id of each outcome.
    """
    return number_rows(validated, [ORDER], last_ids or OUTCOME_IDS, "outcome")


def finish_numbered_sales(
    parsed: DataFrame, stored_ids: DataFrame | None = None, last_ids: dict[str, int] | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """:func:`finish_sales` with the ids of :func:`number_outcomes`, for large loads.

    Outcomes and ids are found from keys and arrival numbers alone, so that the
    wide rows are parsed once and shuffled at most once. The delivered key goes
    with them only where it is not the stored one.
    """
    delivered = F.col(f"raw_{KEY}")
    rows = parsed.drop(*[f"raw_{name}" for name in PARSED_FIELDS], "null_fields", "src_line")
    rows = landed(rows.withColumn(f"raw_{KEY}", F.when(delivered != F.col(KEY), delivered)))
    outcomes = rows.select(ORDER).join(kept_rows(rows, KEY, ORDER, stored_ids), ORDER, "left").withColumn(
        "_outcome", F.when(F.col("_kept"), "valid").otherwise("error"))
    ids, last = number_rows(outcomes, [ORDER], last_ids or OUTCOME_IDS, "_outcome")
    numbered = rows.join(ids.drop("_outcome"), ORDER).withColumn(f"raw_{KEY}", F.coalesce(f"raw_{KEY}", KEY))
    return diagnose(numbered, KEY), last


def outcome_rows(numbered: DataFrame) -> DataFrame:
    """The rows of the valid table and the error log in one frame, told apart by ``outcome``.

    Columns that a row's own table doesn't have are null.
    """
    valid = F.col("outcome") == "valid"
    fields = [F.when(valid, F.col(name)).alias(name) for name in FIELD_NAMES if name != KEY]
    key = F.when(valid, F.col(KEY)).otherwise(F.col(f"raw_{KEY}")).alias(KEY)
    return numbered.select(ORDER, "src_file", "loaded_at", key, *fields, "id", "sql_state", "message", "detail", "hint", "context", "outcome")


def valid_rows(numbered: DataFrame) -> DataFrame:
    """The valid table: src_seq, src_file, loaded_at, the 17 typed columns and the sale's id."""
    return numbered.filter(F.col("outcome") == "valid").select(*VALID_COLUMNS)


def error_rows(numbered: DataFrame) -> DataFrame:
    """The error log: rejected rows with their raw invoice id, id and diagnostics."""
    rejected = numbered.filter(F.col("outcome") == "error").withColumn(KEY, F.col(f"raw_{KEY}"))
    return rejected.select(*LOGGED_COLUMNS)


def fitted_key(c):
    """The stored form of an invoice id."""
    return fit_char(c, 11)

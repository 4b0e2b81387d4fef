"""Row validation, quarantine and key checks.

A raw table arrives as text. ``annotate`` fits and parses each declared field
and records the first failure; ``mark_first_wins`` applies a uniqueness rule
in arrival order; ``validate`` combines them so that every raw row gets
exactly one outcome and, when rejected, one SQLSTATE:

1. the first field that fails to parse, in column order;
2. else the first null field (23502);
3. else a key already held by an earlier valid row or a stored row (23505).

Everything is set-based. The uniqueness rule reduces candidates to the first
row per key with a partial aggregation, then marks winners with a join on
the unique arrival order column, so a key held by a third of all rows never
lands in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import parsing
from tillstar.functions.reuse import built_once
from tillstar.functions.text import fit_char, fit_varchar
from tillstar.operators.keys import null_safe_match

TYPE_NAMES = {
    "double": "double precision",
    "int": "integer",
    "date": "date",
    "time": "time without time zone",
}


@dataclass(frozen=True)
class Field:
    """A declared column of a validated table.

    ``kind`` is ``char`` or ``varchar`` (fitted to ``width``, never
    rejected) or one of ``double``, ``int``, ``date``, ``time`` (parsed).
    """

    name: str
    kind: str
    width: int | None = None

    @property
    def parsed(self) -> bool:
        return self.kind in parsing.PARSERS


def typed_column(field: Field, c: Column) -> tuple[Column, Column | None]:
    """The stored value of a field and, for parsed fields, its SQLSTATE column."""
    if field.kind == "char":
        return fit_char(c, field.width), None
    if field.kind == "varchar":
        return fit_varchar(c, field.width), None
    return parsing.parse(field.kind, c)


def _first_non_null(cols: list[Column]) -> Column:
    return F.coalesce(*cols) if len(cols) > 1 else cols[0]


def annotate(raw: DataFrame, fields: list[Field], keep: list[str]) -> DataFrame:
    """Typed columns plus the first parse failure and the first null field.

    Output: ``keep`` columns, one typed column per field (same name), the raw
    text of each parsed field as ``raw_<name>``, and
    ``cast_state``/``cast_column``/``cast_value`` for the first failing
    parse, ``null_column`` for the first null field and ``null_fields`` for
    the number of null fields.
    """
    for columns in _annotations(tuple(fields), tuple(keep)):
        raw = raw.select(*columns)
    return raw


@built_once
def _annotations(fields: tuple[Field, ...], keep: tuple[str, ...]) -> list[list[Column]]:
    """The projections of :func:`annotate`, applied one after the other.

    Three of them: the costly pieces of each parse (shape test, raw parse), then
    one value and one state column per field, then the first failure from those
    columns. No regex or cast is evaluated twice.
    """
    parsed = [f for f in fields if f.parsed]
    kept, raw = [F.col(c) for c in keep], [F.col(f.name) for f in fields]
    pieces = []
    for f in parsed:
        for name, expr in parsing.PARSERS[f.kind].parts(F.col(f.name)).items():
            pieces.append(expr.alias(f"_p_{f.name}_{name}"))
    values = []
    for f in fields:
        if f.parsed:
            value, state = parsing.PARSERS[f.kind].finish(
                F.col(f.name), lambda name, f=f: F.col(f"_p_{f.name}_{name}")
            )
            values += [value.alias(f"_v_{f.name}"), state.alias(f"_s_{f.name}")]
        else:
            value, _ = typed_column(f, F.col(f.name))
            values.append(value.alias(f"_v_{f.name}"))

    def first_failure(make) -> Column:
        cols = [F.when(F.col(f"_s_{f.name}").isNotNull(), make(f)) for f in parsed]
        if not cols:
            return F.lit(None).cast("string")
        return _first_non_null(cols)

    null_column = _first_non_null([F.when(F.col(f.name).isNull(), F.lit(f.name)) for f in fields])
    null_fields = reduce(lambda a, b: a + b, [F.col(f.name).isNull().cast("int") for f in fields])
    outcome = [
        *[F.col(f"_v_{f.name}").alias(f.name) for f in fields],
        *[F.col(f.name).alias(f"raw_{f.name}") for f in parsed],
        first_failure(lambda f: F.col(f"_s_{f.name}")).alias("cast_state"),
        first_failure(lambda f: F.lit(f.name)).alias("cast_column"),
        first_failure(lambda f: F.lit(TYPE_NAMES[f.kind])).alias("cast_type"),
        first_failure(lambda f: F.col(f.name)).alias("cast_value"),
        null_column.alias("null_column"),
        null_fields.cast("int").alias("null_fields"),
    ]
    return [kept + raw + pieces, kept + raw + values, kept + outcome]


def mark_first_wins(
    candidates: DataFrame,
    key: str,
    order_col: str,
    stored_keys: DataFrame | None = None,
    flag: str = "kept",
) -> DataFrame:
    """Flag the earliest candidate per key; a key found in ``stored_keys`` has no winner.

    ``candidates`` must be unique in ``order_col``. Returns the candidates
    with a boolean ``flag`` column.
    """
    winners = first_rows(candidates, key, order_col, stored_keys).withColumn(flag, F.lit(True))
    return candidates.join(winners, order_col, "left").fillna(False, subset=[flag])


def first_rows(candidates: DataFrame, key: str, order_col: str, stored_keys: DataFrame | None = None) -> DataFrame:
    """``order_col`` of the earliest candidate of every key that ``stored_keys`` does not hold."""
    firsts = candidates.groupBy(key).agg(F.min(order_col).alias("_first"))
    if stored_keys is not None:
        stored = stored_keys.select(key)
        firsts = firsts.join(stored, null_safe_match(firsts, stored, [key]), "left_anti")
    return firsts.select(F.col("_first").alias(order_col))


def validate(
    raw: DataFrame,
    fields: list[Field],
    key: str,
    order_col: str,
    keep: list[str],
    stored_keys: DataFrame | None = None,
    relation: str = "valid_sales",
) -> DataFrame:
    """Give every raw row one outcome: ``valid`` or ``error`` with a SQLSTATE.

    Output columns: ``keep``, the typed fields, ``raw_key`` (the key as
    delivered), ``outcome``, ``sql_state``, ``message``, ``detail``,
    ``hint`` and ``context``. The key is compared after fitting, so a long
    key clashes with the key it starts with.
    """
    return finish_validation(annotate_for_validation(raw, fields, key, keep), key, order_col, stored_keys, relation)


def annotate_for_validation(raw: DataFrame, fields: list[Field], key: str, keep: list[str]) -> DataFrame:
    """The parsed and fitted rows that :func:`finish_validation` takes.

    The parse is the costly part and its result is read twice (to find the
    first row per key and to mark every row), so a caller validating large
    data can persist this frame before finishing.
    """
    raw_key = f"raw_{key}"
    return annotate(raw.withColumn(raw_key, F.col(key)), fields, keep + [raw_key])


def finish_validation(
    annotated: DataFrame,
    key: str,
    order_col: str,
    stored_keys: DataFrame | None = None,
    relation: str = "valid_sales",
) -> DataFrame:
    """Outcomes and diagnostics for rows from :func:`annotate_for_validation`."""
    kept = kept_rows(annotated, key, order_col, stored_keys)
    return diagnose(annotated.join(kept, order_col, "left"), key, relation)


def kept_rows(annotated: DataFrame, key: str, order_col: str, stored_keys: DataFrame | None = None) -> DataFrame:
    """``order_col`` of every valid row, with a true ``_kept``."""
    is_candidate = F.col("cast_state").isNull() & F.col("null_column").isNull()
    winners = first_rows(annotated.filter(is_candidate).select(order_col, key), key, order_col, stored_keys)
    return winners.withColumn("_kept", F.lit(True))


def diagnose(out: DataFrame, key: str, relation: str = "valid_sales") -> DataFrame:
    """Outcomes and diagnostics for annotated rows whose ``_kept`` is true for valid rows and else null."""
    state = (
        F.when(F.col("cast_state").isNotNull(), F.col("cast_state"))
        .when(F.col("null_column").isNotNull(), F.lit(parsing.NOT_NULL_VIOLATION))
        .when(F.col("_kept").isNull(), F.lit(parsing.UNIQUE_VIOLATION))
    )
    out = out.withColumn("sql_state", state).withColumn(
        "outcome", F.when(F.col("sql_state").isNull(), F.lit("valid")).otherwise(F.lit("error"))
    )
    return out.select("*", *_diagnostics(key, relation)).drop("_kept")


@built_once
def _diagnostics(key: str, relation: str) -> list[Column]:
    """Message, detail, hint and context of a rejected row."""
    s = F.col("sql_state")
    quoted_value = F.concat(F.lit('"'), F.col("cast_value"), F.lit('"'))
    message = (
        F.when(s == parsing.INVALID_TEXT, F.concat(
            F.lit("invalid input syntax for type "), F.col("cast_type"), F.lit(": "), quoted_value))
        .when(s == parsing.OUT_OF_RANGE, F.concat(
            F.lit("value "), quoted_value, F.lit(" is out of range for type "), F.col("cast_type")))
        .when(s == parsing.BAD_DATETIME_FORMAT, F.concat(
            F.lit("invalid input syntax for type "), F.col("cast_type"), F.lit(": "), quoted_value))
        .when(s == parsing.DATETIME_OUT_OF_RANGE, F.concat(
            F.lit("date/time field value out of range: "), quoted_value))
        .when(s == parsing.NOT_NULL_VIOLATION, F.concat(
            F.lit('null value in column "'), F.col("null_column"),
            F.lit(f'" of relation "{relation}" violates not-null constraint')))
        .when(s == parsing.UNIQUE_VIOLATION, F.lit(
            f'duplicate key value violates unique constraint "{relation}_{key}_key"'))
    )
    detail = F.when(s == parsing.UNIQUE_VIOLATION, F.concat(
        F.lit(f"Key ({key})=("), F.col(key), F.lit(") already exists.")))
    context = (
        F.when(F.col("cast_column").isNotNull(), F.concat(F.lit("parsing column "), F.col("cast_column")))
        .when(F.col("null_column").isNotNull(), F.concat(F.lit("checking column "), F.col("null_column")))
        .when(s.isNotNull(), F.lit(f"checking unique key {key}"))
    )
    return [
        F.when(s.isNotNull(), message).alias("message"),
        detail.alias("detail"),
        F.lit(None).cast("string").alias("hint"),
        context.alias("context"),
    ]


def duplicate_keys(df: DataFrame, key_cols: list[str], count_col: str = "rows_with_key") -> DataFrame:
    """Key values held by more than one row, plus the null key if any row has one.

    An empty result means ``key_cols`` is a valid primary key.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_cols])
    return (
        df.groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias(count_col), F.max(any_null).alias("_null"))
        .filter((F.col(count_col) > 1) | F.col("_null"))
        .drop("_null")
    )


def orphans(child: DataFrame, parent: DataFrame, child_cols: list[str], parent_cols: list[str]) -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_cols])
    p = parent.select(*[F.col(pc).alias(f"_p{i}") for i, pc in enumerate(parent_cols)])
    cond = reduce(lambda a, b: a & b, [
        F.col(cc) == F.col(f"_p{i}") for i, cc in enumerate(child_cols)
    ])
    return child.filter(present).join(p, cond, "left_anti")

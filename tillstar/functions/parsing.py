"""Text-to-type parsing that reports failures as SQLSTATE codes.

Every parser yields a value (null when the text is null or fails) and a
state (null on success or on null text, otherwise the SQLSTATE a strict SQL
cast would raise). All of it is built from JVM-side expressions (regex
guards plus ``try_*`` functions), so parsing stays inside whole-stage code
generation and never throws under ANSI mode.

A parser works in two projections. ``parts`` computes each costly piece
once (the shape test and the raw parse); ``finish`` derives value and state
from those columns. Expressions inside ``CASE WHEN`` branches are not shared
by subexpression elimination, so building value and state directly from the
text would run the regex and the cast several times per field.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQLSTATE codes used by the validator.
INVALID_TEXT = "22P02"  # invalid text representation
OUT_OF_RANGE = "22003"  # numeric value out of range
BAD_DATETIME_FORMAT = "22007"  # invalid datetime format
DATETIME_OUT_OF_RANGE = "22008"  # datetime field out of range
NOT_NULL_VIOLATION = "23502"
UNIQUE_VIOLATION = "23505"

# A decimal number: optional sign, digits with an optional point and
# fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Accepted date shapes: M/d/yyyy and yyyy-MM-dd.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Accepted time shapes: H:mm and H:mm:ss.
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?\z"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

Getter = Callable[[str], Column]


def _state(text: Column, *cases: tuple[Column, str]) -> Column:
    out = F.when(text.isNull(), F.lit(None).cast("string"))
    for cond, code in cases:
        out = out.when(cond, F.lit(code))
    return out


class DoubleParser:
    """A decimal number as a double; beyond double range is 22003."""

    def parts(self, c: Column) -> dict[str, Column]:
        shaped = c.rlike(NUMBER_PATTERN)
        return {"ok": shaped, "num": F.when(shaped, c.try_cast("double"))}

    def finish(self, c: Column, get: Getter) -> tuple[Column, Column]:
        num = get("num")
        finite = ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
        state = _state(c, (~get("ok"), INVALID_TEXT), (num.isNull() | ~finite, OUT_OF_RANGE))
        return F.when(state.isNull(), num), state


class IntParser:
    """A 32-bit integer; a non-integer shape is 22P02, overflow 22003."""

    def parts(self, c: Column) -> dict[str, Column]:
        shaped = c.rlike(INTEGER_PATTERN)
        return {"ok": shaped, "num": F.when(shaped, c.try_cast("decimal(38,0)"))}

    def finish(self, c: Column, get: Getter) -> tuple[Column, Column]:
        num = get("num")
        out_of_range = num.isNull() | ~num.between(INT_MIN, INT_MAX)
        state = _state(c, (~get("ok"), INVALID_TEXT), (out_of_range, OUT_OF_RANGE))
        return F.when(state.isNull(), num.cast("int")), state


class DateParser:
    """``M/d/yyyy`` or ``yyyy-MM-dd``.

    A value of neither shape is 22007; a value of the right shape naming a
    day that does not exist (``2/30/2024``) is 22008.
    """

    def parts(self, c: Column) -> dict[str, Column]:
        us = c.rlike(US_DATE_PATTERN)
        iso = c.rlike(ISO_DATE_PATTERN)
        parsed = F.when(us, F.try_to_date(c, "M/d/yyyy")).when(iso, F.try_to_date(c, "yyyy-MM-dd"))
        return {"ok": us | iso, "day": parsed}

    def finish(self, c: Column, get: Getter) -> tuple[Column, Column]:
        state = _state(c, (~get("ok"), BAD_DATETIME_FORMAT), (get("day").isNull() | (F.year(get("day")) < 1), DATETIME_OUT_OF_RANGE))
        return F.when(state.isNull(), get("day")), state


class TimeParser:
    """``H:mm`` or ``H:mm:ss`` as seconds since midnight.

    A value of another shape is 22007; hours from 24, or minutes or seconds
    from 60, are 22008.
    """

    def parts(self, c: Column) -> dict[str, Column]:
        shaped = c.rlike(TIME_PATTERN)
        pieces = F.split(F.when(shaped, c), ":")
        return {
            "ok": shaped,
            "h": F.element_at(pieces, 1).try_cast("int"),
            "m": F.element_at(pieces, 2).try_cast("int"),
            "s": F.coalesce(F.try_element_at(pieces, F.lit(3)).try_cast("int"), F.lit(0)),
        }

    def finish(self, c: Column, get: Getter) -> tuple[Column, Column]:
        h, m, s = get("h"), get("m"), get("s")
        valid = (h < 24) & (m < 60) & (s < 60)
        state = _state(c, (~get("ok"), BAD_DATETIME_FORMAT), (~valid, DATETIME_OUT_OF_RANGE))
        return F.when(state.isNull(), h * 3600 + m * 60 + s), state


PARSERS = {
    "double": DoubleParser(),
    "int": IntParser(),
    "date": DateParser(),
    "time": TimeParser(),
}


def parse(kind: str, c: Column) -> tuple[Column, Column]:
    """Value and state of text ``c`` in one expression (for single-column use)."""
    parser = PARSERS[kind]
    parts = parser.parts(c)
    return parser.finish(c, lambda name: parts[name])

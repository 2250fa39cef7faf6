"""Scalar column functions: ages, codes, labels, casts and date text."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Knot dictionaries of the anchor model: category text -> stored code.
# Matching is exact and case-sensitive.
GENDER_CODES: dict[str, int] = {"Male": 1, "Female": 2}
STATUS_CODES: dict[str, int] = {"active": 1, "inactive": 2}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_years(birthdate: Column | str, as_of: dt.date) -> Column:
    """Age as the number of calendar-year boundaries crossed since birth.

    The birthday itself is ignored: born 2000-12-31, on 2024-12-15 the age is 24.
    A null birthdate gives a null age.
    """
    return (F.lit(as_of.year) - F.year(_col(birthdate))).cast("int")


def round_half_up(value: Column | str) -> Column:
    """Round to a whole number with halves away from zero (24.5 -> 25.0), as a double."""
    return F.round(_col(value).cast("double"), 0)


def gender_label(code: Column | str) -> Column:
    """Label a gender code: 1 is 'male'; any other code, null included, is 'female'."""
    return F.when(_col(code) == F.lit(GENDER_CODES["Male"]), F.lit("male")).otherwise(F.lit("female"))


def gender_rank(label: Column | str) -> Column:
    """Order of the labels in the mart: 'male' first."""
    return F.when(_col(label) == "male", F.lit(0)).otherwise(F.lit(1))


def encode_knot(value: Column | str, codes: Mapping[str, int], unknown: str = "error",
                what: str = "value") -> Column:
    """Replace a category with its code by exact lookup in ``codes``.

    ``unknown='error'`` fails the job on the first value outside the dictionary
    (null included), naming it; ``unknown='null'`` stores null instead.
    """
    if unknown not in ("error", "null"):
        raise ValueError("unknown must be 'error' or 'null'")
    v = _col(value)
    expr = None
    for key, code in codes.items():
        expr = (F.when(v == F.lit(key), F.lit(code)) if expr is None
                else expr.when(v == F.lit(key), F.lit(code)))
    if unknown == "null":
        return expr.otherwise(F.lit(None)).cast("int")
    message = F.concat(
        F.lit(f"off-dictionary {what}: "),
        F.coalesce(F.concat(F.lit("'"), v, F.lit("'")), F.lit("null")),
        F.lit(f" (known: {', '.join(codes)})"),
    )
    return expr.otherwise(F.raise_error(message)).cast("int")


def cast_strict(value: Column | str, to: str, name: str | None = None) -> Column:
    """Cast text to ``to``; a non-null value that does not parse is an error.

    An empty string is treated as missing and gives null.  The check does not
    depend on the session's ANSI setting.
    """
    v = _col(value)
    if to == "string":
        return v.cast("string")
    text = v.cast("string")
    blank = text.isNull() | (text == F.lit(""))
    parsed = text.try_cast(to)
    label = name or to
    message = F.concat(F.lit(f"cannot read {label} as {to}: '"), text, F.lit("'"))
    return (F.when(blank, F.lit(None).cast(to))
            .when(parsed.isNull(), F.raise_error(message).cast(to))
            .otherwise(parsed))


def day_text(value: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(value), "yyyy-MM-dd")


def stamp_text(value: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text (24-hour, zero-padded)."""
    return F.date_format(_col(value), "yyyy-MM-dd HH:mm:ss")


def load_stamp(load_ts: dt.datetime | str | None = None) -> dt.datetime:
    """The load time truncated to the second; now when not given."""
    if load_ts is None:
        load_ts = dt.datetime.now()
    if isinstance(load_ts, str):
        load_ts = dt.datetime.fromisoformat(load_ts)
    return load_ts.replace(microsecond=0, tzinfo=None)


def timestamp_literal(ts: dt.datetime) -> Column:
    """A zone-less timestamp literal (``timestamp_ntz``), microseconds kept."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")

"""Column expressions used across the jobs.  All are built from Spark's own
functions, so they stay inside whole-stage code generation."""

from anchorage.functions.scalars import (
    GENDER_CODES,
    STATUS_CODES,
    age_years,
    cast_strict,
    day_text,
    encode_knot,
    gender_label,
    gender_rank,
    load_stamp,
    round_half_up,
    stamp_text,
    timestamp_literal,
)

__all__ = [
    "GENDER_CODES",
    "STATUS_CODES",
    "age_years",
    "cast_strict",
    "day_text",
    "encode_knot",
    "gender_label",
    "gender_rank",
    "load_stamp",
    "round_half_up",
    "stamp_text",
    "timestamp_literal",
]

"""Column expressions used across the jobs.

All are native Spark expressions: they stay inside whole-stage code
generation and never raise on bad input under ANSI mode (every parse goes
through ``try_cast`` or a regular-expression guard).
"""

from huddle.functions.scalars import (
    age_in_year,
    array_as_json,
    clock_to_units,
    derive_class,
    encode_binary,
    height_to_cm,
    keyed_hash_fraction,
    keyed_bucket,
    keyed_hash,
    parse_number,
    positive_probability,
    vector_as_array,
    week_from_file,
    weight_to_kg,
)

__all__ = [
    "age_in_year",
    "array_as_json",
    "clock_to_units",
    "derive_class",
    "encode_binary",
    "height_to_cm",
    "keyed_bucket",
    "keyed_hash",
    "keyed_hash_fraction",
    "parse_number",
    "positive_probability",
    "vector_as_array",
    "week_from_file",
    "weight_to_kg",
]

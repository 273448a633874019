"""Scalar column expressions.

Each function takes and returns :class:`pyspark.sql.Column` objects, so they
compose inside ``select``/``withColumns`` and run as generated JVM code.  Bad
text never fails a job: parsing is guarded by a pattern and ``try_cast``.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Unit conversions: centimetres per foot and per inch, kilograms per pound.
CM_PER_FOOT = 30.48
CM_PER_INCH = 2.54
KG_PER_POUND = 0.453592

# The season year that ages are measured against.
AGE_REFERENCE_YEAR = 2024

# A decimal or integer number, optionally signed, with surrounding blanks.
_NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_FEET_INCHES = r"^(\d+)-(\d+)$"
_MINUTES_SECONDS = r"^(\d+):(\d+)$"
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: ColumnOrName, dtype: str = "float") -> Column:
    """Parse numeric text leniently: markers such as ``NA``, empty or junk text
    and NULL give NULL instead of an error."""
    c = _col(c)
    return F.when(c.rlike(_NUMBER_TEXT), F.trim(c).try_cast(dtype))


def height_to_cm(c: ColumnOrName) -> Column:
    """``"F-I"`` (feet, inches) to centimetres; any other notation gives NULL."""
    c = _col(c)
    feet = F.regexp_extract(c, _FEET_INCHES, 1).try_cast("int")
    inches = F.regexp_extract(c, _FEET_INCHES, 2).try_cast("int")
    return F.when(c.rlike(_FEET_INCHES), feet * CM_PER_FOOT + inches * CM_PER_INCH)


def weight_to_kg(c: ColumnOrName) -> Column:
    """Pounds to kilograms; zero and NULL mean unknown and give NULL."""
    c = _col(c)
    return F.when(c != 0, c * KG_PER_POUND)


def age_in_year(c: ColumnOrName, as_of: int = AGE_REFERENCE_YEAR) -> Column:
    """Age as ``as_of`` minus the birth year of an ISO ``YYYY-MM-DD`` date.

    Month and day are ignored; other date notations and markers give NULL.
    """
    c = _col(c)
    valid = c.rlike(_ISO_DATE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
    return F.when(valid, F.lit(as_of) - F.regexp_extract(c, _ISO_DATE, 1).try_cast("int"))


def clock_to_units(c: ColumnOrName) -> Column:
    """Clock text ``"a:b"`` to ``a * 60 + b`` (minutes and seconds to seconds).

    A value without a colon, empty text or junk gives NULL.
    """
    c = _col(c)
    a = F.regexp_extract(c, _MINUTES_SECONDS, 1).try_cast("int")
    b = F.regexp_extract(c, _MINUTES_SECONDS, 2).try_cast("int")
    return F.when(c.rlike(_MINUTES_SECONDS), F.try_add(F.try_multiply(a, F.lit(60)), b))


def week_from_file(c: ColumnOrName) -> Column:
    """The last integer in a file name (``tracking_week_7.csv`` gives 7)."""
    c = _col(c)
    return F.regexp_extract(c, r"(\d+)\D*$", 1).try_cast("bigint")


def derive_class(tackle: ColumnOrName = "tackle", missed: ColumnOrName = "pff_missedTackle") -> Column:
    """Tackle label: 1 when made, else 0 when missed, else NULL (made wins)."""
    return (
        F.when(_col(tackle) == 1, F.lit(1)).when(_col(missed) == 1, F.lit(0)).cast("int")
    )


def encode_binary(c: ColumnOrName, zero_value: object) -> Column:
    """0 when the value equals ``zero_value`` exactly, else 1 (NULL included)."""
    return F.when(_col(c) == F.lit(zero_value), F.lit(0)).otherwise(F.lit(1)).cast("int")


def keyed_hash(seed: int | str, *cols: ColumnOrName) -> Column:
    """Deterministic 32-bit hash of ``seed:c1:c2:...``.

    The first eight hexadecimal digits of the MD5 digest read as an unsigned
    integer.  It depends only on the row's values, so samples and splits built
    on it do not change with partitioning, and any engine with MD5 can
    reproduce it.  A NULL part is hashed as the text ``NULL``.
    """
    parts: list[Column] = [F.lit(str(seed))]
    for c in cols:
        parts += [F.lit(":"), F.coalesce(_col(c).cast("string"), F.lit("NULL"))]
    return F.conv(F.substring(F.md5(F.concat(*parts)), 1, 8), 16, 10).cast("bigint")


def keyed_bucket(seed: int | str, cols: list[ColumnOrName], buckets: int = 100) -> Column:
    """``keyed_hash`` modulo ``buckets``."""
    return keyed_hash(seed, *cols) % F.lit(buckets)


def keyed_hash_fraction(seed: int | str, cols: list[ColumnOrName]) -> Column:
    """``keyed_hash`` scaled to [0, 1)."""
    return keyed_hash(seed, *cols) / F.lit(float(2**32))


def vector_as_array(c: ColumnOrName) -> Column:
    """ML vector to a dense ``array<double>``."""
    return vector_to_array(_col(c), "float64")


def array_as_json(c: ColumnOrName) -> Column:
    """Array to JSON text such as ``[1.0,2.5]``."""
    return F.to_json(_col(c))


def positive_probability(c: ColumnOrName) -> Column:
    """Element 1 (the positive class) of a probability or raw-score vector."""
    return F.get(vector_to_array(_col(c), "float64"), 1)

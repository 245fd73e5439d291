"""Age, gender and shape derived from identity-card text.

An identity card is normally 18 characters: a 6-digit area, an 8-digit birth date,
a 3-digit sequence whose last digit's parity is the gender, and a check character.
The rules are deliberately loose, matching how the log has always been read:

* age is the as-of year minus digits 7 to 10 of the first run of ten or more ASCII
  digits (month and day are ignored);
* gender is the parity of digit 17 of the first run of seventeen or more ASCII digits
  (1 odd, 0 even);
* either is NULL when no such run exists. Full-width digits are not digits.

The as-of year defaults to the year of the row's landing day, so a rerun in a later
calendar year reproduces the same ages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adfunnel.schema import AGE_BANDS, DAY, UNKNOWN_AGE_BAND

# The leftmost place where 10 (17) ASCII digits follow each other is the start of the
# first run that long, so an unanchored search finds exactly that run.
_BIRTH_YEAR = r"[0-9]{6}([0-9]{4})"
_GENDER_DIGIT = r"[0-9]{16}([0-9])"
_WELL_FORMED = r"^[0-9]{17}[0-9X]\z"


def as_of_year_column(as_of_year: int | None, day: str = DAY) -> Column:
    """The reference year for ages: a fixed year, or the year of the landing day."""
    if as_of_year is None:
        return F.substring(F.col(day), 1, 4).cast("int")
    return F.lit(int(as_of_year))


def age_from_idcard(idcard: Column | str = "idcard", as_of_year: int | None = None, day: str = DAY) -> Column:
    col = F.col(idcard) if isinstance(idcard, str) else idcard
    birth_year = F.regexp_extract(col, _BIRTH_YEAR, 1).try_cast("int")
    return (as_of_year_column(as_of_year, day) - birth_year).cast("int")


def gender_from_idcard(idcard: Column | str = "idcard") -> Column:
    col = F.col(idcard) if isinstance(idcard, str) else idcard
    return (F.regexp_extract(col, _GENDER_DIGIT, 1).try_cast("int") % 2).cast("int")


def age_band(age: Column | str = "age") -> Column:
    """Age band code for an age; '' (never NULL) when the age is NULL or outside every band."""
    col = F.col(age) if isinstance(age, str) else age
    expr = None
    for code, lo, hi, _label in AGE_BANDS:
        cond = col.between(lo, hi)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(UNKNOWN_AGE_BAND))


def idcard_shape(idcard: Column | str = "idcard") -> Column:
    """'missing' for NULL, 'valid' for 17 ASCII digits then a digit or 'X', else 'malformed'."""
    col = F.col(idcard) if isinstance(idcard, str) else idcard
    return (F.when(col.isNull(), F.lit("missing"))
            .when(col.rlike(_WELL_FORMED), F.lit("valid"))
            .otherwise(F.lit("malformed")))

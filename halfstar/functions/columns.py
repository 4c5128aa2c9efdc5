"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: half stars from 0.5 to 5.
LOW = 0.5
HIGH = 5.0
# Every value on the scale: 0.5, 1.0, ..., 5.0.
HALF_STARS = [k / 2 for k in range(1, 11)]

# Separator of the genre list in the catalogue, as a regular expression.
TAG_SEPARATOR = r"\|"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def on_scale(rating: str | Column = "rating") -> Column:
    """Filter condition for a valid rating: one of the ten half-star values.
    Null for a null rating, which a filter drops; unlike ``is_valid_rating``
    it is pushed into the Parquet scan."""
    return col(rating).isin(HALF_STARS)


def is_valid_rating(rating: str | Column = "rating") -> Column:
    """True for a rating that is not null, not NaN, within the scale and on
    the half-star grid; never null itself. The ten allowed values are listed,
    so the rating expression is evaluated once."""
    return F.coalesce(col(rating).isin(HALF_STARS), F.lit(False))


def split_tags(genres: str | Column = "genres") -> Column:
    """Genre list split on '|' exactly as written: no trimming, repeats and
    empty entries kept; null stays null."""
    return F.split(col(genres), TAG_SEPARATOR, -1)


def clamp(x: str | Column, lo: float = LOW, hi: float = HIGH) -> Column:
    """Limit to [lo, hi]; unlike least/greatest a null stays null."""
    v = col(x)
    return F.when(v > hi, F.lit(hi)).when(v < lo, F.lit(lo)).otherwise(v)


def guard_side(q: str | Column, lo: float = LOW, hi: float = HIGH) -> Column:
    """'high' above the scale, 'low' below it, 'none' otherwise (strict)."""
    v = col(q)
    return F.when(v > hi, F.lit("high")).when(v < lo, F.lit("low")).otherwise(F.lit("none"))


def guarded_residual(rating: str | Column, q: str | Column,
                     lo: float = LOW, hi: float = HIGH) -> Column:
    """rating - q, or 0 when the partial prediction q lies outside the scale."""
    v = col(q)
    return F.when((v > hi) | (v < lo), F.lit(0.0)).otherwise(col(rating) - v)


def rmse(actual: str | Column, predicted: str | Column) -> Column:
    """Aggregate: root mean squared error."""
    return F.sqrt(F.avg(F.pow(col(actual) - col(predicted), 2)))


def shrunk(total: str | Column, n: str | Column, centre: str | Column | float,
           penalty: float | Column) -> Column:
    """Shrunk mean deviation sum(x - centre) / (n + penalty), from the sum and
    count of x, so one aggregate serves every penalty."""
    c = centre if isinstance(centre, Column) else (F.col(centre) if isinstance(centre, str) else F.lit(centre))
    p = penalty if isinstance(penalty, Column) else F.lit(float(penalty))
    return (col(total) - col(n) * c) / (col(n) + p)


def utc_day(ts: str | Column = "ts") -> Column:
    """Calendar day in UTC of seconds since 1970, independent of the session
    time zone."""
    return F.date_from_unix_date(F.floor(col(ts) / 86400).cast("int"))


def utc_year(ts: str | Column = "ts") -> Column:
    return F.year(utc_day(ts))


def release_year(title: str | Column = "title") -> Column:
    """Four digits inside a final '(dddd)' of the title, trailing blanks
    ignored; null otherwise."""
    y = F.regexp_extract(col(title), r"\((\d{4})\)[ \t]*$", 1)
    return F.when(y == "", F.lit(None).cast("int")).otherwise(y.cast("int"))


def split_order_key(seed: int | Column, user: str | Column = "user_id",
                    film: str | Column = "film_id") -> Column:
    """Lowercase hex MD5 of 'seed:user:film', the seeded order of a split."""
    s = seed if isinstance(seed, Column) else F.lit(str(seed))
    return F.md5(F.concat_ws(":", s.cast("string"), col(user).cast("string"), col(film).cast("string")))


def numeric_grid(start: float, stop: float, step: float) -> list[float]:
    """Inclusive grid with a fractional step, built from exact fractions so
    that 2.0 + 3 x 0.1 is the double nearest 2.3."""
    a, b, s = Fraction(str(start)), Fraction(str(stop)), Fraction(str(step))
    if s <= 0:
        raise ValueError("step must be positive")
    out = []
    k = 0
    while a + k * s <= b:
        out.append(float(a + k * s))
        k += 1
    return out

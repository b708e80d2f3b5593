"""Scalar column expressions: flags, classes, labels, calendars and units.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Water Framework Directive status bounds (lower bound of M, lower bound of PB).
STATUS_BOUNDS = {
    "tp": (20.0, 39.0),
    "chla": (10.5, 20.0),
    "cyano": (1.0, 2.0),
}

# Labels for k + 1 ordered classes, by number of classes.
CLASS_LABELS = {
    2: ("L", "H"),
    3: ("L", "M", "H"),
    4: ("VL", "L", "M", "H"),
    5: ("VL", "L", "M", "H", "VH"),
}

# Season label of each calendar month: winter is November to January, then
# February-April spring, May-July summer and August-October autumn.
SEASON_OF_MONTH = ("wint", "spr", "spr", "spr", "summ", "summ", "summ",
                   "aut", "aut", "aut", "wint", "wint")
SEASON_OF_END_MONTH = {1: "wint", 4: "spr", 7: "summ", 10: "aut"}

KELVIN_OFFSET = 273.15
# Derived means carry summation-order noise (6.199999999999999 for 6.2);
# values are rounded to this many decimals before they meet a class bound.
BOUND_DECIMALS = 9
# Flux in kg/day from discharge in m3/s and concentration in ug/l: 86400 s * 1e-6.
FLUX_FACTOR = 0.0864


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: str | Column, sentinel: float | None = None) -> Column:
    """NaN (and an optional sentinel) become NULL."""
    c = col_(c)
    cond = F.isnan(c)
    if sentinel is not None:
        cond = cond | (c == F.lit(sentinel))
    return F.when(cond, F.lit(None).cast("double")).otherwise(c.cast("double"))


def threshold_flag(c: str | Column, op: str, limit: float) -> Column:
    """1 when ``c op limit`` holds, else 0; a missing value is no event."""
    c = col_(c)
    cond = {">": c > limit, ">=": c >= limit, "<": c < limit, "<=": c <= limit}[op]
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def clamp_floor(c: str | Column, floor: float = 0.0) -> Column:
    """Values below ``floor`` become ``floor``; NULL stays NULL."""
    c = col_(c)
    return F.when(c < floor, F.lit(float(floor))).otherwise(c)


def mask_above(c: str | Column, above: float) -> Column:
    """NULL for values strictly above ``above``."""
    c = col_(c)
    return F.when(c > above, F.lit(None).cast("double")).otherwise(c)


def classify_status(c: str | Column, bounds: Sequence[float], derived: bool = True) -> Column:
    """HG below the first bound, M below the second, else PB; NULL stays NULL.

    Derived means are rounded first, as their last digits depend on the order of
    summation; measured values are taken as they are."""
    c = F.round(col_(c), BOUND_DECIMALS) if derived else col_(c)
    lo, hi = bounds
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c < lo, F.lit("HG"))
            .when(c < hi, F.lit("M"))
            .otherwise(F.lit("PB")))


def labels_for(bounds: Sequence[float]) -> tuple[str, ...]:
    """Ordered labels for a list of class bounds (k bounds give k + 1 labels)."""
    return CLASS_LABELS[len(bounds) + 1]


def discretize(c: str | Column, bounds: Sequence[float],
               labels: Sequence[str] | None = None) -> Column:
    """Ordered class label; a value on a bound goes to the upper class."""
    c = F.round(col_(c), BOUND_DECIMALS)
    labels = list(labels or labels_for(bounds))
    expr = F.lit(labels[0])
    for b, lab in zip(bounds, labels[1:]):
        expr = F.when(c >= F.lit(float(b)), F.lit(lab)).otherwise(expr)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr)


def ordinal_rank(c: str | Column, levels: Sequence[str]) -> Column:
    """0-based position of the label in ``levels``; unlisted or NULL gives NULL."""
    c = col_(c)
    arr = F.array(*[F.lit(v) for v in levels])
    pos = F.array_position(arr, c)
    return F.when(c.isNull() | (pos == 0), F.lit(None).cast("int")).otherwise((pos - 1).cast("int"))


def two_class(c: str | Column, limit: float = 11.0, labels=("cold", "warm")) -> Column:
    """``warm`` strictly above ``limit``, otherwise ``cold`` (NULL included)."""
    c = F.round(col_(c), BOUND_DECIMALS)
    return F.when(c > limit, F.lit(labels[1])).otherwise(F.lit(labels[0]))


def season_end(d: str | Column) -> Column:
    """Last day of the quarter-season holding ``d`` (seasons end Jan, Apr, Jul, Oct)."""
    d = col_(d)
    return F.last_day(F.add_months(d, F.pmod(F.lit(1) - F.month(d), F.lit(3))))


def season_label(d: str | Column, calendar: Sequence[str] = SEASON_OF_MONTH) -> Column:
    """Season label of a date from a 12-entry month calendar."""
    d = col_(d)
    return F.element_at(F.array(*[F.lit(s) for s in calendar]), F.month(d))


def growing_season(d: str | Column, months: Sequence[int] = (5, 6, 7, 8, 9, 10)) -> Column:
    """1 when the month of ``d`` is in ``months``."""
    return F.when(F.month(col_(d)).isin(list(months)), F.lit(1)).otherwise(F.lit(0))


def safe_inverse(c: str | Column) -> Column:
    """1 / c, NULL where c is 0 or NULL."""
    return F.try_divide(F.lit(1.0), col_(c))


def winter_year(d: str | Column, start_month: int) -> Column:
    """Label of the winter holding ``d``: the year in which the winter ends."""
    d = col_(d)
    return F.when(F.month(d) >= start_month, F.year(d) + 1).otherwise(F.year(d))


def utc_wallclock(ts: str | Column, session_tz: str) -> Column:
    """A timestamp shifted so that calendar functions read its UTC wall clock."""
    return F.to_utc_timestamp(col_(ts), session_tz)

"""Numeric column expressions with NumPy/IEEE semantics.

Spark SQL differs from IEEE arithmetic in a few places (division by zero is
NULL or an error under ANSI mode, ``ln(0)`` is NULL, ``round`` is half-up);
these expressions restore the IEEE results with ``when`` guards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def nan_lit() -> Column:
    return F.lit(float("nan"))


def pos_inf() -> Column:
    return F.lit(float("inf"))


def neg_inf() -> Column:
    return F.lit(float("-inf"))


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ieee_divide(a, b) -> Column:
    """``a / b`` as doubles: x/0 is ±inf, 0/0 and NaN/0 are NaN; null stays null."""
    a, b = _c(a).cast("double"), _c(b).cast("double")
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b != 0, a / b)
        .when(F.isnan(a) | (a == 0), nan_lit())
        .when((a > 0) == (F.signum(b) >= 0), pos_inf())
        .otherwise(neg_inf())
    )


def ieee_ln(x) -> Column:
    """Natural log: 0 gives -inf, negatives and NaN give NaN, +inf gives +inf."""
    x = _c(x)
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(x) | (x < 0), nan_lit())
        .when(x == 0, neg_inf())
        .otherwise(F.log(x))
    )


def round_half_even(x, decimals: int) -> Column:
    """Round half to even on the exact decimal value of the double.

    ``0.125`` rounds to ``0.12`` and ``0.375`` to ``0.38``.  The value times
    ``10^decimals`` may itself be rounded to a half; the sign of that error,
    which splitting the factor gives exactly, then tells the side.  Values too
    large to have decimals, NaN and infinities pass through.
    """
    x = _c(x)
    scale = float(10**decimals)
    size = F.abs(x)
    scaled = size * scale
    high = size * 134217729.0 - (size * 134217729.0 - size)
    error = (high * scale - scaled) + (size - high) * scale
    whole = F.floor(scaled).cast("double")
    part = scaled - whole
    up = (part > 0.5) | ((part == 0.5) & ((error > 0) | ((error == 0) & (whole % 2 == 1))))
    rounded = (whole + F.when(up, 1.0).otherwise(0.0)) / scale
    small = scaled < float(2**52)
    return F.when(small & (x < 0), F.lit(0.0) - rounded).when(small, rounded).otherwise(x)


def clip(x, lo=None, hi=None) -> Column:
    """Clamp to [lo, hi]; NaN stays NaN (``least``/``greatest`` would drop it)."""
    x = _c(x)
    y = x
    if lo is not None:
        y = F.when(y < F.lit(lo), F.lit(float(lo))).otherwise(y)
    if hi is not None:
        y = F.when(y > F.lit(hi), F.lit(float(hi))).otherwise(y)
    return F.when(F.isnan(x), x).otherwise(y)


def nan_to_num(x, value: float = 0.0) -> Column:
    """NaN and NULL become ``value``; infinities unchanged."""
    x = _c(x)
    return F.when(x.isNull() | F.isnan(x), F.lit(float(value))).otherwise(x)


def format_fixed(x, decimals: int, suffix: str = "") -> Column:
    """Fixed-decimal text with a unit suffix; ``inf``/``-inf``/``nan`` spelt out."""
    x = _c(x)
    body = F.format_string(f"%.{decimals}f", round_half_even(x, decimals))
    text = (
        F.when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .otherwise(body)
    )
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(F.concat(text, F.lit(suffix)))


def one_hot(label, n_classes: int) -> Column:
    """Dense indicator array of length ``n_classes`` (every class kept)."""
    c = _c(label)
    return F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)), lambda k: F.when(k == c, 1.0).otherwise(0.0))


def softmax(scores) -> Column:
    """Row-wise softmax of an array: subtract the maximum, exponentiate, normalise."""
    s = _c(scores)
    e = F.transform(s, lambda x: F.exp(x - F.array_max(s)))
    return F.transform(e, lambda v: v / F.aggregate(e, F.lit(0.0), lambda a, b: a + b))

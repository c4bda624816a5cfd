"""Column expressions shared by the operators: rounding, ratios, erfc, days."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import pickle_by_value

pickle_by_value(__name__)


def round_half_away(x: Column, places: int) -> Column:
    """Round a double half away from zero.

    Written as sign * floor(|x| * 10^d + 0.5) / 10^d so that every engine that
    evaluates the same IEEE operations gets the same digits.
    """
    scale = float(10**places)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def round_half_away_sql(expr: str, places: int) -> str:
    """The SQL text of :func:`round_half_away`, for reference queries."""
    scale = float(10**places)
    return f"(sign({expr}) * floor(abs({expr}) * {scale!r} + 0.5) / {scale!r})"


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour periods from start to end, rounded down.

    Calendar day differences would count a purchase at 18:00 and a snapshot at
    09:00 two days later as two days; elapsed time counts one.
    """
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")


# erfc by its everywhere-convergent series
#   erf(x) = 2/sqrt(pi) * exp(-x^2) * sum_n 2^n x^(2n+1) / (1*3*...*(2n+1)),
# which has only positive terms, evaluated in Horner form. For x >= ERFC_CLAMP
# erfc is below 1e-13 and is taken at the clamp. SQL engines without erf use it.
ERFC_TERMS = 140
ERFC_CLAMP = 5.5


@F.pandas_udf(T.DoubleType())
def _erfc_values(x: pd.Series) -> pd.Series:
    return x.map(lambda v: math.erfc(v) if v == v else float("nan"))


def erfc(x: Column) -> Column:
    """Complementary error function, to double precision.

    Applied to test statistics, which are one value per test after the
    aggregation, so the Arrow-batched Python call costs nothing at scale."""
    return _erfc_values(x.cast("double"))


def erfc_sql(x: str) -> str:
    """erfc of a non-negative SQL expression ``x`` as plain SQL arithmetic."""
    xc = f"least(greatest({x}, 0.0), {ERFC_CLAMP!r})"
    c = f"(2.0 * {xc} * {xc})"
    acc = "1.0"
    for n in range(ERFC_TERMS, 0, -1):
        acc = f"(1.0 + {c} / {float(2 * n + 1)!r} * {acc})"
    erf = f"({2.0 / math.sqrt(math.pi)!r} * exp(-({xc} * {xc})) * {xc} * {acc})"
    return f"greatest(1.0 - {erf}, 0.0)"

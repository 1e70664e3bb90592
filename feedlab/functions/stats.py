"""Distribution tails and quantiles as JVM-side column expressions.

Spark SQL has no ``erf`` or incomplete beta function, but it ships Apache
Commons Math, whose static special functions ``reflect`` can call.  The
calls run inside the executor JVM, once per result row, with no Python
worker involved.  ``try_reflect`` yields NULL for NULL inputs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def student_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail of Student's t: ``P(|T| >= |t|)`` with ``df`` degrees.

    Uses ``p = I_x(df / 2, 1 / 2)`` at ``x = df / (df + t^2)``, the
    regularized incomplete beta function.
    """
    x = df / (df + t * t)
    p = _call(_BETA, "regularizedBeta", x, df / F.lit(2.0), F.lit(0.5))
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), p)


def normal_two_sided_p(z: Column) -> Column:
    """``min(1, 2 * P(Z > z))`` for a standard normal ``Z``: ``erfc(z / sqrt 2)``."""
    p = _call(_ERF, "erfc", z / F.lit(math.sqrt(2.0)))
    return F.when(p.isNotNull(), F.least(F.lit(1.0), p))


def normal_quantile(m: Column) -> Column:
    """Standard normal quantile of probability ``m``: ``sqrt(2) * erfinv(2m - 1)``."""
    return F.lit(math.sqrt(2.0)) * _call(_ERF, "erfInv", F.lit(2.0) * m - F.lit(1.0))

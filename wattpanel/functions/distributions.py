"""Student t, F and normal distribution functions for a few test statistics.

Spark ships Apache Commons Math on its class path; the session's JVM evaluates them.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import SparkSession


def _math3():
    return SparkSession.builder.getOrCreate().sparkContext._jvm.org.apache.commons.math3


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    return _math3().special.Beta.regularizedBeta(float(min(1.0, max(0.0, x))), float(a), float(b))


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| > |t|) for Student's t with df degrees of freedom."""
    return math.nan if t is None or math.isnan(t) else betainc(df / 2, 0.5, df / (df + t * t))


def t_ppf(q: float, df: float) -> float:
    """Quantile of Student's t."""
    return _math3().distribution.TDistribution(float(df), 1e-14).inverseCumulativeProbability(float(q))


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    if f is None or math.isnan(f):
        return math.nan
    return betainc(d2 / 2, d1 / 2, d2 / (d2 + d1 * max(0.0, f)))


def norm_ppf(p: float) -> float:
    return NormalDist().inv_cdf(p)

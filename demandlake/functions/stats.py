"""Closed-form test statistics as column expressions.

Both p-values reduce to the regularized incomplete beta function, evaluated
inside the plan through the Commons Math library that ships with Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); NULL when any input is NULL or the parameters are not positive."""
    xd = F.least(F.greatest(x.cast("double"), F.lit(0.0)), F.lit(1.0))
    ok = x.isNotNull() & a.isNotNull() & b.isNotNull() & (a > 0) & (b > 0)
    value = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        xd,
        a.cast("double"),
        b.cast("double"),
    ).cast("double")
    return F.when(ok, value)


def pearson_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of a Pearson correlation from Student's t with n - 2 df."""
    df = (n - F.lit(2)).cast("double")
    return F.when((n > 2) & r.isNotNull(), regularized_beta(F.lit(1.0) - r * r, df / 2.0, F.lit(0.5)))


def f_upper_tail(f: Column, df1: Column, df2: Column) -> Column:
    """P(F > f) for an F(df1, df2) distribution."""
    d1, d2 = df1.cast("double"), df2.cast("double")
    return F.when(
        f.isNotNull() & (df1 > 0) & (df2 > 0),
        regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0),
    )

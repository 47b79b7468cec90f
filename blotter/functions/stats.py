"""Statistics as column expressions: Pearson r from sums, and the two-sided
p-value of Student's t.

Both are closed forms over aggregates, so they run inside one aggregation
instead of collecting samples to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson_from_sums(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson r from count and sums; NULL when either series is constant.

    With integer inputs the sums are exact, so r does not depend on row order.
    """
    n, sx, sy, sxx, syy, sxy = (c.cast("double") for c in (n, sx, sy, sxx, syy, sxy))
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    r = F.try_divide(n * sxy - sx * sy, F.sqrt(vx * vy))
    # Clamp rounding noise so that r always lies in [-1, 1].
    return F.when((vx > 0) & (vy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of t with df degrees of freedom.

    p = I(df / (df + t^2); df / 2, 1 / 2), the regularised incomplete beta
    function, evaluated by Apache Commons Math, which ships with Spark.
    NULL when t or df is NULL or df < 1.
    """
    t = t.cast("double")
    df = df.cast("double")
    x = F.try_divide(df, df + t * t)
    beta = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        F.coalesce(x, F.lit(1.0)),
        F.coalesce(df / 2.0, F.lit(1.0)),
        F.lit(0.5),
    ).cast("double")
    return F.when(t.isNotNull() & df.isNotNull() & (df >= 1), beta)

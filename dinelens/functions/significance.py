"""Significance tests for correlation coefficients. Arguments are SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_P_VALUE = 1e-300


def t_statistic(r: str, dof: str) -> Column:
    """Compute Student's t for a correlation, or null if it is perfect or has no degrees of freedom."""
    return F.expr(
        f"if({dof} > 0 and abs({r}) < 1,"
        f" {r} * sqrt(({dof}) / ((1 - {r}) * (1 + {r}))), null)"
    )


def p_value(r: str, dof: str) -> Column:
    """Compute the two-sided p-value of a correlation under Student's t-distribution.

    This is the regularized incomplete beta function at ``1 - r^2``. Weak correlations use its
    complement at ``r^2``, since ``1 - r^2`` would round to 1.
    """
    half_dof = f"({dof}) / 2d"
    p = F.expr(f"""case
            when {r} is null or {dof} < 1 then null
            when abs({r}) >= 1 then 0d
            when {r} * {r} * (1 + {dof}) < 1 then 1 - {_regularized_beta_sql(f"{r} * {r}", "0.5d", half_dof)}
            else {_regularized_beta_sql(f"(1 - {r}) * (1 + {r})", half_dof, "0.5d")}
        end""")
    return F.when(p < _MIN_P_VALUE, 0.0).otherwise(p)


def bonferroni(p: str, num_tests: Column | int) -> Column:
    """Multiply a p-value by the number of tests, capping the result at 1 and preserving nulls."""
    corrected = F.col(p) * num_tests
    return F.when(corrected > 1, 1.0).otherwise(corrected)


def _regularized_beta_sql(x: str, a: str, b: str) -> str:
    """Build a SQL call to the regularized incomplete beta function in Commons Math, which ships with Spark."""
    return (
        "double(java_method('org.apache.commons.math3.special.Beta', 'regularizedBeta',"
        f" double({x}), {a}, {b}))"
    )

"""Regression metrics comparing predicted and actual points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.schema import LABEL

METRICS = ("mae", "mse", "rmse", "r2")


def compute_regression_metrics(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_rows`` and the four ``METRICS`` per group from the label and ``predicted`` columns.

    If the label is constant, R² is 1 when every prediction is exact and 0 otherwise.
    """
    error_expr = f"(predicted - {LABEL})"
    aggregated_df = scored_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"avg(abs({error_expr})) AS mae"),
        F.expr(f"avg({error_expr} * {error_expr}) AS mse"),
        F.expr(f"if(min({LABEL}) < max({LABEL}), var_pop({LABEL}), NULL) AS variance"),
    )
    r2_expr = "if(variance > 0, 1 - mse / variance, double(mae = 0))"
    return aggregated_df.selectExpr(
        *group_cols, "n_rows", "mae", "mse", "sqrt(mse) AS rmse", f"{r2_expr} AS r2"
    )

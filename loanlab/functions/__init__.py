"""Column expressions shared by the loan jobs."""

from loanlab.functions.columns import (
    is_missing,
    run_score,
    tenure_years,
    total_money,
    uniform,
)

__all__ = ["is_missing", "run_score", "tenure_years", "total_money", "uniform"]

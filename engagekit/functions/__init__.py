"""Column expressions shared by the analyses."""

from engagekit.functions.exprs import (
    at_least_one,
    exact,
    fold_key,
    folded,
    ratio,
    round_half_even,
)

__all__ = ["at_least_one", "exact", "fold_key", "folded", "ratio", "round_half_even"]

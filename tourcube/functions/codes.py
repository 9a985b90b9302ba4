"""SQL expressions for mapping and filtering dimension codes."""

from collections.abc import Iterable, Mapping

from tourcube.datasets import TOTAL, Dimension
from tourcube.functions.quoting import sql_literal


def translate(code_col: str, mapping: Mapping[str, str]) -> str:
    """Build a CASE expression that looks up `code_col` in `mapping`. Unmapped codes return null."""
    branches = (
        f"WHEN {sql_literal(code)} THEN {sql_literal(label)}"
        for code, label in mapping.items()
    )
    return f"CASE {code_col} {' '.join(branches)} END"


def label_or_fallback(dimension: Dimension, code_col: str, label_col: str) -> str:
    """Return the published label, coalesced with the fallback label and code if fallbacks exist."""
    if not dimension.fallback_labels:
        return label_col
    return f"coalesce({label_col}, {translate(code_col, dimension.fallback_labels)}, {code_col})"


def are_member_codes(code_cols: Iterable[str]) -> str:
    """Build a predicate that checks every column holds a dimension member, not a total or null."""
    return (
        " AND ".join(f"{code_col} <> {sql_literal(TOTAL)}" for code_col in code_cols)
        or "true"
    )


def are_non_empty(columns: Iterable[str]) -> str:
    """Build a predicate that checks none of the raw columns is null or empty."""
    return " AND ".join(f"{column} <> ''" for column in columns)

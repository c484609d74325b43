"""Marketing metrics. Ratios are computed from sums, and nulls are never treated as zero."""

from __future__ import annotations

from skylift.functions.numeric import safe_divide

# Maximum absolute percentage change that is reported as flat.
FLAT_THRESHOLD_PCT = 1


def cost_per_conversion(spend: str = "spend", conversions: str = "conversions") -> str:
    """Return spend per conversion, rounded to cents; null for unpaid channels or no conversions."""
    return f"CAST(try_divide({spend}, {conversions}) AS DECIMAL(28, 2))"


def change_pct(current: str, prior: str) -> str:
    """Return the percentage change from ``prior`` to ``current``."""
    return safe_divide(f"100BD * (({current}) - ({prior}))", prior)


def trend(current: str, prior: str) -> str:
    """Classify a change as up, down or flat; null if undefined. The threshold check is exact."""
    change = f"(({current}) - ({prior}))"
    return f"""CASE
        WHEN {change} IS NULL OR ({prior}) = 0 THEN NULL
        WHEN 100BD * abs({change}) <= {FLAT_THRESHOLD_PCT} * abs({prior}) THEN 'flat'
        WHEN sign({change}) = sign({prior}) THEN 'up'
        ELSE 'down' END"""


def label_by_sign(value: str, *, positive: str, negative: str, zero: str) -> str:
    """Map the sign of a value to one of three labels; null if the value is null."""
    branches = (
        f"WHEN 1 THEN '{positive}' WHEN -1 THEN '{negative}' WHEN 0 THEN '{zero}'"
    )
    return f"CASE sign({value}) {branches} END"

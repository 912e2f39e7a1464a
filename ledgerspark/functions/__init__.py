"""Column helpers: pure ``Column -> Column`` builders, all JVM-side."""
from ledgerspark.functions.numeric import pct_diff, round_half_up, safe_ratio
from ledgerspark.functions.parsing import (
    is_blank,
    month_bucket,
    month_label,
    parse_amount,
    parse_period,
    valid_amount,
)

__all__ = [
    "is_blank",
    "month_bucket",
    "month_label",
    "parse_amount",
    "parse_period",
    "pct_diff",
    "round_half_up",
    "safe_ratio",
    "valid_amount",
]

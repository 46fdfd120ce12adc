"""Column -> Column helpers, all built from native Spark SQL expressions (no Python UDFs)."""

from agrilake.functions.dates import (
    ORDINAL_OF_UNIX_EPOCH,
    date_ordinal,
    order_date_format,
    parse_order_date,
)
from agrilake.functions.numeric import (
    decade_label,
    plain_decimal_text,
    policy_era,
    round_half_even,
    safe_ratio,
    trend_factor,
)
from agrilake.functions.text import strip_unicode, title_case

__all__ = [
    "ORDINAL_OF_UNIX_EPOCH",
    "date_ordinal",
    "decade_label",
    "order_date_format",
    "parse_order_date",
    "plain_decimal_text",
    "policy_era",
    "round_half_even",
    "safe_ratio",
    "strip_unicode",
    "title_case",
    "trend_factor",
]

"""Column expressions: pure ``Column -> Column`` helpers, all JVM-side."""

from fretewise.functions.columns import (
    add_days,
    billing_weekday,
    decode_labels,
    format_business_key,
    freight_gap,
    late_flag,
    lead_time_days,
    month_label,
    normalize_text,
    null_if_missing,
    order_number,
    parse_iso_date,
    round_half_even,
    seeded_md5,
    state_to_region,
)

__all__ = [
    "add_days",
    "billing_weekday",
    "decode_labels",
    "format_business_key",
    "freight_gap",
    "late_flag",
    "lead_time_days",
    "month_label",
    "normalize_text",
    "null_if_missing",
    "order_number",
    "parse_iso_date",
    "round_half_even",
    "seeded_md5",
    "state_to_region",
]

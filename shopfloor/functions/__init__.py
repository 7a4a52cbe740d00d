"""Column expressions: exact money rounding, labels, calendar and clock-time parsing."""
from shopfloor.functions.dates import is_weekend, month_end, month_index, weekday_name
from shopfloor.functions.labels import concat_text, person_label, qualified_label
from shopfloor.functions.money import div_half_away, line_amount, ratio2, round_whole

__all__ = [
    "concat_text", "div_half_away", "is_weekend", "line_amount",
    "month_end", "month_index", "person_label", "qualified_label", "ratio2",
    "round_whole", "weekday_name",
]

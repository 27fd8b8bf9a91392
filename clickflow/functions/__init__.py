"""Native Spark column expressions used across the package."""

from clickflow.functions.model_math import (
    MISSING_INDEX,
    UNKNOWN_INDEX,
    category_index,
    dense_vector,
    log_count,
    log_loss,
    sigmoid,
)
from clickflow.functions.parsing import (
    day_label,
    day_to_date,
    field_at,
    parse_count,
    parse_hex_key,
    split_fields,
    strip_carriage_return,
)

__all__ = [
    "MISSING_INDEX", "UNKNOWN_INDEX", "category_index", "dense_vector", "log_count",
    "log_loss", "sigmoid", "day_label", "day_to_date", "field_at", "parse_count",
    "parse_hex_key", "split_fields", "strip_carriage_return",
]

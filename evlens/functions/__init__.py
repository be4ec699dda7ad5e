"""Column expressions: text normalisation, numeric features and seeded hashing."""
from evlens.functions.numeric import (
    is_known,
    log1p_or_null,
    month_end,
    month_of,
    month_of_epoch_seconds,
    null_if_zero,
    product,
    safe_pearson,
)
from evlens.functions.text import (
    normalized_label,
    point_latitude,
    point_longitude,
    split_list,
    split_part_or_null,
    unicode_upper,
    zip5,
)

__all__ = [
    "is_known",
    "log1p_or_null",
    "month_end",
    "month_of",
    "month_of_epoch_seconds",
    "normalized_label",
    "null_if_zero",
    "point_latitude",
    "point_longitude",
    "product",
    "safe_pearson",
    "split_list",
    "split_part_or_null",
    "unicode_upper",
    "zip5",
]

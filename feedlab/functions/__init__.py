"""Column expressions shared by the operators."""

from feedlab.functions.columns import (
    as_date,
    as_datetime,
    count_equal,
    date_lit,
    day_range,
    ntz,
    ratio,
)
from feedlab.functions.draws import unsigned_bucket
from feedlab.functions.stats import (
    normal_quantile,
    normal_two_sided_p,
    student_two_sided_p,
)

__all__ = [
    "as_date",
    "as_datetime",
    "count_equal",
    "date_lit",
    "day_range",
    "normal_quantile",
    "normal_two_sided_p",
    "ntz",
    "ratio",
    "student_two_sided_p",
    "unsigned_bucket",
]

"""Column expressions shared by the shop jobs: text keys, display labels and parsing."""

from shoplake.functions.text import (
    ci_ai,
    full_name,
    group_label,
    mask_card,
    na_if_blank,
    preview,
    ustrip,
)
from shoplake.functions.parse import parse_decimal, parse_integer

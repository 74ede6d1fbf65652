"""Column expressions used across the jobs; all run inside the JVM."""

from tallyspark.functions.numbers import (
    parse_number,
    parse_percent,
    round2,
    two_decimals,
    whole_number,
)
from tallyspark.functions.text import (
    clean_subject,
    keyword_match,
    line_after,
    same_name,
    slug,
    slug_label,
    title_case,
    trim_label,
)

__all__ = [
    "clean_subject",
    "keyword_match",
    "line_after",
    "parse_number",
    "parse_percent",
    "round2",
    "same_name",
    "slug",
    "slug_label",
    "title_case",
    "trim_label",
    "two_decimals",
    "whole_number",
]

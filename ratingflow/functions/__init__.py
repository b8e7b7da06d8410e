"""Reusable column expressions."""

from ratingflow.functions.parse import (
    elite_years,
    is_header_copy,
    parse_count,
    parse_number,
    parse_stars,
)

__all__ = ["elite_years", "is_header_copy", "parse_count", "parse_number", "parse_stars"]

"""Column expressions for parsing the raw, text-typed exports.

Every function returns a ``Column`` built from built-in Spark functions, so
parsing stays inside whole-stage code generation and works with ANSI mode on
(``try_cast`` yields NULL instead of failing the job).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The header line of the ratings and requests exports, as column values.
HEADER_VALUES = {"user_id": "user_id", "business_id": "business_id", "stars": "stars"}

NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

WHITE_SPACE_AROUND = r"(?U)^\s+|\s+\z"

STAR_MIN = 1.0
STAR_MAX = 5.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_header_copy(user="user_id", business="business_id", stars="stars") -> Column:
    """True for a copy of the export's header line (all three fields equal their names).

    NULL-safe, so a row with a NULL field is never taken for a header.
    """
    return (
        _col(user).eqNullSafe(F.lit(HEADER_VALUES["user_id"]))
        & _col(business).eqNullSafe(F.lit(HEADER_VALUES["business_id"]))
        & _col(stars).eqNullSafe(F.lit(HEADER_VALUES["stars"]))
    )


def parse_number(text) -> Column:
    """Text trimmed of white space of any kind and read as a double; NULL when it is not a decimal number.

    A cast alone would also take ``4d``, ``5F``, ``0x1p1`` and ``NaN``.
    """
    trimmed = F.regexp_replace(_col(text).cast("string"), WHITE_SPACE_AROUND, "")
    return F.when(trimmed.rlike(NUMBER), trimmed.try_cast("double"))


def parse_stars(text) -> Column:
    """A star rating: the trimmed text as a number from 1 to 5, else NULL.

    Empty strings, ``n/a``, out-of-range values and NaN all give NULL.
    """
    value = parse_number(text)
    return F.when(value.between(F.lit(STAR_MIN), F.lit(STAR_MAX)), value)


def parse_count(text) -> Column:
    """A count exported as text (``3``, `` 3``, ``3.0``, ``2.7``): read as a number
    and truncated toward zero to a BIGINT. NULL when absent, not a number or out
    of the BIGINT range."""
    value = parse_number(text)
    return F.when(F.isnan(value) | F.isnull(value), F.lit(None)).otherwise(
        value.try_cast("bigint")).cast("bigint")


def elite_years(elite) -> Column:
    """Number of elite years from the comma-separated ``elite`` field.

    The count of comma-separated tokens, except 0 when the first token is
    exactly ``None``. An empty string is one (empty) token, so it counts 1.
    """
    tokens = F.split(_col(elite), ",", -1)
    return (
        F.when(_col(elite).isNull(), F.lit(None).cast("int"))
        .when(F.get(tokens, 0) == F.lit("None"), F.lit(0))
        .otherwise(F.size(tokens))
        .cast("int")
    )

"""Convert IPv4 addresses to integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tocsin.functions.sqltext import literal, quoted

# One to three digits in the range 0-255. Leading zeros are allowed and ignored.
_OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}\z"


def ipv4_to_long_sql(column: str) -> str:
    """Return the SQL expression for `ipv4_to_long`, for use in a SQL function body."""
    quoted_column = quoted(column)
    sum_sql = " + ".join(
        f"try_cast(substring_index(substring_index({quoted_column}, '.', {position}), '.', -1) AS BIGINT)"
        f" * {256 ** (4 - position)}"
        for position in (1, 2, 3, 4)
    )
    return (
        f"CASE WHEN {quoted_column} RLIKE {literal(_IPV4_PATTERN)} THEN {sum_sql} END"
    )


def ipv4_to_long(column: str) -> Column:
    """Convert a dotted IPv4 address to a long, or null if malformed or padded with whitespace."""
    return expr(ipv4_to_long_sql(column))

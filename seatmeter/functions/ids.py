"""Expressions for normalizing reported user ids and resolving names from the identity directory."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, expr, lit, nullif, when

# The code points with Unicode's White_Space property, as inclusive ranges.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(point)
    for first, last in _WHITE_SPACE_RANGES
    for point in range(first, last + 1)
)


def clean_id() -> Column:
    """Normalize ``userid`` to match the identity directory. Placeholder ids become empty strings.

    Surrounding quotes are trimmed first and whitespace second, so quotes inside the whitespace are preserved.
    """
    # Trimming by a character set is slow, so skip it for ids that start and end with plain ASCII.
    is_clean = expr(
        "userid BETWEEN '0' AND '~' AND substr(binary(userid), -1) BETWEEN binary('0') AND binary('~')"
    )
    return when(is_clean, col("userid")).otherwise(
        btrim(btrim("userid", lit('"')), lit(WHITE_SPACE))
    )


def is_blank_id() -> Column:
    """Return whether ``userid`` is null, or empty after trimming quotes and whitespace."""
    return coalesce(clean_id() == "", lit(True))


def directory_name() -> Column:
    """Return the display name, falling back to the login and then to null. Empty names are treated as null."""
    return coalesce(nullif("display_name", lit("")), nullif("user_name", lit("")))

"""Text helpers, all built from JVM-side expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's White_Space property under (?U)) plus the four
# separator controls that Python's str.isspace also treats as space.
_SPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_SURROUNDING_SPACE = rf"(?U)^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"


def strip_all(col: Column | str) -> Column:
    """Remove every surrounding white-space character: spaces, tabs, no-break spaces.

    ``F.trim`` only removes ASCII spaces, which leaves tabs and no-break spaces behind.
    """
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _SURROUNDING_SPACE, "")


def empty_as_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def title_runs(col: Column | str) -> Column:
    """Capitalise each run of letters: first letter upper case, the rest lower case.

    ``o'neil mary-JANE 3rd`` becomes ``O'Neil Mary-Jane 3Rd``. ``F.initcap`` only starts a
    word after white space, so it would give ``O'neil``.
    """
    c = F.col(col) if isinstance(col, str) else col
    # A run is a stretch of cased letters (upper, lower or title case); anything else,
    # including letters without case, separates runs.
    runs = F.regexp_extract_all(c, F.lit(r"([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)"), 1)
    capitalised = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    return F.when(c.isNull(), None).otherwise(F.array_join(capitalised, ""))


def trimmed_length(col: Column | str) -> Column:
    """Length in code points, ignoring trailing spaces (the SQL ``LEN`` rule)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(F.rtrim(c))


def concat_nulls_empty(*cols: Column) -> Column:
    """Concatenate, reading NULL parts as empty text (``F.concat`` would return NULL)."""
    return F.concat(*[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def code_key(col: Column | str) -> Column:
    """Comparison key for codes matched ignoring case and trailing spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))

"""Text normalization. Trimming removes only U+0020; tabs and non-breaking spaces are preserved."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Translation table from decomposable accented lowercase Latin letters to their base letters.
_ACCENTED = "".join(
    c
    for c in map(chr, range(0xE0, 0x180))
    if c.islower() and unicodedata.normalize("NFD", c) != c
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def cleaned(text: Column | str) -> Column:
    """Trim and lowercase text. Used to normalize statuses, payment types and categories."""
    return F.lower(F.trim(text))


def state_code(text: Column | str) -> Column:
    """Trim and uppercase a state code."""
    return F.upper(F.trim(text))


def composite_key(*columns: str, separator: str = "-") -> Column:
    """Concatenate columns into a string key. The key is null if any part is null, so not-null checks catch it."""
    parts = []
    for column in columns:
        parts += [F.lit(separator), F.col(column).cast("string")]
    return F.concat(*parts[1:])


def sql_literal(value: str | int) -> str:
    """Format a string or integer as a Spark SQL literal."""
    if isinstance(value, str):
        # Escape "$" because Spark applies "${...}" variable substitution even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return str(value)


def words(text: Column) -> Column:
    """Tokenize text into case-folded words, stripping both precomposed and combining accents."""
    normalized = F.translate(
        F.regexp_replace(F.lower(F.upper(text)), r"\p{M}", ""), _ACCENTED, _UNACCENTED
    )
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)

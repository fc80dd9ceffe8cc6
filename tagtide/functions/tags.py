"""Column expressions for comma-separated tag strings.

A tag string such as ``"taste, price,"`` holds several labels. Parsing splits on commas, strips
Unicode white space from each piece and drops empty pieces; case is kept, so ``Taste`` and
``taste`` are different tags.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the characters Python's str.isspace accepts), as a regex character class.
WHITE_SPACE = (
    "[\\t\\n\\x{0b}\\x{0c}\\r \\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)
STRIP_PATTERN = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, STRIP_PATTERN, "")


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only strings."""
    return F.coalesce(strip_ws(col) == F.lit(""), F.lit(True))


def parse_tags(col: Column | str) -> Column:
    """Tag string -> array of distinct tags in first-occurrence order; null gives an empty array."""
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.transform(F.split(F.coalesce(c, F.lit("")), ","), strip_ws)
    return F.array_distinct(F.filter(pieces, lambda x: x != F.lit("")))


def join_tags(arr: Column) -> Column:
    """Array of tags -> the exchange form ``"a, b, c"`` ('' for an empty array)."""
    return F.concat_ws(", ", arr)


def normalize_tags(col: Column | str) -> Column:
    """Parse and re-join a tag string: stripped, de-duplicated, first-occurrence order, null -> ''."""
    return join_tags(parse_tags(col))


def has_tag(col: Column | str, tag: Column | str) -> Column:
    """0/1: the parsed tag string contains ``tag`` exactly."""
    t = F.lit(tag) if isinstance(tag, str) else tag
    return F.array_contains(parse_tags(col), t).cast("int")


def indicators_to_tags(columns: list[str]) -> Column:
    """Wide 0/1 columns (null = 0) -> tag string of the nonzero column names in the given order."""
    return F.concat_ws(", ", *[F.when(F.coalesce(F.col(c), F.lit(0)) != 0, F.lit(c)) for c in columns])

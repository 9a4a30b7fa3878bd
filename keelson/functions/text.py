"""Column expressions that derive categorical features from free text.

All of them are native Spark SQL expressions (regular expressions, string and
conditional functions), so they run inside whole-stage code generation and never
leave the JVM.  Inputs that a stricter parser would reject (a missing comma, an
empty cabin, a null) give null rather than an error, so such rows fall into the
"unknown" index of the category encoder instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text after the first comma, skipping exactly one character, up to the next period.
_TITLE_PATTERN = r"(?s)^[^,]*,.([^.]*)\."
_NOT_LETTERS = r"[^\p{L}]+"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def extract_title(name: ColumnOrName) -> Column:
    """Raw title of a ``Surname, Title. Given`` name.

    Skips the first comma and the single character after it, then takes the text
    up to the next period.  Titles may contain spaces (``the Countess``).  Gives
    null when the name is null, has no comma or later period, or the text is empty.
    """
    return _empty_to_null(F.regexp_extract(_col(name), _TITLE_PATTERN, 1))


def recode(value: ColumnOrName, groups: Mapping[str, Sequence[str]]) -> Column:
    """Case-sensitive recode: members of ``groups[target]`` become ``target``.

    Values in no group pass through unchanged; null stays null.
    """
    c = _col(value)
    out = None
    for target, members in groups.items():
        cond = c.isin(list(members))
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return c if out is None else out.otherwise(c)


def letters(value: ColumnOrName) -> Column:
    """Only the letters of a string, from any alphabet, in order."""
    return F.regexp_replace(_col(value), _NOT_LETTERS, "")


def letter_code(value: ColumnOrName, n: int = 3) -> Column:
    """The first ``n`` letters of a string, upper-cased; null when there are none."""
    return _empty_to_null(F.substring(F.upper(letters(value)), 1, n))


def leading_char(value: ColumnOrName) -> Column:
    """The first character; null for null or empty input."""
    return _empty_to_null(F.substring(_col(value), 1, 1))


def token_count(value: ColumnOrName, sep: str = " ") -> Column:
    """Number of ``sep``-separated pieces once trailing spaces are removed.

    Inner empty pieces count (``"A1  B2"`` has three); null or nothing left gives 0.
    """
    trimmed = F.rtrim(_col(value))
    return (
        F.when(trimmed.isNull() | (trimmed == F.lit("")), F.lit(0))
        .otherwise(F.size(F.split(trimmed, sep, -1)))
        .cast("int")
    )


def keyword_class(
    value: ColumnOrName,
    rules: Sequence[tuple[str, Sequence[str]]],
    default: str,
) -> Column:
    """Classify by keywords found in the lower-cased letters of ``value``.

    ``rules`` is an ordered list of ``(class, keywords)``; the first rule with a
    keyword contained in the letters wins, otherwise ``default``.  Null gives null.
    """
    c = _col(value)
    low = F.lower(letters(c))
    out = F.when(c.isNull(), F.lit(None).cast("string"))
    for label, keywords in rules:
        cond = None
        for k in keywords:
            hit = low.contains(k)
            cond = hit if cond is None else (cond | hit)
        out = out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def equals_flag(value: ColumnOrName, target: str) -> Column:
    """1 when ``value`` is exactly ``target`` (case and spaces matter), else 0."""
    c = _col(value)
    return F.when(c.isNotNull() & (c == F.lit(target)), F.lit(1)).otherwise(F.lit(0)).cast("int")

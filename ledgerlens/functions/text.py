"""Text expressions: tokens, tidy names and HTML-safe cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Runs of everything else separate tokens.
SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text, in order; an empty array for NULL text.

    Splitting on separator runs (and dropping the empty strings at the ends)
    gives the same tokens as extracting every token match, at a third of the cost.
    Letters are lower-cased after the split, as a lower-case form can hold a mark
    that would part the word.
    """
    parts = F.transform(F.array_remove(F.split(text, SEPARATOR_PATTERN), ""), F.lower)
    return F.coalesce(parts, F.array().cast("array<string>"))


def has_token(text: Column) -> Column:
    """True when a text holds at least one token (one regex match, no splitting); false for NULL."""
    return F.coalesce(text.rlike(TOKEN_PATTERN), F.lit(False))


def normalized_type(col: Column) -> Column:
    """A code with surrounding spaces removed and letters upper-cased; NULL stays NULL."""
    return F.upper(F.trim(col))


def squeeze_spaces(col: Column) -> Column:
    """Trim and reduce inner runs of spaces to one, keeping letter case."""
    return F.regexp_replace(F.trim(col), " {2,}", " ")


def blank_to_null(col: Column) -> Column:
    """NULL for text that is empty or only spaces."""
    return F.when(F.trim(col) != "", col)


def full_name(first: Column, last: Column, null_as_empty: bool) -> Column:
    """``first last``; with ``null_as_empty`` a NULL part becomes '' (the space stays)."""
    if null_as_empty:
        return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))
    return F.concat(first, F.lit(" "), last)


def html_escape(col: Column) -> Column:
    """Escape &, <, >, double and single quotes for an HTML cell."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw, escaped in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out

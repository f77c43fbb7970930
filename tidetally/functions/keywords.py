"""Literal, case-insensitive, whole-word keyword matching."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    trim,
    upper,
)

from tidetally.functions.text import NAME_CHARACTER, NAME_START

_CASE_INSENSITIVE = "(?iu)"
_NAME_END = f"(?!{NAME_CHARACTER})"
_END_QUOTE, _QUOTED_END_QUOTE = r"\E", r"\E\\E\Q"


def parse_keywords(listed: str | None) -> list[str]:
    """Split a comma-separated string into non-empty keywords, without trimming."""
    return [keyword for keyword in (listed or "").split(",") if keyword]


def keyword_list(listed: Column | str) -> Column:
    """Split a comma-separated column into distinct non-empty keywords, without trimming."""
    return array_distinct(array_remove(split(listed, ","), ""))


def matches_any_keyword(text: Column, keywords: Iterable[str]) -> Column:
    """Check for a whole-word match of any keyword. An empty keyword list matches every row."""
    alternation = _build_alternation(keywords)
    if not alternation:
        return lit(True)
    return text.isNotNull() & text.rlike(
        f"{_CASE_INSENSITIVE}{NAME_START}(?:{alternation}){_NAME_END}"
    )


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as a substring, ignoring word boundaries."""
    alternation = _build_alternation(keywords)
    return text.rlike(_CASE_INSENSITIVE + alternation) if alternation else lit(False)


def keyword_pattern(keyword: Column) -> Column:
    """Build the regex used by `matches_any_keyword` from a keyword column."""
    escaped = replace(keyword, lit(_END_QUOTE), lit(_QUOTED_END_QUOTE))
    return concat(
        lit(rf"{_CASE_INSENSITIVE}{NAME_START}\Q"), escaped, lit(rf"\E{_NAME_END}")
    )


def text_join_keys(text: Column) -> Column:
    """Return distinct case-folded join keys: each word and each remaining non-space character."""
    pattern = lit(f"{NAME_CHARACTER}+|[^ ]")
    return array_distinct(regexp_extract_all(_fold_case(text), pattern, 0))


def keyword_join_key(keyword: Column) -> Column:
    """Return a join key present in the `text_join_keys` of every text matching the keyword.

    A match requires a word boundary on both sides, so each word in the keyword is a whole word in
    the text. A keyword consisting only of spaces has a null join key.
    """
    patterns = (f"{NAME_CHARACTER}+", "[^ ]")
    return coalesce(
        *(regexp_substr(_fold_case(keyword), lit(regex)) for regex in patterns)
    )


def _build_alternation(keywords: Iterable[str]) -> str:
    escaped = (
        keyword.replace(_END_QUOTE, _QUOTED_END_QUOTE)
        for keyword in keywords
        if keyword
    )
    return "|".join(rf"\Q{keyword}\E" for keyword in escaped)


def _fold_case(text: Column) -> Column:
    # Lowercasing expands the dotted capital I to two code points; regexes treat it as a plain I.
    lowercased = lower(replace(text, lit("İ"), lit("I")))
    # Some letters have two uppercase forms. The trim stops the optimiser from removing `lower`.
    return upper(trim(lowercased))

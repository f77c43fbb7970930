"""Column functions for parsing tokens, words, integers and tags from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Word characters for keyword and tag matching: letters, numbers and the underscore.
NAME_CHARACTER = r"[\p{L}\p{N}_]"
OTHER_CHARACTER = r"[^\p{L}\p{N}_]"
# Avoid a lookbehind: in Java it sees only half of the surrogate pair of a non-BMP letter.
NAME_START = rf"(?:\A|{OTHER_CHARACTER})"

# Spaces and line feeds are the only delimiters. A word is a token that is not all whitespace.
_TOKEN = r"[^\n ]+"
_WORD = r"(?<![^\n ])[\p{javaWhitespace}&&[^\n ]]*+[^\n ]+"
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
_NON_PROSE = rf"https?://\S+|(?:\Art )?@{NAME_CHARACTER}+|&\w+;|['’]s\b"
_TERM = r"(?:\A|[^\p{L}\p{M}\p{N}_])(#?[\p{N}_]*+\p{L}[\p{L}\p{M}\p{N}_]*)"


def tokens(text: Column | str) -> Column:
    """Split text on spaces and line feeds into non-empty tokens, preserving tabs and case."""
    return regexp_extract_all(text, lit(_TOKEN), 0)


def words(text: Column | str) -> Column:
    """Return the tokens in order, excluding those that are all whitespace as defined by Java."""
    return regexp_extract_all(text, lit(_WORD), 0)


def pieces(text: Column | str) -> Column:
    """Split text on spaces and line feeds, keeping empty strings.

    Exploding the result and filtering with `is_word` is twice as fast as exploding `words`.
    """
    return split(replace(text, lit("\n"), lit(" ")), " ")


def is_word(token: Column) -> Column:
    """Check for any non-whitespace character. Testing the first one is almost always enough."""
    return ((token > " ") & (token < "\N{OGHAM SPACE MARK}")) | token.rlike(
        r"\P{javaWhitespace}"
    )


def is_signed_digits(token: Column) -> Column:
    """Check whether a token is an optionally signed integer of any length."""
    return token.rlike(_SIGNED_DIGITS)


def to_integer(token: Column) -> Column:
    """Parse a token as a bigint, or return null. The regex rejects padding that a cast accepts."""
    return when(is_signed_digits(token), token.try_cast("bigint"))


def tags(text: Column | str, signs: str = "#") -> Column:
    """Extract distinct lowercase tags prefixed by a character in `signs`, keeping the prefix."""
    pattern = rf"{NAME_START}([\Q{signs}\E]{NAME_CHARACTER}+)"
    joined_tags = array_join(regexp_extract_all(text, lit(pattern), 1), " ")
    return array_distinct(tokens(lower(joined_tags)))


def terms(text: Column | str) -> Column:
    """Extract lowercase words and hashtags, in order, for use as model features.

    Excludes URLs, mentions, repost markers, HTML entities, possessives and standalone numbers.
    """
    cleaned_text = regexp_replace(lower(text), _NON_PROSE, " ")
    return regexp_extract_all(cleaned_text, lit(_TERM), 1)


def join_terms(term_array: Column | str) -> Column:
    """Join `terms` into one string to halve their shuffle size. Terms never contain spaces."""
    return array_join(term_array, " ")


def split_terms(joined_terms: Column | str) -> Column:
    """Split the output of `join_terms` back into an array of terms."""
    return array_remove(split(joined_terms, " "), "")

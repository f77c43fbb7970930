"""E-mail addresses, IP addresses, card numbers and phone numbers, found by built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tidetally.llm.spans import let, matches

_MATCHES_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, entity: string>>"
)
_OCTET = "(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"\A(?:{_OCTET}(?:\.|\z)){{4}}")


def _is_card(value: Column) -> Column:
    def worth(digit: Column, place: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(place % 2 == 1, doubled).otherwise(digit).cast("int")

    def passes_luhn(digits: Column) -> Column:
        from_right = regexp_extract_all(reverse(digits), lit("."), 0)
        total = aggregate(transform(from_right, worth), lit(0), lambda a, b: a + b)
        return length(digits).between(14, 19) & (total % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


class _IdentifierKind(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]
    normalise: Callable[[Column], Column]


# The look-behinds and possessive repeats change no match. They keep Java's matcher from scanning a
# long run once for every character in it, and from overflowing its stack.
_KINDS = {
    "email": _IdentifierKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    "ip": _IdentifierKind(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip, lower),
    "card": _IdentifierKind(r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits),
    "phone": _IdentifierKind(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits),
}
KINDS = tuple(_KINDS)


def may_contain_identifiers(text: Column) -> Column:
    """A quick test that most prose fails."""
    return text.rlike("[0-9@]")


def find_identifiers(text: Column) -> Column:
    """Each identifier's `start`, `end` and `kind`, and the `entity` that it names in any spelling.

    They are in order of start and then of `rank`, the kind's place in `KINDS`. Within a kind,
    matches are leftmost and do not overlap, and one that fails its check is dropped without a
    second try. A null text has none.
    """
    found = sort_array(
        concat(*(_find_by_kind(text, rank, name) for rank, name in enumerate(KINDS)))
    )
    return when(may_contain_identifiers(text), found).otherwise(
        array().cast(_MATCHES_SCHEMA)
    )


def _find_by_kind(text: Column, rank: int, name: str) -> Column:
    kind = _KINDS[name]
    valid = F.filter(
        matches(text, kind.pattern), lambda match: kind.is_valid(match["value"])
    )
    return transform(
        valid,
        lambda match: struct(
            match["start"].alias("start"),
            lit(rank).alias("rank"),
            match["end"].alias("end"),
            lit(name).alias("kind"),
            kind.normalise(match["value"]).alias("entity"),
        ),
    )

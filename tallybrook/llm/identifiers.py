"""Detect e-mail addresses, IP addresses, card numbers and phone numbers, and their offsets, with column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybrook.llm.expressions import let, running


@dataclass(frozen=True)
class IdentifierType:
    """An identifier type, detected as the leftmost non-overlapping matches of ``pattern`` that pass ``is_valid``."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)
    telltale: str = ""

    def spans(self, text: Column, rank: int) -> Column:
        """Return structs of ``start``, ``rank``, ``end``, ``kind`` and ``value``.

        Offsets are in code points, and ``end`` is exclusive.
        """

        def build_span(value: Column, end: Column) -> Column:
            fields = {
                "start": end - F.length(value),
                "rank": rank,
                "end": end,
                "kind": self.name,
                "value": value,
            }
            return F.struct(
                *[F.lit(field).alias(name) for name, field in fields.items()]
            )

        def locate_matches(matches: Column) -> Column:
            gaps = F.slice(F.split(text, self.pattern), 1, F.size(matches))
            ends = running(
                F.zip_with(
                    gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
                ),
                operator.add,
            )
            valid_spans = F.filter(
                F.zip_with(matches, ends, build_span),
                lambda span: self.is_valid(span["value"]),
            )
            return F.when(F.size(matches) > 0, valid_spans)

        matched_spans = let(
            F.regexp_extract_all(text, F.lit(self.pattern), 0), locate_matches
        )
        return F.coalesce(
            F.when(text.contains(self.telltale), matched_spans), F.array()
        )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic backtracking and
# stack overflows on long runs of letters or digits.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        telltale="@",
    ),
    IdentifierType(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip
    ),
    IdentifierType("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    IdentifierType("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, telltale="+"),
)


def identifier_spans(text: Column) -> Column:
    """Return all spans, sorted by start and then by ``IDENTIFIER_TYPES`` order. Different types may overlap."""
    return F.sort_array(
        F.concat(
            *[
                id_type.spans(text, rank)
                for rank, id_type in enumerate(IDENTIFIER_TYPES)
            ]
        )
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )

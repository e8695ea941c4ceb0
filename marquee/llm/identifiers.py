"""Column expressions that detect personal identifiers (PII) in text, with code point offsets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.llm.expressions import let, running_sum

_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


@dataclass(frozen=True)
class EntityType:
    """Detection rules for one type of identifier.

    Attributes:
        pattern: Regex whose leftmost non-overlapping matches are the candidates.
        needs: Substring that every match contains. Texts without it skip the regex search.
        canonical: Normalises a match so that mentions of the same identifier compare equal.
        is_valid: Predicate that candidates must pass. Substrings of a rejected candidate are not
            retried.
    """

    name: str
    pattern: str
    needs: str = ""
    canonical: Callable[[Column], Column] = F.lower
    is_valid: Callable[[Column], Column] = F.isnotnull


# The possessive quantifiers and lookbehinds don't change what matches. They keep the search linear
# in time and constant in stack depth on long runs of letters or digits.
IDENTIFIER_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        is_valid=lambda value: value.rlike(
            rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"
        ),
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        canonical=_extract_digits,
        is_valid=_is_valid_card_number,
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="+",
        canonical=_extract_digits,
        is_valid=lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)


def entity_type_from_phrases(name: str, phrases: Sequence[str]) -> EntityType:
    """Build an entity type that matches the given phrases as whole words, ignoring case."""
    longest_first = sorted(filter(None, phrases), key=len, reverse=True)
    escaped_phrases = (
        "".join(f"\\x{{{ord(c):x}}}" for c in phrase) for phrase in longest_first
    )
    alternation = "|".join(escaped_phrases) or "(?!)"
    return EntityType(
        name, r"(?iu)(?<![\p{L}\p{N}])(?:" + alternation + r")(?![\p{L}\p{N}])"
    )


def matches(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of each regex match.

    Offsets are derived from a running sum of the lengths of the matches and the gaps between them.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        end_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.when(
            F.size(values) > 0, F.zip_with(values, running_sum(end_deltas), make_match)
        )

    def make_match(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    return F.coalesce(
        let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets), F.array()
    )


def find_mentions(text: Column, entity_types: Sequence[EntityType]) -> Column:
    """Return the `start`, `rank`, `end`, `kind` and canonical `entity` of each mention.

    `kind` is the name of the mention's entity type, and `rank` is its index in `entity_types`.
    """

    def find_mentions_of_type(rank: int, entity_type: EntityType) -> Column:
        def to_mention(match: Column) -> Column:
            entity = F.concat(
                F.lit(f"{entity_type.name}:"), entity_type.canonical(match["value"])
            )
            return F.struct(
                match["start"].alias("start"),
                F.lit(rank).alias("rank"),
                match["end"].alias("end"),
                F.lit(entity_type.name).alias("kind"),
                entity.alias("entity"),
            )

        valid_matches = F.filter(
            matches(text, entity_type.pattern),
            lambda match: entity_type.is_valid(match["value"]),
        )
        return F.when(
            text.contains(entity_type.needs), F.transform(valid_matches, to_mention)
        ).otherwise(F.array())

    return F.concat(
        *(
            find_mentions_of_type(rank, entity_type)
            for rank, entity_type in enumerate(entity_types)
        )
    )

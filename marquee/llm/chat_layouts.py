"""Normalise chat records of different layouts into canonical turns using schema fingerprints.

A record is a JSON object. Its fingerprint is a hash of its nested field paths, such as
`$.messages[].role`, and selects one of the declared layouts. Paths that no layout reads are
excluded from the hash, so ids, scores and other metadata don't affect layout detection.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.expressions import named

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


def make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _get_text_at_path(value: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(value, f"$.{path}", "string"), F.lit(""))


@dataclass(frozen=True)
class FixedRoleTurn:
    """A single turn with a fixed role, whose text is the non-empty fields joined by blank lines."""

    role: str
    fields: Sequence[str]
    skip_if_empty: bool = False

    @property
    def paths(self) -> list[str]:
        return list(self.fields)

    def turns(self, record: Column) -> Column:
        texts = F.array_remove(
            F.array(*(_get_text_at_path(record, path) for path in self.fields)), ""
        )
        turns = F.array(make_turn(F.lit(self.role), F.array_join(texts, "\n\n")))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.skip_if_empty
            else turns
        )


@dataclass(frozen=True)
class MessageTurns:
    """Turns read from messages that have their own role field.

    The messages are the elements of the array field `within`, or the record itself if it is unset.

    Attributes:
        aliases: Mapping from layout-specific role names to canonical roles.
    """

    role: str
    text: str
    within: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        prefix = f"{self.within}[]." if self.within else ""
        return [prefix + self.role, prefix + self.text]

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            raw_role = _get_text_at_path(message, self.role)
            mapped_roles = (
                F.when(raw_role == alias, role) for alias, role in self.aliases.items()
            )
            return make_turn(
                F.coalesce(*mapped_roles, raw_role),
                _get_text_at_path(message, self.text),
            )

        if not self.within:
            return F.array(to_turn(record))
        messages = F.try_variant_get(record, f"$.{self.within}", "array<variant>")
        return F.transform(messages, to_turn)


@dataclass(frozen=True)
class Layout:
    """A mapping from one record schema to turns. The paths in `optional` may be absent."""

    name: str
    parts: Sequence[FixedRoleTurn | MessageTurns]
    optional: Sequence[str] = ("system",)

    @property
    def paths(self) -> set[str]:
        return {path for part in self.parts for path in part.paths}

    def fingerprints(self) -> Iterator[str]:
        for count in range(len(self.optional) + 1):
            for absent in combinations(self.optional, count):
                paths = sorted(f"$.{path}" for path in self.paths - set(absent))
                yield hashlib.sha256("\n".join(paths).encode()).hexdigest()


_SYSTEM_TURN = FixedRoleTurn("system", ["system"], skip_if_empty=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}


def _prompt_response_layout(prompt: str, response: str) -> Layout:
    return Layout(
        f"{prompt}_{response}",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", [prompt]),
            FixedRoleTurn("assistant", [response]),
        ],
    )


LAYOUTS = (
    Layout("turn", [MessageTurns("role", "text")], optional=()),
    Layout("message", [MessageTurns("role", "content")], optional=()),
    Layout("messages", [_SYSTEM_TURN, MessageTurns("role", "content", "messages")]),
    Layout(
        "speakers",
        [_SYSTEM_TURN, MessageTurns("from", "value", "conversations", _ROLE_ALIASES)],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", ["instruction", "input"]),
            FixedRoleTurn("assistant", ["output"]),
        ],
        optional=("system", "input"),
    ),
    Layout(
        "instruction_context",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", ["instruction", "context"]),
            FixedRoleTurn("assistant", ["response"]),
        ],
        optional=("system", "context"),
    ),
    _prompt_response_layout("prompt", "completion"),
    _prompt_response_layout("prompt", "response"),
    _prompt_response_layout("question", "answer"),
)


def field_paths(record: Column, max_depth: int) -> Column:
    """Return the sorted, distinct leaf paths of a variant, traversing up to `max_depth` levels."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        members = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
        elements = F.try_variant_get(value, "$", "array<variant>")
        return F.coalesce(
            F.transform(
                members,
                lambda m: make_node(F.concat(path, F.lit("."), m["key"]), m["value"]),
            ),
            F.transform(
                elements,
                lambda element: make_node(F.concat(path, F.lit("[]")), element),
            ),
            F.array(parent),
        )

    root = F.array(make_node(F.lit("$"), record))
    levels = F.sequence(F.lit(1), F.lit(max_depth))
    leaves = F.aggregate(
        levels, root, lambda nodes, _: F.flatten(F.transform(nodes, expand_node))
    )
    return F.sort_array(F.array_distinct(leaves["path"]))


def normalise_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, column: str = "record"
) -> DataFrame:
    """Add `paths`, `fingerprint`, `layout` and `turns` columns derived from each row's JSON text.

    A null role or text becomes an empty string, and other non-string values are serialised as JSON.
    Records that are null, are invalid JSON or match no layout are kept, with a null layout and no
    turns; group them by `paths` to see which layouts are missing. If several layouts have the same
    paths, the first takes precedence. Input columns named like an output column are replaced.
    """
    output_columns = ("paths", "fingerprint", "layout", "turns")
    passthrough_columns = [
        name for name in records.columns if name.lower() not in output_columns
    ]
    aliases = [f"column_{i}" for i in range(len(passthrough_columns))]
    known_paths = sorted({f"$.{path}" for layout in layouts for path in layout.paths})
    max_depth = max(path.count(".") + path.count("[]") for path in known_paths)

    def try_layout(layout: Layout) -> Column:
        turns = F.concat(*(part.turns(F.col("parsed")) for part in layout.parts)).cast(
            TURNS_SCHEMA
        )
        result = F.struct(F.lit(layout.name).alias("layout"), turns.alias("turns"))
        return F.when(F.col("fingerprint").isin(*layout.fingerprints()), result)

    fingerprint_paths = F.filter("paths", lambda path: path.isin(known_paths))
    return (
        records.select(
            *map(named, passthrough_columns), F.try_parse_json(named(column))
        )
        .toDF(*aliases, "parsed")
        .withColumn("paths", field_paths(F.col("parsed"), max_depth))
        .withColumn("fingerprint", F.sha2(F.array_join(fingerprint_paths, "\n"), 256))
        .withColumn("found", F.coalesce(*map(try_layout, layouts)))
        .select(
            *aliases,
            *output_columns[:2],
            "found.layout",
            F.coalesce("found.turns", F.array()),
        )
        .toDF(*passthrough_columns, *output_columns)
    )

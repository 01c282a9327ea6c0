"""Normalize JSON records in various prompt, instruction and message layouts to canonical turns.

A record's fingerprint is a hash of its nested field paths. It selects a layout, a declarative
mapping from fields to turns. Null fields and paths that no layout references, such as ids and
metadata, are excluded from the hash. Everything uses built-in functions and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role, built by joining its non-null fields with a blank line."""

    role: str
    fields: tuple[str, ...]

    def paths(self) -> set[str]:
        return set(self.fields)

    def read(self, record: Column) -> Column:
        texts = F.array_compact(
            F.array(
                *(_get_variant_field(record, path, "string") for path in self.fields)
            )
        )
        turn = _turn_struct(F.lit(self.role), F.array_join(texts, "\n\n"))
        return F.slice(F.array(turn), 1, F.size(texts))


@dataclass(frozen=True)
class Messages:
    """A message array with one turn per element. ``role_names`` maps aliases to canonical roles."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def read(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _get_variant_field(message, self.role, "string")
            mapped_roles = [
                F.when(role == old, new) for old, new in self.role_names.items()
            ]
            return _turn_struct(
                F.coalesce(*mapped_roles, role),
                _get_variant_field(message, self.text, "string"),
            )

        return F.transform(
            _get_variant_field(record, self.path, "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """A record schema: all ``required`` paths must exist; others read by ``parts`` are optional."""

    name: str
    required: tuple[str, ...]
    parts: tuple[Turn | Messages, ...]

    def shapes(self) -> list[tuple[str, ...]]:
        optional = sorted(
            set().union(*(part.paths() for part in self.parts)) - set(self.required)
        )
        subsets = chain(*(combinations(optional, n) for n in range(len(optional) + 1)))
        return [tuple(sorted((*self.required, *subset))) for subset in subsets]


_SYSTEM = Turn("system", ("system",))
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role", "messages[].content"),
        (_SYSTEM, Messages("messages", "role", "content")),
    ),
    Layout(
        "from_value",
        ("conversations[].from", "conversations[].value"),
        (_SYSTEM, Messages("conversations", "from", "value", _ROLE_ALIASES)),
    ),
    Layout(
        "dialog",
        ("dialog.turns[].speaker", "dialog.turns[].utterance.text"),
        (Messages("dialog.turns", "speaker", "utterance.text"),),
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        (
            _SYSTEM,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
    ),
    Layout(
        "prompt",
        ("prompt", "completion"),
        (_SYSTEM, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
    ),
    Layout(
        "question",
        ("question", "answer"),
        (
            _SYSTEM,
            Turn("user", ("context", "question")),
            Turn("assistant", ("answer",)),
        ),
    ),
)


def extract_canonical_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    keys: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Return the ``keys``, ``fingerprint``, ``layout`` and ``turns`` of each JSON ``record``.

    Each turn has a ``role`` and a ``text``, which default to empty strings. Null and malformed
    records, and those matching no layout, are kept with null turns. Duplicate records and records
    without an id are converted like any other.
    """
    name_by_shape = _layout_names(layouts)
    known_paths = sorted(set(chain(*name_by_shape)))
    depth = max(path.count(".") + path.count("[]") for path in known_paths) + 1
    record = F.col("record")
    paths = F.array_intersect(F.lit(known_paths), field_paths(record, depth))
    name_by_fingerprint = F.map_from_arrays(
        F.array(*(_fingerprint(F.lit(list(shape))) for shape in name_by_shape)),
        F.lit(list(name_by_shape.values())),
    )
    turns = reduce(
        lambda acc, layout: acc.when(
            F.col("layout") == layout.name,
            F.concat(*(part.read(record) for part in layout.parts)),
        ),
        layouts,
        F,
    )
    return (
        records.select(*keys, F.try_parse_json("record").alias("record"))
        .withColumn("fingerprint", _fingerprint(paths))
        .withColumn(
            "layout", F.try_element_at(name_by_fingerprint, F.col("fingerprint"))
        )
        .select(*keys, "fingerprint", "layout", turns.alias("turns"))
    )


def turns_from_rows(df: DataFrame, turns_per_part: int | None = None) -> DataFrame:
    """Collect (``turn``, ``role``, ``text``) rows into ``turns`` per ``conv_id`` and ``part``.

    Null turn numbers sort last, ties are broken by role and text, and duplicates are kept. A null
    role or text becomes empty, and rows with a null id form one conversation. Each part must fit
    in a single row, so set ``turns_per_part`` to split unbounded conversations by turn number.
    Pass ``part`` downstream as a key: concatenating the formatted parts in order (nulls last)
    reproduces the full conversation.
    """
    turn = F.col("turn")
    part = F.floor(turn / turns_per_part) if turns_per_part else F.lit(0).cast("bigint")
    entry = F.struct(
        turn.isNull(), turn, _turn_struct(F.col("role"), F.col("text")).alias("said")
    )
    return df.groupBy("conv_id", part.alias("part")).agg(
        F.sort_array(F.collect_list(entry)).said.alias("turns")
    )


def field_paths(value: Column, depth: int, prefix: Column | None = None) -> Column:
    """Return the distinct paths (e.g. ``a.b[].c``) of a variant's non-null fields up to ``depth``."""
    empty_paths = F.array().cast("array<string>")
    if depth == 0:
        return empty_paths

    def get_entry_paths(entry: Column) -> Column:
        path = (
            entry["key"]
            if prefix is None
            else F.concat(prefix, F.lit("."), entry["key"])
        )
        subtree_paths = F.array_prepend(
            field_paths(entry["value"], depth - 1, path), path
        )
        return F.when(F.is_variant_null(entry["value"]), empty_paths).otherwise(
            subtree_paths
        )

    def get_element_paths(element: Column) -> Column:
        return field_paths(element, depth - 1, F.concat(prefix, F.lit("[]")))

    child_paths = [
        F.transform(
            F.map_entries(value.try_cast("map<string, variant>")), get_entry_paths
        )
    ]
    if prefix is not None:
        child_paths.append(
            F.transform(value.try_cast("array<variant>"), get_element_paths)
        )
    return F.array_distinct(F.flatten(F.coalesce(*child_paths, F.array(empty_paths))))


def _layout_names(layouts: Sequence[Layout]) -> dict[tuple[str, ...], str]:
    name_by_shape = {}
    for layout in layouts:
        for shape in layout.shapes():
            if name_by_shape.setdefault(shape, layout.name) != layout.name:
                raise ValueError(
                    f"{name_by_shape[shape]} and {layout.name} both claim the paths {shape}"
                )
    return name_by_shape


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.sort_array(paths), "\n"))


def _get_variant_field(value: Column, path: str, data_type: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", data_type)


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(
        F.nvl(role, F.lit("")).alias("role"), F.nvl(text, F.lit("")).alias("text")
    )

"""Render canonical turns as training text with a loss mask, and parse both back."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.corpus import evaluate_once


@dataclass(frozen=True)
class Template:
    """Chat template that renders a turn as ``turn_start``, role, newline, text and ``turn_end``.

    Text is escaped to prevent turn or special token injection: ``&`` becomes ``&amp;``, and ``&;``
    is inserted after the first character of each control token. The control tokens are the two
    turn markers plus those in ``reserved``.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned_role: str = "assistant"

    def __post_init__(self):
        for token in self._controls():
            if len(token) < 2 or set(token) & set("&;\n") or token in "amp&nl":
                raise ValueError(f"{token!r} cannot be told from an escape")
            if any(token.startswith(token[offset:]) for offset in range(1, len(token))):
                raise ValueError(f"{token!r} can overlap itself")
        suffixes = (self.turn_start[offset:] for offset in range(len(self.turn_start)))
        if any(
            self.turn_end.startswith(suffix[: len(self.turn_end)])
            for suffix in suffixes
        ):
            raise ValueError(
                f"{self.turn_end!r} could be found before the end of a turn"
            )

    def escape(self, text: Column) -> Column:
        replacements = (
            (token, f"{token[0]}&;{token[1:]}") for token in self._controls()
        )
        return _apply_replacements(text, ("&", "&amp;"), *replacements)

    def escape_role(self, role: Column) -> Column:
        return _apply_replacements(self.escape(role), ("\n", "&nl;"))

    def unescape(self, text: Column) -> Column:
        return _apply_replacements(text, ("&nl;", "\n"), ("&;", ""), ("&amp;", "&"))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into its original turns."""

        def parse_turn(segment: Column) -> Column:
            parts = F.split(
                segment.substr(F.lit(len(self.turn_start) + 1), F.length(segment)),
                "\n",
                2,
            )
            role, text = (self.unescape(parts[i]) for i in (0, 1))
            return F.struct(role.alias("role"), text.alias("text"))

        end_pattern = "".join(
            f"\\x{{{ord(character):x}}}" for character in self.turn_end
        )
        return F.transform(
            F.array_remove(F.split(formatted, end_pattern), ""), parse_turn
        )

    def learned_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by ``loss_spans``, unescaped and concatenated in order."""

        def extract_spans(data: Column) -> Column:
            return F.transform(
                loss_spans,
                lambda span: self.unescape(
                    data.substr(span.start + 1, span.length).cast("string")
                ),
            )

        return F.array_join(evaluate_once(formatted.cast("binary"), extract_spans), "")

    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved


def format_chats(
    chats: DataFrame,
    template: Template = Template(),
    keys: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Render each row's ``turns``, returning its ``keys``, ``formatted`` text and ``loss_spans``.

    Each span gives the zero-based ``start`` and the ``length``, in UTF-8 bytes, of the text of one
    ``learned_role`` turn, excluding markers. Null ``turns`` produce nulls, and an empty array an
    empty string. Role names and order are unrestricted; a null role or text is treated as empty.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (F.nvl(turn[name], F.lit("")) for name in ("role", "text"))
        header = F.concat(
            F.lit(template.turn_start), template.escape_role(role), F.lit("\n")
        )
        is_learned = (role == template.learned_role).alias("is_learned")
        return F.struct(
            header.alias("head"), template.escape(text).alias("body"), is_learned
        )

    def count_bytes(segment: Column) -> Column:
        return (
            F.octet_length(segment.head)
            + F.octet_length(segment.body)
            + end_marker_bytes
        )

    def get_loss_span(segment: Column, end_offset: Column) -> Column:
        length = F.octet_length(segment.body)
        start = end_offset - end_marker_bytes - length
        return F.when(
            segment.is_learned, F.struct(start.alias("start"), length.alias("length"))
        )

    end_marker_bytes = len(template.turn_end.encode())
    end_offsets = _prefix_sums(F.transform("pieces", count_bytes))
    texts = F.transform(
        "pieces", lambda p: F.concat(p.head, p.body, F.lit(template.turn_end))
    )
    return chats.select(
        *keys, F.transform("turns", render_turn).alias("pieces")
    ).select(
        *keys,
        F.array_join(texts, "").alias("formatted"),
        F.array_compact(F.zip_with("pieces", end_offsets, get_loss_span)).alias(
            "loss_spans"
        ),
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by Hillis-Steele scan (1986); appending one by one would be quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.nvl(F.get(acc, i - stride), F.lit(0))
        )

    levels = F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int"))
    return F.aggregate(levels, numbers, scan_step)


def _apply_replacements(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text

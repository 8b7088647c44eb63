"""Apply a chat template to turn rows, producing one training text and loss mask per conversation.

Uses only native Spark expressions. The only shuffle is the aggregation by conversation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.columns import let, prefix_sums, text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """Special tokens for ``<s>[INST]user[/INST]Hi[CONT]Anyone?</s>[INST]assistant[/INST]...``.

    Consecutive turns with the same role share a block, separated by ``continuation``. A special
    token inside a role or text is escaped by inserting a backslash after its first character, even
    if it already has backslashes there. Escaping is reversible and leaves other text unchanged.
    """

    begin: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    continuation: str = "[CONT]"
    end: str = "</s>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        for token in tokens:
            if len(token) < 2 or "\\" in token:
                raise ValueError(
                    f"{token!r} needs two characters or more, and no backslash."
                )
            suffixes = tuple(token[i:] for i in range(1, len(token)))
            is_substring = sum(token in other for other in tokens) > 1
            if is_substring or any(other.startswith(suffixes) for other in tokens):
                raise ValueError(
                    f"{token!r} overlaps a control string, so it could be forged."
                )

    def escape(self, text: Column) -> Column:
        """Escape all special tokens in ``text``."""
        patterns = (rf"{head}(?=\\*{tail})" for head, tail in self._heads_and_tails())
        return F.regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by :meth:`escape`."""
        patterns = (
            rf"(?<={head}\\)(?=\\*{tail})" for head, tail in self._heads_and_tails()
        )
        return F.regexp_replace(text, rf"\\(?:{'|'.join(patterns)})", "")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``role, text`` structs, one per turn."""

        def parse_block(block: Column) -> Column:
            header = F.substring_index(block, self.role_end, 1)
            body = F.substring_index(block, self.role_end, -1)
            return let(
                self.unescape(F.substring_index(header, self.role_start, -1)),
                lambda role: F.transform(
                    F.split(body, re.escape(self.continuation)),
                    lambda text: F.struct(
                        role.alias("role"), self.unescape(text).alias("text")
                    ),
                ),
            )

        blocks = F.array_remove(F.split(formatted, re.escape(self.end)), "")
        return F.flatten(F.transform(blocks, parse_block))

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each loss span."""

        def extract_spans(utf32_bytes: Column) -> Column:
            def decode_span(span: Column) -> Column:
                # Also decode the preceding character so that a byte order mark is never first.
                text = F.decode(
                    utf32_bytes.substr(4 * span.start - 3, 4 * span.length + 4),
                    "UTF-32",
                )
                return self.unescape(F.substr(text, F.lit(2)))

            return F.transform(loss_spans, decode_span)

        # Use fixed-width UTF-32, since UTF-8 would require a scan from the start for each span.
        return let(F.encode(formatted, "UTF-32"), extract_spans)

    def _heads_and_tails(self) -> list[tuple[str, str]]:
        return [(re.escape(token[0]), re.escape(token[1:])) for token in astuple(self)]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as training texts. Other columns are ignored.

    A null role or text is treated as empty. Rows are ordered by turn, role and text, with null
    turns last. Duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation.

    Args:
        loss_roles: Roles whose texts contribute to the training loss.
        turns_per_part: Size of the range of turn numbers covered by each output row. Splitting
            long conversations this way avoids overloading a task without dropping turns.

    Returns:
        A DataFrame with ``conv_id``, ``part`` (the range index; null for rows with a null turn),
        ``formatted`` and ``loss_spans`` (the zero-based ``start`` and ``length``, in code points,
        of each target text). Texts are never truncated. Empty input produces an empty DataFrame.
    """
    if turns_per_part < 1:
        raise ValueError(f"A part needs at least one turn, got {turns_per_part}.")
    escaped_cols = [
        template.escape(text_or_empty(name)).alias(name) for name in ("role", "text")
    ]
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    parts_df = turns.select(
        "conv_id", part, F.struct("turn", *escaped_cols).alias("turn")
    )
    parts_df = parts_df.groupBy("conv_id", "part").agg(
        F.collect_list("turn").alias("turns")
    )
    segments = _format_turns(let(F.sort_array("turns"), _merged), template, loss_roles)
    rendered = let(
        segments, lambda bound_segments: _concat_turns(bound_segments, template)
    )
    return parts_df.select("conv_id", "part", F.inline(F.array(rendered)))


def _merged(turns: Column) -> Column:
    """Merge consecutive turns with the same role into ``role, texts`` blocks."""

    def append_boundary(acc: Column, i: Column) -> Column:
        is_same_role = F.get(turns, i).role.eqNullSafe(turns[i - 1].role)
        return F.when(is_same_role, acc).otherwise(F.array_append(acc, i))

    def build_blocks(boundaries: Column) -> Column:
        def build_block(i: Column) -> Column:
            start, end = boundaries[i - 1], boundaries[i]
            block_turns = F.slice(turns, start + 1, end - start)
            return F.struct(
                turns[start].role.alias("role"), block_turns.text.alias("texts")
            )

        return F.transform(F.sequence(F.lit(1), F.size(boundaries) - 1), build_block)

    initial = F.array(F.lit(0)).cast("array<int>")
    return F.aggregate(
        F.sequence(F.lit(1), F.size(turns)), initial, append_boundary, build_blocks
    )


def _format_turns(
    blocks: Column, template: ChatTemplate, loss_roles: Sequence[str]
) -> Column:
    """Prefix each turn's text with its special tokens and record its loss span length."""

    def format_block(block: Column, block_index: Column) -> Column:
        delimiter = F.when(block_index == 0, template.begin).otherwise(template.end)
        header = F.concat(
            delimiter, F.lit(template.role_start), block.role, F.lit(template.role_end)
        )

        def format_turn(text: Column, turn_index: Column) -> Column:
            prefix = F.when(turn_index == 0, header).otherwise(template.continuation)
            loss_length = F.when(block.role.isin(list(loss_roles)), F.length(text))
            return F.struct(
                F.concat(prefix, text).alias("string"), loss_length.alias("learned")
            )

        return F.transform(block.texts, format_turn)

    return F.flatten(F.transform(blocks, format_block))


def _concat_turns(segments: Column, template: ChatTemplate) -> Column:
    def build_span(segment: Column, end: Column) -> Column:
        return F.struct(
            (end - segment.learned).alias("start"), segment.learned.alias("length")
        )

    end_offsets = prefix_sums(
        F.transform(segments, lambda segment: F.length(segment.string))
    )
    spans = F.filter(
        F.zip_with(segments, end_offsets, build_span), lambda x: x.length.isNotNull()
    )
    formatted = F.concat(F.array_join(segments.string, ""), F.lit(template.end))
    return F.struct(formatted.alias("formatted"), spans.alias("loss_spans"))

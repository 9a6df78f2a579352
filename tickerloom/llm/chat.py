"""Flatten multimodal conversations into training text.

Each turn is rendered as ``### role: content</turn>`` followed by a newline. The content is the turn's
parts in order: text is inlined, and each image, audio clip or document becomes a placeholder such as
``<|image|>``. The n-th placeholder refers to the n-th attachment and expands to the number of tokens
the model's encoder produces for it.

Text is escaped so that it cannot inject a turn or a placeholder. Backslashes are doubled, and the
first character of a control string is replaced with an escape sequence. ``parse_turns`` and
``unescape`` reverse this losslessly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm.arrays import SLICE_BYTES
from tickerloom.llm.tokenizing import Vocabulary
from tickerloom.workers import map_batches

TURNS_PER_SECTION = 1024
TURN_END = "</turn>\n"

ContentPart = Mapping[str, Any]

_ESCAPES = {"\\": "\\\\", "#": "\\h", "<": "\\l", ":": "\\c"}
_UNESCAPES = {escaped: plain for plain, escaped in _ESCAPES.items()}
_CONTROL_START_PATTERN = re.compile(r"\\|#(?=##)|<(?=/turn>|\|)")
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\[\\hlc]")
_TURN_PATTERN = re.compile(rf"### ([^:]*): (.*?){TURN_END}", re.DOTALL)

_SECTIONS_SCHEMA = """
    conv_id long, section struct<turn_range long, piece int>, n_turns long, text string,
    loss_spans array<struct<start long, stop long>>,
    attachments array<struct<type string, uri string, position long, n_tokens long>>,
    n_tokens long, loss_tokens long
"""
_TOKENS_SCHEMA = "input_ids array<int>, loss_mask array<boolean>"


@dataclass(frozen=True)
class MediaTokenCosts:
    """Settings for computing an attachment's token count. Every attachment costs at least one token."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    tokens_if_unsized: int = 256


@dataclass
class Span:
    """A segment of a formatted conversation: template text, escaped text or a placeholder."""

    text: str
    bears_loss: bool = False
    attachment: dict[str, Any] | None = None


class PartFlattener:
    """A visitor that converts content parts to spans. Subclasses support new types by defining ``visit_<type>``.

    Each part has a ``type`` and, depending on the type, ``text``, ``uri``, ``width``, ``height``, ``seconds``
    or ``pages``. Null parts are skipped, and parts without a type are treated as text.
    """

    def __init__(
        self,
        costs: MediaTokenCosts = MediaTokenCosts(),
        loss_roles: Sequence[str] = ("assistant",),
    ) -> None:
        self.costs = costs
        self.loss_roles = loss_roles

    def flatten_turn(
        self, role: str, parts: Sequence[ContentPart | None]
    ) -> list[Span]:
        """Convert a turn to spans. Loss applies only to text from ``loss_roles``, not markers or placeholders."""
        raw_spans = [span for part in parts if part for span in self.visit(part)]
        spans = [Span(f"### {escape(role).replace(':', _ESCAPES[':'])}: ")]
        for is_text, group in groupby(raw_spans, lambda span: span.attachment is None):
            # Escape adjacent text spans together, since a control string could cross their boundary.
            spans += (
                [
                    Span(
                        escape("".join(span.text for span in group)),
                        role in self.loss_roles,
                    )
                ]
                if is_text
                else group
            )
        return [span for span in spans if span.text] + [Span(TURN_END)]

    def visit(self, part: ContentPart) -> list[Span]:
        return getattr(self, f"visit_{part.get('type') or 'text'}", self.visit_unknown)(
            part
        )

    def visit_text(self, part: ContentPart) -> list[Span]:
        return [Span(part.get("text") or "")]

    def visit_image(self, part: ContentPart) -> list[Span]:
        patches_x, patches_y = (
            _size(part, dim) / self.costs.patch_pixels for dim in ("width", "height")
        )
        return [
            self.placeholder("image", part, math.ceil(patches_x) * math.ceil(patches_y))
        ]

    def visit_audio(self, part: ContentPart) -> list[Span]:
        return [
            self.placeholder(
                "audio", part, _size(part, "seconds") * self.costs.tokens_per_second
            )
        ]

    def visit_document(self, part: ContentPart) -> list[Span]:
        """Return a placeholder for the rendered pages, followed by any text extracted from them."""
        pages_span = self.placeholder(
            "document", part, _size(part, "pages") * self.costs.tokens_per_page
        )
        return [pages_span, *self.visit_text(part)]

    def visit_unknown(self, part: ContentPart) -> list[Span]:
        return [self.placeholder("attachment", part, 0)]

    def placeholder(self, name: str, part: ContentPart, token_cost: float) -> Span:
        n_tokens = math.ceil(token_cost) or self.costs.tokens_if_unsized
        return Span(
            f"<|{name}|>",
            attachment={
                "type": part["type"],
                "uri": part.get("uri"),
                "n_tokens": n_tokens,
            },
        )


def text_to_parts(text: Column | str) -> Column:
    """Wrap a plain-text column in a single-element ``parts`` array."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array(
        F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"))
    )


def format_conversations(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    flattener: PartFlattener | None = None,
    *,
    placeholder_id: int | None = None,
    section_turns: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``parts``) as text, normally one row per conversation.

    Returns ``conv_id``, ``section``, ``n_turns``, ``text``, ``loss_spans`` and ``attachments`` (both with
    code point offsets), ``n_tokens`` (with placeholders expanded) and ``loss_tokens``. If
    ``placeholder_id`` is set, also returns ``input_ids`` and ``loss_mask``, ready for sequence packing.

    To bound task memory on very long conversations, each range of ``section_turns`` turn numbers is
    formatted independently. Concatenating the texts in ``section`` order gives the full conversation.

    Null turn numbers sort last. Duplicate rows and turns with the same number are all kept, ordered
    by role and content. A null role or content is treated as empty. Rows with a null ``conv_id`` are
    grouped into one conversation.
    """
    flattener = flattener or PartFlattener()
    schema = StructType.fromDDL(
        _SECTIONS_SCHEMA
        if placeholder_id is None
        else f"{_SECTIONS_SCHEMA}, {_TOKENS_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)
    turn_range = F.coalesce(
        F.expr(f"bigint(turn) div {section_turns}"), F.lit(np.iinfo(np.int64).max)
    )
    sorted_df = (
        turns_df.select(
            F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"), "parts"
        )
        .withColumns({"turn_range": turn_range, "role": F.coalesce("role", F.lit(""))})
        .repartition("conv_id", "turn_range")
        .sortWithinPartitions(
            "conv_id", "turn_range", F.asc_nulls_last("turn"), "role", "parts"
        )
    )

    def format_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sections in _iter_section_batches(batches, flattener, section_turns):
            texts = pa.array(
                [span.text for _, spans in sections for span in spans], pa.string()
            )
            token_ids = iter(vocabulary.encode(texts))
            rows = [
                key
                | _build_section_row(
                    spans, [next(token_ids) for _ in spans], placeholder_id
                )
                for key, spans in sections
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(sorted_df, format_sections, schema)


def escape(text: str) -> str:
    return _CONTROL_START_PATTERN.sub(lambda match: _ESCAPES[match[0]], text)


def unescape(text: str) -> str:
    return _ESCAPE_SEQUENCE_PATTERN.sub(lambda match: _UNESCAPES[match[0]], text)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse formatted text into ``(role, content)`` pairs, leaving placeholders in place."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(formatted_text)
    ]


def _size(part: ContentPart, field: str) -> float:
    """Return a part's size field, or 0 if it is missing or not a positive finite number."""
    value = part.get(field) or 0
    return value if 0 < value < math.inf else 0


def _iter_section_batches(
    batches: Iterator[pa.RecordBatch], flattener: PartFlattener, section_turns: int
) -> Iterator[list[tuple[dict, list[Span]]]]:
    """Yield each section's key and spans, in batches large enough to amortize a tokenizer call."""
    rows = (row for batch in batches for row in batch.to_pylist())
    buffer, n_chars = [], 0
    for (conv_id, turn_range), group in groupby(
        rows, itemgetter("conv_id", "turn_range")
    ):
        for piece, turns in enumerate(batched(group, section_turns)):
            spans = [
                span
                for turn in turns
                for span in flattener.flatten_turn(turn["role"], turn["parts"] or [])
            ]
            buffer.append(
                (
                    {
                        "conv_id": conv_id,
                        "section": (turn_range, piece),
                        "n_turns": len(turns),
                    },
                    spans,
                )
            )
            if (
                n_chars := n_chars + sum(len(span.text) for span in spans)
            ) >= SLICE_BYTES:
                yield buffer
                buffer, n_chars = [], 0
    if buffer:
        yield buffer


def _build_section_row(
    spans: list[Span], token_ids: list[np.ndarray], placeholder_id: int | None
) -> dict[str, Any]:
    spans_with_offsets = list(
        zip(spans, accumulate((len(span.text) for span in spans), initial=0))
    )
    token_counts = [
        span.attachment["n_tokens"] if span.attachment else len(ids)
        for span, ids in zip(spans, token_ids)
    ]
    row = {
        "text": "".join(span.text for span in spans),
        "loss_spans": [
            (start, start + len(span.text))
            for span, start in spans_with_offsets
            if span.bears_loss
        ],
        "attachments": [
            span.attachment | {"position": start}
            for span, start in spans_with_offsets
            if span.attachment
        ],
        "n_tokens": sum(token_counts),
        "loss_tokens": sum(
            count for span, count in zip(spans, token_counts) if span.bears_loss
        ),
    }
    if placeholder_id is not None:
        expanded_ids = [
            np.full(n, placeholder_id) if span.attachment else ids
            for span, ids, n in zip(spans, token_ids, token_counts)
        ]
        row["input_ids"] = np.concatenate(expanded_ids).astype(np.int32)
        row["loss_mask"] = np.repeat([span.bears_loss for span in spans], token_counts)
    return row

"""Format conversations with a black-box chat template.

A template is any function from messages to text. Rendering incrementally gives each turn's span, and
re-rendering with a sentinel in place of the turn's content locates that content. If a rendering does
not start with the previous one, the template rewrites history, for example by stripping earlier
reasoning. The conversation is then flagged, and sentinels locate its turns in the final text.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, batched, count, groupby, pairwise
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbtide.llm.corpus import null_to_empty

Message = dict[str, str]
Template = Callable[[Sequence[Message]], str]

# Special-token markers used by the default template and other common chat templates.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
MAX_TURNS = 512
_CHARS_PER_BATCH = 2**20
_TAGGED_TURN_PATTERN = r"(?s)<\|(.*?)\|>\n(.*?)</s>\n"
_SPAN_FIELDS = ("start", "end", "text_start", "text_end")
_RENDERED_SCHEMA = (
    "part bigint, text string, rewrites_history boolean, "
    "turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>"
)


def tagged_turns(messages: Sequence[Message]) -> str:
    """Render the default template, wrapping each turn's text in a role tag and an end marker."""
    return "<s>" + "".join(
        [f"<|{turn['role']}|>\n{turn['content']}</s>\n" for turn in messages]
    )


def parse_tagged_turns(text: Column | str) -> Column:
    """Parse the default template's output into the unescaped ``role`` and ``text`` of each turn."""
    roles, texts = (
        F.regexp_extract_all(text, F.lit(_TAGGED_TURN_PATTERN), group)
        for group in (1, 2)
    )

    def build_turn(role: Column, content: Column) -> Column:
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.zip_with(roles, texts, build_turn)


def escape(
    text: Column | str, control_strings: Sequence[str] = CONTROL_STRINGS
) -> Column:
    """Double every backslash and insert one after the first character of each control string."""
    if any(len(control) < 2 or "\\" in control for control in control_strings):
        raise ValueError(
            "a control string has two characters or more, and no backslash"
        )
    patterns = (
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in control_strings
    )
    return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def unescape(text: Column | str) -> Column:
    """Reverse :func:`escape`, regardless of which control strings were used."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns_df: DataFrame,
    template: Template = tagged_turns,
    control_strings: Sequence[str] = CONTROL_STRINGS,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``text``, ``rewrites_history``, the spans of all ``turns``, and
    ``loss_spans``, which cover the content of the ``loss_roles``. Spans are zero-based, end-exclusive
    code point offsets. The template receives escaped messages with ``role`` and ``content`` keys.

    Rows are ordered by turn (nulls last), with ties broken by role and text. Duplicate rows are kept
    as separate turns, a null role or text is treated as empty, and rows with a null id form one
    conversation. Texts are never truncated.

    Conversations are split by :func:`render_in_parts`, and ``part`` is the zero-based part index.
    One task renders all parts of a conversation, so they are contiguous and ordered in one partition.
    """

    def render_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffer, buffered_chars = [], 0
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
            parts = render_in_parts(
                template, map(itemgetter("message"), conv_rows), max_turns
            )
            for part_index, part in enumerate(parts):
                buffer.append({"conv_id": conv_id, "part": part_index, **part})
                buffered_chars += len(part["text"])
                if buffered_chars >= _CHARS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_chars = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    role = null_to_empty("role")
    text = null_to_empty("text")
    message = F.struct(
        escape(role, control_strings).alias("role"),
        escape(text, control_strings).alias("content"),
    )
    messages_df = (
        turns_df.select("conv_id", F.col("turn").cast("long"), "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), role, text)
        .select("conv_id", message.alias("message"))
    )
    schema = StructType(
        [messages_df.schema["conv_id"], *StructType.fromDDL(_RENDERED_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)
    loss_spans = F.transform(
        F.filter("turns", lambda span: span["role"].isin(*loss_roles)),
        lambda span: F.struct(
            span["text_start"].alias("start"), span["text_end"].alias("end")
        ),
    )
    return messages_df.mapInArrow(render_partition, schema).withColumn(
        "loss_spans", loss_spans
    )


def extract_loss_text(
    text: Column | str = "text", spans: Column | str = "loss_spans"
) -> Column:
    """Extract the text in the loss spans, unescaped and concatenated without a separator."""
    segments = F.transform(
        spans, lambda span: F.substring(text, span.start + 1, span.end - span.start)
    )
    return F.array_join(F.transform(segments, unescape), "")


def render_in_parts(
    template: Template, messages: Iterable[Message], max_turns: int = MAX_TURNS
) -> Iterator[dict]:
    """Render a conversation in parts of ``max_turns`` messages that concatenate to the full text.

    Spans are relative to the start of their part. If a template moves a message's content before a
    part boundary, the parts on either side are merged. A custom template may depend on any earlier
    turn, so it receives the full history, which keeps the conversation in memory and takes quadratic
    time.
    """
    if template is tagged_turns:
        # This template renders each turn independently of history, so one turn of context is enough.
        context = ()
        for batch in batched(messages, max_turns):
            yield _slice_rendering(
                render_with_spans(template, context + batch), slice(len(context), None)
            )
            context = batch[-1:]
    else:
        rendered = render_with_spans(template, list(messages))
        for start, end in pairwise(_find_part_boundaries(rendered["turns"], max_turns)):
            yield _slice_rendering(rendered, slice(start, end))


def render_with_spans(template: Template, messages: Sequence[Message]) -> dict:
    """Render a conversation and return its ``text``, ``rewrites_history`` and ``turns``."""
    text, spans, rewrites_history = "", [], False
    for index in range(len(messages)):
        history = messages[: index + 1]
        previous_text = text
        text = template(history)
        if rewrites_history := not text.startswith(previous_text):
            text = template(messages)
            spans = _find_spans_in_final_text(template, messages, text)
            break
        spans.append(
            (
                len(previous_text),
                len(text),
                *_find_text_span(template, history, index, text),
            )
        )
    turns = [
        {"role": message["role"], **dict(zip(_SPAN_FIELDS, span, strict=True))}
        for message, span in zip(messages, spans, strict=True)
    ]
    return {"text": text, "rewrites_history": rewrites_history, "turns": turns}


def _find_part_boundaries(turns: Sequence[dict], max_turns: int) -> list[int]:
    """Return the turn indices that delimit parts: multiples of ``max_turns``, then the turn count.

    A boundary is skipped if the content of a later turn is rendered before it.
    """
    starts = [
        turn["text_start"] if turn["text_end"] > turn["text_start"] else math.inf
        for turn in turns
    ]
    suffix_min = list(accumulate(reversed(starts), min))[::-1]
    candidates = range(0, len(turns), max_turns)
    return [
        *(index for index in candidates if suffix_min[index] >= turns[index]["start"]),
        len(turns),
    ]


def _slice_rendering(rendered: dict, turn_slice: slice) -> dict:
    """Slice a rendering by turn and rebase its spans, clamping out-of-range empty spans."""
    turns = rendered["turns"][turn_slice]
    start, end = turns[0]["start"], turns[-1]["end"]
    rebased = [
        turn | {key: min(max(turn[key], start), end) - start for key in _SPAN_FIELDS}
        for turn in turns
    ]
    return rendered | {"text": rendered["text"][start:end], "turns": rebased}


def _find_text_span(
    template: Template, messages: Sequence[Message], index: int, text: str
) -> tuple[int, int]:
    """Return the span of ``text`` that changes when a sentinel replaces one message's content.

    The span is empty if nothing changes.
    """
    sentinel = next(char for char in map(chr, count(0xE000)) if char not in text)
    probe_messages = list(messages)
    probe_messages[index] = {**messages[index], "content": sentinel}
    prefix, found, suffix = (probe_text := template(probe_messages)).partition(sentinel)
    start = (
        len(prefix)
        if text.startswith(prefix)
        else len(commonprefix([text, probe_text]))
    )
    if found and text.endswith(suffix, start):
        return start, len(text) - len(suffix)
    return start, len(text) - len(
        commonprefix([text[start:][::-1], probe_text[start:][::-1]])
    )


def _find_spans_in_final_text(
    template: Template, messages: Sequence[Message], text: str
) -> list[tuple[int, int, int, int]]:
    """Find spans for a template that rewrites history; a turn ends where its remaining content ends."""
    text_spans = [
        _find_text_span(template, messages, index, text)
        for index in range(len(messages))
    ]
    offsets = [
        0,
        *accumulate((end * (end > start) for start, end in text_spans[:-1]), max),
        len(text),
    ]
    return [
        (offsets[index], offsets[index + 1], *span)
        for index, span in enumerate(text_spans)
    ]

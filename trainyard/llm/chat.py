"""Format tables of chat turns as training text with loss masks and attachment lists."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit

from trainyard.functions.syntax import quote
from trainyard.llm.batches import map_rows
from trainyard.llm.chat_parts import Text, read_part
from trainyard.llm.chat_template import ChatTemplate, ConversationRenderer
from trainyard.llm.columns import as_key, as_text

_FORMATTED_SCHEMA = (
    "conv_id long, segment long, sequel int, n_turns long, formatted string,"
    " loss_spans array<struct<start: long, end: long>>,"
    " attachments array<struct<turn: long, type: string, reference: string, at: long, tokens: long>>,"
    " attachment_tokens long"
)
_DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long"
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    key_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str | None = "text",
    parts: str | None = None,
    segment_turns: int = 1024,
) -> DataFrame:
    """Render each conversation as a row with ``formatted`` text, ``loss_spans`` and ``attachments``.

    A turn's content is ``text_col`` followed by ``parts`` (see ``chat_parts.PARTS_TYPE``); either
    column may be omitted. Each attachment is rendered as a placeholder and listed in order with its
    turn, type, reference, offset and expanded token count. ``attachment_tokens`` sums these counts.

    Long conversations are split across rows to bound memory without truncation. Each range of
    ``segment_turns`` turn numbers forms a ``segment`` that is rendered independently, and a segment
    with more rows than that is split into chunks numbered by ``sequel``. Concatenating the rows in
    (``segment``, ``sequel``) order gives the full text.

    Null texts and roles become empty strings, long texts are not truncated, and duplicate rows are
    kept. Null turn numbers sort last, and ties are broken by role and content. Rows with a null key
    form a single conversation. Empty input produces no rows.
    """
    if segment_turns < 1:
        raise ValueError("segment_turns must be positive")
    normalized_df = turns_df.select(
        as_key(key_col).alias("conv_id"),
        expr(f"bigint({quote(turn_col)}) DIV {int(segment_turns)} AS segment"),
        as_key(turn_col).alias("turn"),
        as_text(role_col).alias("role"),
        (as_text(text_col) if text_col else lit("")).alias("text"),
        *([col(quote(parts)).alias("parts")] if parts else []),
    ).fillna("", ["role", "text"])

    def render(sorted_rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, segment), segment_rows in groupby(
            sorted_rows, itemgetter("conv_id", "segment")
        ):
            for chunk_index, first_row in enumerate(segment_rows):
                renderer = ConversationRenderer(template)
                for row in chain([first_row], islice(segment_rows, segment_turns - 1)):
                    renderer.add_turn(
                        row["role"],
                        [Text(row["text"]), *map(read_part, row.get("parts") or [])],
                    )
                yield {
                    "conv_id": conv_id,
                    "segment": segment,
                    "sequel": chunk_index,
                    "n_turns": renderer.n_turns,
                    "formatted": renderer.text,
                    "loss_spans": renderer.loss_spans,
                    "attachments": renderer.attachments,
                    "attachment_tokens": sum(
                        attachment["tokens"] for attachment in renderer.attachments
                    ),
                }

    sort_cols = map(asc_nulls_last, normalized_df.columns)
    return map_rows(
        normalized_df.repartition("conv_id", "segment").sortWithinPartitions(
            *sort_cols
        ),
        render,
        _FORMATTED_SCHEMA,
    )


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums to verify that no text was lost or leaked.

    ``turns_sha256`` covers the role and text of every parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is
    sequential, so a conversation's segments are streamed in order through a single task.
    """

    def compute_digests(sorted_rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, segments in groupby(sorted_rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for segment in segments:
                formatted_chars += len(segment["formatted"])
                for role, text in template.read_turns(segment["formatted"]):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in segment["loss_spans"]:
                    loss_text = template.unescape(
                        segment["formatted"][span["start"] : span["end"]]
                    )
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield {
                "conv_id": conv_id,
                "n_turns": n_turns,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_chars": loss_chars,
                "loss_sha256": loss_hash.hexdigest(),
                "formatted_chars": formatted_chars,
            }

    sort_cols = ["conv_id", "segment", "sequel"]
    segments_df = formatted_df.select(
        *sort_cols, "formatted", "loss_spans"
    ).repartition("conv_id")
    return map_rows(
        segments_df.sortWithinPartitions(*map(asc_nulls_last, sort_cols)),
        compute_digests,
        _DIGESTS_SCHEMA,
    )

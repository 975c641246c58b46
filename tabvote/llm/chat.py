"""Format conversations as training text with a loss mask, and audit the output by parsing it."""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.llm.batches import iter_column_batches, map_partitions
from tabvote.llm.chat_template import ChatTemplate, Turn, unescape

# Number of formatted parts per batch returned to Spark.
_PARTS_PER_BATCH = 32


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 1024,
) -> DataFrame:
    """Format rows ``(conv_id, turn, role, text)`` as ``text`` with ``loss_spans`` in code points.

    The mask covers the text of ``loss_roles`` turns and excludes template markup. A conversation
    produces one row, unless its turn numbers cross a multiple of ``max_turns`` or it has more rows
    than that. It is then split into parts that can be formatted by different tasks; concatenate
    them in ``section``, ``part`` order to get the full conversation. Text is never truncated.

    Turns are ordered by number with nulls last, and ties by role and then text. Duplicate rows are
    kept as repeated turns. A null role or text is treated as empty, and rows with a null id form
    one conversation.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in Turn._fields
    )
    normalized = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.floor(F.col("turn") / max_turns).alias("section"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    sort_cols = ("conv_id", "section", "turn", "role", "text")
    sorted_turns = normalized.repartition("conv_id", "section").sortWithinPartitions(
        *sort_cols
    )

    def format_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for group_key, section in groupby(
            _iter_records(batches), itemgetter("conv_id", "section")
        ):
            for part_idx, part in enumerate(batched(section, max_turns)):
                chat, parsed = template.format(
                    [Turn(row["role"], row["text"]) for row in part]
                )
                loss_spans = [
                    (item.start, item.end)
                    for item in parsed
                    if item.turn.role in loss_roles
                ]
                yield *group_key, part_idx, len(parsed), chat, loss_spans

    return map_partitions(
        sorted_turns,
        lambda batches: iter_column_batches(
            format_partition(batches), _PARTS_PER_BATCH
        ),
        "conv_id long, section long, part long, n_turns long, text string,"
        " loss_spans array<struct<start: long, end: long>>",
    )


def audit_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse the output of ``format_chats`` and return counts and digests per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers the unescaped text in the loss spans. Digests must be computed sequentially, so a
    conversation's parts are streamed through a single task, one at a time.
    """
    sort_cols = ("conv_id", F.col("section").asc_nulls_last(), "part")
    sorted_chats = chats.repartition("conv_id").sortWithinPartitions(*sort_cols)

    def audit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, parts in groupby(_iter_records(batches), itemgetter("conv_id")):
            yield conv_id, *_audit_conversation(parts, template)

    return map_partitions(
        sorted_chats,
        lambda batches: iter_column_batches(audit_partition(batches)),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long",
    )


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _audit_conversation(parts: Iterable[dict], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for (role, text), _, _ in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )

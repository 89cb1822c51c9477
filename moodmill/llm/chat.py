"""Format conversations for training as templated text, token ids and a loss mask."""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.batches import text_batches
from moodmill.llm.chat_template import masked_text, overlap_mask, parse, render
from moodmill.llm.chat_tokenizers import BYTE_BPE_PATTERN, chat_tokenizer
from moodmill.llm.tokenizing import broadcast_tokenizer
from moodmill.operators.skew import BUSIEST_KEYS

CHARACTERS_PER_BATCH = 500_000
# Approximate per-turn overhead of the special tokens and the role.
TURN_CHARACTERS = 40
FORMATTED_SCHEMA = (
    "conv_id long, part long, whole boolean, text string, "
    "input_ids array<int>, loss_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatSettings:
    """Settings for conversation formatting and loss masking.

    Loss is computed on the text of ``trained_roles``, including the end token if ``train_on_end``.
    A conversation too large for one row is split at turn boundaries into parts of up to
    ``part_characters``, and distributed across tasks at about ``task_turns`` turns each.
    ``split_pattern`` is the pre-tokenization regex for ``tiktoken`` vocabularies, which do not
    include one.
    """

    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False
    part_characters: int = 1_000_000
    task_turns: int = 10_000
    split_pattern: str = BYTE_BPE_PATTERN


def _chunk_rows(
    rows: Iterable[dict], column: str, max_characters: int
) -> Iterator[list[dict]]:
    """Group consecutive rows into chunks with at most ``max_characters`` in ``column``.

    A row that exceeds the limit gets its own chunk.
    """
    chunk, chunk_size = [], 0
    for row in rows:
        row_size = len(row[column] or "") + TURN_CHARACTERS
        if chunk and chunk_size + row_size > max_characters:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(row)
        chunk_size += row_size
    if chunk:
        yield chunk


def _to_batch(rows: list[dict]) -> pa.RecordBatch:
    """Convert rows to a record batch. ``conv_id`` must be first and is the only nullable field."""
    batch = pa.RecordBatch.from_pylist(rows)
    return batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _assign_sections(turns: DataFrame, turns_per_task: int) -> DataFrame:
    """Add a ``section`` column that splits the largest conversations into ranges of turns.

    Their sections are numbered from 1. All other conversations get section 0.
    """
    stats = turns.groupBy(F.col("conv_id").alias("large_id")).agg(
        F.ceil(F.count("*") / turns_per_task).alias("n_sections"),
        F.min("turn").cast("double").alias("first"),
        F.max("turn").cast("double").alias("last"),
    )
    skewed = stats.filter("n_sections > 1").orderBy(F.desc("n_sections"), "large_id")
    skewed = F.broadcast(skewed.limit(BUSIEST_KEYS))
    relative_position = (F.col("turn") - F.col("first")) / (
        F.col("last") - F.col("first") + 1
    )
    section = 1 + F.floor(F.coalesce(relative_position, F.lit(1)) * F.col("n_sections"))
    return turns.join(
        skewed, F.col("conv_id").eqNullSafe(F.col("large_id")), "left"
    ).select(*turns.columns, F.zeroifnull(section).alias("section"))


def _render_parts(
    settings: ChatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    rows = (row for batch in text_batches(batches) for row in batch.to_pylist())
    for (conv_id, section), turns in groupby(rows, itemgetter("conv_id", "section")):
        parts = chain(_chunk_rows(turns, "text", settings.part_characters), [None])
        for index, (part, next_part) in enumerate(pairwise(parts), section << 32):
            messages = [(turn["role"], turn["text"]) for turn in part]
            text, spans = render(
                messages, settings.trained_roles, settings.train_on_end
            )
            whole = index == 0 and next_part is None
            yield {
                "conv_id": conv_id,
                "part": index,
                "whole": whole,
                "text": text,
                "spans": spans,
            }


def _format_batches(
    definition: Broadcast, settings: ChatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    for parts in _chunk_rows(
        _render_parts(settings, batches), "text", CHARACTERS_PER_BATCH
    ):
        tokenizer = tokenizer or chat_tokenizer(
            definition.value, settings.split_pattern
        )
        for part in parts:
            part["input_ids"], starts, ends = tokenizer.encode(part["text"])
            part["loss_mask"] = overlap_mask(starts, ends, part.pop("spans"))
        yield _to_batch(parts)


def format_conversations(
    turns: DataFrame, tokenizer_path: str, settings: ChatSettings = ChatSettings()
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to ``text``, ``input_ids`` and ``loss_mask``.

    Each conversation is rendered in full and tokenized once, and the mask is derived from the token
    offsets. A conversation produces one row, flagged ``whole``, unless it exceeds the limits in
    ``settings``. In that case, concatenating its rows in ``part`` order gives the same text, ids
    and mask. ``tokenizer_path`` points to a ``tokenizers`` JSON file or a ``tiktoken`` rank file.

    A null role or text is treated as empty. Turns are ordered by ``turn`` with nulls last, then by
    role and text. Duplicate rows are kept as separate turns. Rows with a null id form one
    conversation. Other columns are ignored.
    """
    cleaned = {
        name: F.make_valid_utf8(F.coalesce(name, F.lit("")))
        for name in ("role", "text")
    }
    rows = turns.select(F.col("conv_id").cast("long"), "turn", *cleaned).withColumns(
        cleaned
    )
    ordered = (
        _assign_sections(rows, settings.task_turns)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
    )
    definition = broadcast_tokenizer(turns.sparkSession, tokenizer_path)
    return ordered.mapInArrow(
        partial(_format_batches, definition, settings), FORMATTED_SCHEMA
    )


def _decode_parts(
    definition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    for parts in text_batches(batches, CHARACTERS_PER_BATCH):
        tokenizer = tokenizer or chat_tokenizer(definition.value)
        decoded_rows = []
        for part in parts.to_struct_array():
            text = part["text"].as_py()
            ids = part["input_ids"].values.to_numpy()
            turns, mask = parse(text), part["loss_mask"].values.to_numpy(
                zero_copy_only=False
            )
            decoded_rows.append(
                {
                    **{
                        name: part[name].as_py()
                        for name in ("conv_id", "part", "whole")
                    },
                    "n_turns": len(turns),
                    "formatted_chars": len(text),
                    "turns": "".join(f"{role}\n{content}\n" for role, content in turns),
                    "loss": masked_text(tokenizer.decode, ids, mask),
                }
            )
        yield _to_batch(decoded_rows)


def _aggregate_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        digests = {
            f"{name}_sha256": part[name] if part["whole"] else hasher.hexdigest()
            for name, hasher in hashers.items()
        }
        yield {"conv_id": conv_id, **totals, **digests}


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(
        _to_batch,
        _chunk_rows(_aggregate_parts(batches), "turns_sha256", CHARACTERS_PER_BATCH),
    )


def audit_formatting(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Compute counts and checksums of formatted conversations to reconcile against the source.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline per turn) come from parsing
    the text. ``loss_chars`` and ``loss_sha256`` come from decoding the ids selected by the loss
    mask, so the tokenizer must be lossless. ``formatted_chars`` is the length of the text.
    """
    definition = broadcast_tokenizer(formatted.sparkSession, tokenizer_path)
    parts = formatted.mapInArrow(
        partial(_decode_parts, definition),
        "conv_id long, part long, whole boolean, n_turns long, formatted_chars long, "
        "turns string, loss string",
    ).withColumn("loss_chars", F.length("loss"))
    # Hash single-part conversations before the shuffle. Only multi-part conversations are shuffled
    # as text, because their parts must be hashed in order.
    for name in ("turns", "loss"):
        hashed = F.when(F.col("whole"), F.sha2(name, 256)).otherwise(F.col(name))
        parts = parts.withColumn(name, hashed)
    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(
        _digest,
        "conv_id long, n_turns long, loss_chars long, formatted_chars long, "
        "turns_sha256 string, loss_sha256 string",
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )

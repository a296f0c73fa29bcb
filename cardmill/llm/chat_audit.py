"""Round-trip audit to verify that formatting preserves each conversation's turns and loss mask."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardmill.llm.arrays import split_batches
from cardmill.llm.chat_template import parse_marked, unescape

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)
_ROWS_PER_BATCH = 1024


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Return one audit row per conversation rendered by `format_conversations` with the default template.

    `n_turns` and `turns_sha256` come from parsing the formatted text; the hash covers each role and text, both
    newline-terminated. `loss_chars` and `loss_sha256` cover the unescaped text under the loss mask. Hashing is
    sequential, so the parts of a long conversation stream through one task, with only a few in memory at a time.
    """
    parts_df = formatted_df.select(
        F.col("conv_id").cast("long"),
        "part",
        "n_parts",
        "text",
        "turns",
        "rewrites_history",
    )
    sorted_parts_df = (
        parts_df.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    single_part_df, multi_part_df = (
        df.mapInArrow(_digest_conversations, from_arrow_schema(_DIGEST_SCHEMA))
        for df in (parts_df.where("n_parts = 1"), sorted_parts_df)
    )
    return single_part_df.unionByName(multi_part_df)


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in split_batches(batches) for part in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, conv_parts)
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {
        "conv_id": conv_id,
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        text = part["text"]
        messages = parse_marked(text)
        loss_spans = [
            (turn["text_start"], turn["text_end"])
            for turn in part["turns"]
            if turn["in_loss"]
        ]
        loss_text = "".join(unescape(text[start:end]) for start, end in loss_spans)
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in messages).encode()
        )
        loss_hash.update(loss_text.encode())
        row["n_turns"] += len(messages)
        row["loss_chars"] += len(loss_text)
        row["formatted_chars"] += len(text)
        row["rewrites_history"] |= part["rewrites_history"]
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }

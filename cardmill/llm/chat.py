"""Format conversations for training with a black-box chat template and compute the span of each turn.

The template is rendered on successively longer prefixes of a conversation. A turn's span is the text it appends to
the previous output. If an output does not start with the previous one, the template rewrites history (for example,
by dropping reasoning from earlier answers), and a model would be trained on text it never sees at inference time.
"""

import uuid
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardmill.llm.chat_template import Message, Template, render_marked
from cardmill.operators.joins import broadcast_if_small, join_null_safe
from cardmill.operators.ranking import with_running_totals
from cardmill.operators.skew import repartition_for_parallelism

TURNS_PER_PART = 512

# Each part after the first is rendered with context: the conversation's first two turns and the two preceding turns.
_CONTEXT_TURNS = 2
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
# Two private-use characters that serve as placeholders to locate a message's text in the template output.
_PLACEHOLDER_CHARS = ("", "")
_FORMATTED_SCHEMA = """
    text string,
    rewrites_history boolean,
    turns array<struct<
        turn: long, role: string, start: long, end: long, text_start: long, text_end: long, in_loss: boolean
    >>
"""


def format_conversations(
    turns: DataFrame,
    template: Template = render_marked,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation from rows with `conv_id`, `turn`, `role` and `text` columns.

    Returns `conv_id`, `part`, `n_parts`, the formatted `text`, `rewrites_history` and `turns`. Each element of `turns`
    has `turn`, `role`, the turn span (`start`, `end`), the text span (`text_start`, `text_end`) and an `in_loss` flag.
    Offsets are in code points. If the template rewrites history, only text spans are set, based on the final output.
    Text that the template omits or renders twice has no span and is excluded from the loss.

    Conversations longer than `part_turns` are split into several rows, rendered by different tasks. The parts
    concatenate to the full output if the template depends only on the first two turns and the two before each turn.

    Rows are ordered by `turn` (nulls last), then role and text. A null role or text is treated as empty, duplicate
    rows are kept as repeated turns, and rows with a null id form one conversation. Other columns are ignored, and
    empty input produces empty output.
    """
    if part_turns < 2 * _CONTEXT_TURNS or part_turns % 2:
        raise ValueError("A part needs an even number of turns, at least four.")
    schema = StructType.fromDDL(_FORMATTED_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def render_parts(parts: pa.Array) -> pa.Array:
        return pa.array(
            [_render_part(template, part.as_py(), loss_roles) for part in parts],
            arrow_type,
        )

    parts_df = _group_turns_into_parts(turns, part_turns)
    return parts_df.withColumn("formatted", render_parts("rows")).select(
        "conv_id", "part", "n_parts", "formatted.*"
    )


def _group_turns_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Collect the sorted `rows` of each `part`. Context rows have `is_own` set to false and sort first."""
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("is_own", *_TURN_SORT_COLUMNS))
    ).alias("rows")
    normalized_df = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").cast("long"),
        *(
            F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)
            for column in ("role", "text")
        ),
    )
    long_conv_ids_df = broadcast_if_small(
        normalized_df.groupBy("conv_id").count().where(F.col("count") > part_turns)
    )
    short_convs_df = join_null_safe(
        normalized_df, long_conv_ids_df, ["conv_id"], "left_anti"
    ).withColumn("is_own", F.lit(True))
    single_part_df = (
        repartition_for_parallelism(short_convs_df, "conv_id")
        .groupBy("conv_id")
        .agg(sorted_rows)
        .selectExpr("*", "0L AS part", "1L AS n_parts")
    )
    if long_conv_ids_df.isEmpty():
        return single_part_df
    multi_part_df = _assign_parts(
        join_null_safe(normalized_df, long_conv_ids_df, ["conv_id"], "left_semi"),
        part_turns,
    )
    return single_part_df.unionByName(
        multi_part_df.groupBy("conv_id", "part", "n_parts").agg(sorted_rows)
    )


def _assign_parts(df: DataFrame, part_turns: int) -> DataFrame:
    """Number the rows with a distributed sort and assign each to its parts. Duplicates are shuffled as one row."""
    counts_df = with_running_totals(
        df.groupBy("conv_id", *_TURN_SORT_COLUMNS).count(),
        ["conv_id"],
        _TURN_SORT_COLUMNS,
        ["count"],
    )
    first_idx = F.col("count_through") - F.col("count")
    last_idx = F.col("count_through") - 1
    n_parts = F.ceil(F.col("count_total") / part_turns)
    part_start = F.col("part") * part_turns
    last_part = F.when(
        first_idx >= _CONTEXT_TURNS, F.floor((last_idx + _CONTEXT_TURNS) / part_turns)
    )
    parts = F.explode(
        F.sequence(F.floor(first_idx / part_turns), F.least(last_part, n_parts - 1))
    )
    assigned_df = repartition_for_parallelism(
        counts_df.withColumn("n_parts", n_parts).withColumn("part", parts),
        "conv_id",
        "part",
    )

    def indices_in_range(low: Column, end: Column) -> Column:
        low = F.greatest(low, first_idx)
        high = F.least(end - 1, last_idx)
        return F.when(low <= high, F.sequence(low, high)).otherwise(F.array())

    leading_indices = indices_in_range(
        first_idx, F.least(part_start, F.lit(_CONTEXT_TURNS))
    )
    turn_indices = F.explode(
        F.concat(
            leading_indices,
            indices_in_range(part_start - _CONTEXT_TURNS, part_start + part_turns),
        )
    )
    return assigned_df.withColumn("number", turn_indices).withColumn(
        "is_own", F.col("number") >= part_start
    )


def _render_part(
    template: Template, rows: list[dict], loss_roles: Collection[str]
) -> dict:
    messages = [Message(row["role"], row["text"]) for row in rows]
    n_context = sum(not row["is_own"] for row in rows)
    end_offsets = []
    rewrites_history = False
    output = ""
    for next_output in _render_prefixes(template, messages, n_context):
        rewrites_history = rewrites_history or not next_output.startswith(output)
        output = next_output
        end_offsets.append(len(output))
    if rewrites_history and n_context:
        # The context boundary is ambiguous when history is rewritten, so render the part as a standalone conversation.
        return _render_part(template, rows[n_context:], loss_roles) | {
            "rewrites_history": True
        }

    turns, base_offset = [], end_offsets[0]
    for index, (row, start, end) in enumerate(
        zip(rows[n_context:], end_offsets, end_offsets[1:], strict=False), n_context
    ):
        span = (
            None
            if rewrites_history
            else _find_text_span(template, messages[: index + 1], index, output[:end])
        )
        # Some templates defer a message's text and render it with a later turn.
        span = span or _find_text_span(template, messages, index, output)
        turn = {
            "turn": row["turn"],
            "role": row["role"],
            "in_loss": bool(span) and row["role"] in loss_roles,
        }
        if not rewrites_history:
            turn |= {"start": start - base_offset, "end": end - base_offset}
        if span:
            turn |= {
                "text_start": span[0] - base_offset,
                "text_end": span[1] - base_offset,
            }
        turns.append(turn)
    return {
        "text": output[base_offset:],
        "rewrites_history": rewrites_history,
        "turns": turns,
    }


def _render_prefixes(
    template: Template, messages: Sequence[Message], n_context: int
) -> Iterator[str]:
    for length in range(n_context, len(messages) + 1):
        yield template(messages[:length]) if length else ""


def _find_text_span(
    template: Template, messages: Sequence[Message], index: int, output: str
) -> tuple[int, int] | None:
    """Locate a message's text in `output` by re-rendering with a placeholder and matching the prefix and suffix."""
    placeholder = Message(messages[index].role, uuid.uuid4().hex)
    prefix, *suffixes = template(
        [*messages[:index], placeholder, *messages[index + 1 :]]
    ).split(placeholder.text)
    if (
        len(suffixes) == 1
        and output.startswith(prefix)
        and output.endswith(suffixes[0], len(prefix))
    ):
        return len(prefix), len(output) - len(suffixes[0])
    return None

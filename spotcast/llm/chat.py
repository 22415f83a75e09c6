r"""Format reply trees as training conversations with a loss mask, and parse them back into turns.

Each turn is serialised as ``<turn><role>user</role>text</turn>`` plus a newline. Within roles and
texts, backslashes are doubled and these four tags are escaped with a backslash after the ``<``, as
in ``<\/turn>``. This prevents message text from injecting a turn. Removing the escape backslashes
restores the original text.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from spotcast.llm.reply_trees import select_best_paths
from spotcast.llm.tasks import Columns, with_computed_columns

TRAINED_ROLE = "assistant"

_TURN_START = "<turn><role>"
_ROLE_END = "</role>"
_TURN_END = "</turn>\n"
_NEEDS_ESCAPE_PATTERN = r"\\|<(?=/?(?:turn|role)>)"
_ESCAPE_SEQUENCE_PATTERN = r"\\(.)"


def format_conversations(messages_df: DataFrame, branches: int | None = 1) -> DataFrame:
    """Format each path chosen by ``select_best_paths`` as one conversation.

    Returns ``conv_id``, ``branch``, ``path_score``, ``formatted`` and ``loss_spans``. The spans
    hold the zero-based ``start`` and ``end`` code point offsets of each assistant message in
    ``formatted``. A null role or text is treated as an empty string. Other input columns are
    ignored, and empty input yields no rows.
    """
    header = concat(lit(_TURN_START), _escape("role"), lit(_ROLE_END))
    turns_df = select_best_paths(messages_df, branches).withColumn(
        "body", _escape("text")
    )
    turns_df = turns_df.withColumn("turn", concat(header, "body", lit(_TURN_END)))
    branch_window = Window.partitionBy("conv_id", "branch").orderBy("position")
    end = F.sum(length("turn")).over(branch_window) - len(_TURN_END)
    span = struct((end - length("body")).alias("start"), end.alias("end"))
    sorted_turns = sort_array(collect_list(struct("position", "turn")))
    return (
        turns_df.withColumn("span", when(col("role") == TRAINED_ROLE, span))
        .groupBy("conv_id", "branch")
        .agg(
            first("path_score").alias("path_score"),
            array_join(sorted_turns["turn"], "").alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(_TURN_START) + 1)), _ROLE_END, 2)
        return struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(formatted, _TURN_END), ""), parse_turn)


def with_loss_text(conversations_df: DataFrame) -> DataFrame:
    """Add ``loss_text``: the unescaped text of all loss spans, concatenated without a separator."""
    span_cols = ("loss_spans.start", "loss_spans.end")
    return with_computed_columns(
        conversations_df,
        _extract_loss_texts,
        "loss_text string",
        "formatted",
        *span_cols
    )


def _extract_loss_texts(*columns: pa.Array) -> Columns:
    # Slice in Python: Spark finds a code point by scanning from the start of the string, which is
    # quadratic over many spans.
    rows = zip(*[column.to_pylist() for column in columns], strict=True)
    escaped_texts = [
        "".join(text[span] for span in map(slice, *bounds)) for text, *bounds in rows
    ]
    return {
        "loss_text": [
            re.sub(_ESCAPE_SEQUENCE_PATTERN, r"\1", text) for text in escaped_texts
        ]
    }


def _escape(column: str) -> Column:
    return regexp_replace(coalesce(column, lit("")), _NEEDS_ESCAPE_PATTERN, r"$0\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, _ESCAPE_SEQUENCE_PATTERN, "$1")

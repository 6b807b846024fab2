"""Format conversation pairs for preference training as a shared prompt and two completions with loss masks."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.functions.columns import let
from stepgate.llm.documents import materialize, text
from stepgate.llm.expressions import prefix_sums, span
from stepgate.operators.joins import lookup
from stepgate.operators.ordered import Timeline

UNKNOWN_ROLE = "unknown"

_SIDES = ("chosen", "rejected")
_CHOSEN, _REJECTED = 1, 2
# Range boundaries are sent to every task, so they only include a text prefix of this length.
_OPENING_LENGTH = 64


class ChatTemplate(NamedTuple):
    """Template for rendering turns. Defaults to ChatML.

    Each turn is rendered as `before_role`, role, `after_role`, text, `end_of_turn` and `separator`.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Pair chosen and rejected conversations by `conv_id` and render each pair with the chat template.

    Both inputs need `conv_id`, `turn`, `role` and `text` columns. Turns are compared by turn number. The
    common prefix is rendered once as `prompt`, and the remaining turns as `chosen` and `rejected`.
    `chosen_mask` and `rejected_mask` list the spans to train on, as code point offsets: the text and
    end-of-turn marker of each turn with a trained role. `forks_at` is the first turn that differs. It is
    null for identical conversations, which are rendered entirely as the prompt. `n_prompt_turns` is the
    number of shared turns in the row.

    By default, each pair produces one row with `part` 0, regardless of its turn numbers, and its text is
    shuffled once. Set `turns_per_row` for conversations too long for a single row. Each pair's distinct
    turns are then ranked and split into chunks of that size, numbered by `part`. Concatenating the parts
    reconstructs the full pair.

    Null text defaults to an empty string, a null role to `unknown` and a null turn to -1. Null ids are
    grouped into one conversation. Exact duplicates are dropped, while distinct turns with the same number
    are all retained, ordered by role and text. If a conversation is missing from one side, that side's
    completion and the prompt are empty. Template markers inside the text are not escaped and do not shift
    the masks. Extra columns are ignored, and empty input produces empty output.
    """
    if turns_per_row is not None and turns_per_row < 1:
        raise ValueError("turns_per_row must be at least 1")
    turns = _turns(chosen, _CHOSEN).union(_turns(rejected, _REJECTED))
    if turns_per_row is None:
        parts = _compare_turns(turns.withColumn("part", F.lit(0).cast("bigint")))
    else:
        parts = materialize(_compare_turns(_chunk_turns(turns, turns_per_row))).rows
        divergence_points = parts.groupBy("conv_id").agg(
            F.min("forks_at").alias("forks_at")
        )
        parts = lookup(
            parts.drop("forks_at"),
            divergence_points,
            "conv_id",
            "inner",
            match_nulls=True,
        )

    def is_prompt_turn(turn: Column) -> Column:
        return F.col("forks_at").isNull() | (turn["turn"] < F.col("forks_at"))

    pairs = parts.select(
        "conv_id",
        "part",
        "forks_at",
        F.filter("chosen", is_prompt_turn).alias("prompt_turns"),
        *(
            F.filter(name, lambda turn: ~is_prompt_turn(turn)).alias(f"{name}_turns")
            for name in _SIDES
        ),
    )
    return pairs.select(
        "conv_id",
        "part",
        "forks_at",
        F.size("prompt_turns").alias("n_prompt_turns"),
        *(
            F.array_join(_render_turns(f"{name}_turns", template), "").alias(name)
            for name in ("prompt", *_SIDES)
        ),
        *(_mask(f"{name}_turns", template).alias(f"{name}_mask") for name in _SIDES),
    )


def _turns(conversations: DataFrame, side: int) -> DataFrame:
    return conversations.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE)).alias("role"),
        text().alias("text"),
        F.lit(side).alias("side"),
    )


def _compare_turns(turns: DataFrame) -> DataFrame:
    """Return each part's sorted `chosen` and `rejected` turns and the first differing turn number, `forks_at`."""

    def collect_turns(side: int) -> Column:
        matches_side = F.col("side").bitwiseAND(side) > 0
        return F.sort_array(
            F.collect_set(F.when(matches_side, F.struct("turn", "role", "text")))
        )

    agg_exprs = collect_turns(_CHOSEN).alias("chosen"), collect_turns(_REJECTED).alias(
        "rejected"
    )
    mismatched_turns = F.zip_with(
        *_SIDES, lambda a, b: F.when(~a.eqNullSafe(b), F.least(a["turn"], b["turn"]))
    )
    return (
        turns.groupBy("conv_id", "part")
        .agg(*agg_exprs)
        .withColumn("forks_at", F.array_min(mismatched_turns))
    )


def _chunk_turns(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Assign a `part` number to each pair's distinct turns. Very long conversations are ranked across multiple tasks."""
    distinct_turns = materialize(
        turns.groupBy("conv_id", "turn", "role", "text").agg(
            F.bit_or("side").alias("side")
        )
    ).rows
    distinct_turns = distinct_turns.withColumn(
        "opening", F.left("text", F.lit(_OPENING_LENGTH))
    )
    timeline = Timeline.of(distinct_turns, "conv_id", ["turn", "role", "opening"])
    ranked = timeline.running_totals(
        distinct_turns, {"rank": F.lit(1)}, tie_break=["text"]
    )
    return ranked.withColumn("part", F.expr(f"(rank - 1) div {turns_per_row}"))


def _render_turns(turns_col: str, template: ChatTemplate) -> Column:
    role_prefix = F.lit(template.before_role)
    role_suffix = F.lit(template.after_role)
    turn_suffix = F.lit(template.end_of_turn + template.separator)
    return F.transform(
        turns_col,
        lambda turn: F.concat(
            role_prefix, turn["role"], role_suffix, turn["text"], turn_suffix
        ),
    )


def _mask(turns_col: str, template: ChatTemplate) -> Column:
    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.separator)
        start = end - len(template.end_of_turn) - F.length(turn["text"])
        return F.when(turn["role"].isin(*template.trained_roles), span(start, end))

    end_offsets = prefix_sums(
        F.transform(
            _render_turns(turns_col, template), lambda rendered: F.length(rendered)
        )
    )
    return let(F.zip_with(turns_col, end_offsets, get_loss_span), F.array_compact)

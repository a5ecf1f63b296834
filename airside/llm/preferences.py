"""Render preference pairs as one prompt and two completions with their loss masks."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.operators.lookup import lookup_join
from airside.sources.storage import checkpoint_to_shared_folder

SIDES = ("chosen", "rejected")
TURNS_PER_PART = 1024


class ChatTemplate(NamedTuple):
    """Turn delimiters (ChatML by default) and the role whose turns the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build preference pairs from two tables of turns (``conv_id``, ``turn``, ``role``, ``text``).

    The longest common prefix of turns, compared by role and text, is rendered once as ``prompt``;
    ``n_prompt_turns`` is its length. The remaining turns form the ``chosen`` and ``rejected``
    completions. ``chosen_mask`` and ``rejected_mask`` list the completion spans, in code points,
    that contribute to the loss: the trained role's text and end-of-turn marker.

    Returns one row per ``conv_id`` and ``part``, a range of ``turns_per_part`` turn numbers, so no
    task has to hold an unbounded conversation. Concatenating the parts in order gives the full text.

    Identical conversations have empty completions, and an unmatched conversation has an empty
    prompt. A null role or text is treated as empty, a null turn as -1, and all null ids as one
    conversation. Rows are deduplicated, and ties on turn number are ordered by role and text.
    """
    part = F.expr(f"nvl(turn, -1) DIV {turns_per_part}").alias("part")
    content = F.struct(
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    )
    message = F.struct(F.nvl("turn", F.lit(-1)).alias("turn"), content.alias("content"))
    chosen_df = chosen_df.select("conv_id", part, message.alias("chosen"))
    rejected_df = rejected_df.select("conv_id", part, message.alias("rejected"))
    messages_df = chosen_df.unionByName(rejected_df, allowMissingColumns=True)

    parts_df = lookup_join(
        _pair_parts(messages_df),
        _find_divergent_parts(messages_df),
        ["conv_id"],
        nulls_match=True,
    )
    n_prompt_turns = (
        F.when(F.col("part") > F.col("fork_part"), 0)
        .when(F.col("fork") > 0, F.col("fork").cast("int") - 1)
        .otherwise(F.size("chosen"))
    )
    completions = {
        side: F.slice(side, n_prompt_turns + 1, F.size(side)) for side in SIDES
    }
    return parts_df.select(
        "conv_id",
        "part",
        n_prompt_turns.alias("n_prompt_turns"),
        _render_turns(F.slice("chosen", 1, n_prompt_turns), template).alias("prompt"),
        *[
            _render_turns(turns, template).alias(side)
            for side, turns in completions.items()
        ],
        *[
            _mask(turns, template).alias(f"{side}_mask")
            for side, turns in completions.items()
        ],
    )


def _pair_parts(messages_df: DataFrame) -> DataFrame:
    """Collect the chosen and rejected turns of each part, in order.

    ``fork`` is the 1-based position of the first differing turn, or 0 if all turns match.
    """
    sorted_turns = [
        F.sort_array(F.collect_set(side))["content"].alias(side) for side in SIDES
    ]
    turn_matches = F.zip_with(
        *SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    parts_df = messages_df.groupBy("conv_id", "part").agg(*sorted_turns)
    return parts_df.withColumn("fork", F.array_position(turn_matches, False))


def _find_divergent_parts(messages_df: DataFrame) -> DataFrame:
    """Return ``fork_part``, the first part that differs, for each multi-part conversation.

    Multi-part conversations are identified from turn numbers alone, so the text of single-part
    conversations is shuffled only once.
    """
    conversations_df = messages_df.groupBy("conv_id").agg(
        (F.min("part") < F.max("part")).alias("is_long")
    )
    multipart_ids_df = checkpoint_to_shared_folder(
        conversations_df.filter("is_long").select("conv_id")
    )
    parts_df = _pair_parts(
        lookup_join(
            messages_df, multipart_ids_df, ["conv_id"], "inner", nulls_match=True
        )
    )
    divergent_parts = parts_df.filter("fork > 0").groupBy("conv_id")
    return checkpoint_to_shared_folder(
        divergent_parts.agg(F.min("part").alias("fork_part"))
    )


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.after_role)
    )


def _render_body(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(turn["text"], F.lit(template.end_of_turn))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        return F.concat(_render_header(turn, template), _render_body(turn, template))

    return F.array_join(F.transform(turns, render_turn), "")


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(_render_header(turn, template))
        stop = start + F.length(_render_body(turn, template))
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(stop.alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, stop: int>>")
    initial_state = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial_state, accumulate_spans)["spans"]

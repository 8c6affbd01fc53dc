"""Pairs of a chosen and a rejected conversation, formatted for preference training.

The turns that both sides have in common from the start are rendered once, as the prompt. What
follows on each side is its completion, with a mask that marks the characters to learn from: what
the assistant says, and the marker that ends its turn. All of it is built-in functions, and the text
is shuffled once. Where the two sides are stored together, they travel in one row, whose repeated
prompt the shuffle's compression all but removes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.operators.joins import join_skewed
from leadlake.operators.ranking import add_row_numbers
from leadlake.session import stage

MAX_TURNS_PER_ROW = 1024
# How much of their texts orders the turns that share a number and a role. A hash decides the rest.
SORT_KEY_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``start + role + after_role + text + end``."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    default_role: str = "user"

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.start), turn["role"], F.lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.end))

    def render(self, turns: Column) -> Column:
        rendered = F.transform(
            turns, lambda turn: F.concat(self.header(turn), self.body(turn))
        )
        return F.array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """The spans of the rendered turns to learn from, in code points, without their ends."""

        def advance(seen: Column, turn: Column) -> Column:
            start = seen["length"] + F.length(self.header(turn))
            end = start + F.length(self.body(turn))
            span = F.struct(start.alias("start"), end.alias("end"))
            extended = F.array_append(seen["spans"], span)
            spans = F.when(turn["role"] == self.trained_role, extended).otherwise(
                seen["spans"]
            )
            return F.struct(end.alias("length"), spans.alias("spans"))

        no_spans = F.array().cast("array<struct<start: int, end: int>>")
        nothing = F.struct(F.lit(0).alias("length"), no_spans.alias("spans"))
        return F.aggregate(turns, nothing, advance)["spans"]


def _turn_sort_key(turn: Column) -> Column:
    """A turn's place among those of its side, as a key that is short however long the text is."""
    return F.struct(
        turn["number"].alias("number"),
        turn["role"].alias("role"),
        F.substring(turn["text"], 1, SORT_KEY_CHARS).alias("opening"),
        F.xxhash64(turn["text"]).alias("text_hash"),
    )


def _split_turns_by_rank(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Cut sides into parts by counting their turns, however those are numbered."""
    ordered = turns.distinct().withColumn("order", _turn_sort_key(F.col("turn")))
    ranked = add_row_numbers(ordered, ["conv_id", "is_chosen", "order"], "rank")
    ranked = ranked.withColumn("side", F.struct("conv_id", "is_chosen"))
    starts = stage(ranked.groupBy("side").agg(F.min("rank").alias("start")))
    part = F.floor((F.col("rank") - F.col("start")) / turns_per_row).alias("part")
    placed = join_skewed(ranked, starts, "side", ["rank"])
    return placed.select("conv_id", part, "turn", "is_chosen")


def format_preferences(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = MAX_TURNS_PER_ROW,
) -> DataFrame:
    """Format the two sides of each ``conv_id``, given as rows of ``is_chosen, turn, role, text``.

    The columns are ``conv_id, part, n_parts, prompt_turns, prompt, chosen, rejected, chosen_mask,
    rejected_mask, trainable``. A pair is one row, unless a side has over ``turns_per_row`` turns.
    Then it goes on in further parts, whose strings give the whole when joined in order, so that no
    conversation has to fit into one task. A row is ``trainable`` if it is a whole pair and both its
    completions have something to learn from; two equal conversations are all prompt.

    Turns are equal if their numbers, roles and texts are. A null number counts as 0, a null role as
    the template's default, and a null text as empty. Repeated turns count once, and different
    turns with one number are ordered by role, then by how their texts begin, then by a hash. A side
    that is missing has no turns. Turns without a ``conv_id`` or a side cannot be paired and are
    left out. Other columns are ignored, and an empty table gives an empty one. Texts of any length
    are rendered as they are; the masks come from lengths, so markers in a text do not shift them.
    """
    if turns_per_row < 1:
        raise ValueError("turns_per_row must be at least 1")
    number = F.coalesce(F.col("turn").cast("long"), F.lit(0))
    turn = F.struct(
        number.alias("number"),
        F.coalesce("role", F.lit(template.default_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).alias("turn")
    part = F.lit(0).cast("long").alias("part")
    turns = conversations.select("conv_id", part, turn, "is_chosen").filter(
        F.col("conv_id").isNotNull() & F.col("is_chosen").isNotNull()
    )

    longer_side = F.greatest(F.count_if("is_chosen"), F.count_if(~F.col("is_chosen")))
    sizes = turns.groupBy("conv_id").agg(longer_side.alias("turns"))
    long_ids = stage(sizes.filter(F.col("turns") > turns_per_row).select("conv_id"))
    long_turns = turns.limit(0)
    if long_ids.count:
        uncut = join_skewed(turns, long_ids, "conv_id", ["turn"], "left_semi")
        long_turns = _split_turns_by_rank(uncut, turns_per_row)
        turns = join_skewed(turns, long_ids, "conv_id", ["turn"], "left_anti").union(
            long_turns
        )

    def both_sides(turns: DataFrame, value: Column) -> DataFrame:
        return turns.groupBy("conv_id", "part").agg(
            F.collect_set(F.when(F.col("is_chosen"), value)).alias("chosen"),
            F.collect_set(F.when(~F.col("is_chosen"), value)).alias("rejected"),
        )

    def in_order(side: str) -> Column:
        keyed = F.transform(
            side, lambda turn: F.struct(_turn_sort_key(turn), turn.alias("turn"))
        )
        return F.sort_array(keyed)["turn"]

    # For a pair of several parts, digests suffice to find the part in which its sides first differ.
    digest = F.unhex(F.md5(F.to_json("turn")))
    differs = (F.sort_array("chosen") != F.sort_array("rejected")).alias("differs")
    outline = stage(
        both_sides(long_turns, digest).select("conv_id", "part", differs)
    ).rows
    fork = F.min(F.when(F.col("differs"), F.col("part"))).alias("fork")
    forks = outline.groupBy("conv_id").agg(fork, F.count("*").alias("n_parts"))
    no_prompt = F.when(F.col("part") > F.col("fork"), 0).alias("prompt_turns")
    placed = join_skewed(outline, forks, "conv_id", ["part"])
    long_parts = stage(placed.select("conv_id", "part", "n_parts", no_prompt))

    agreements = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    common_turns = (
        F.array_position(F.array_append(agreements, False), False) - 1
    ).cast("int")
    n_shared = F.col("prompt_turns")
    divided = (
        both_sides(turns, F.col("turn"))
        .withColumns({side: in_order(side) for side in ("chosen", "rejected")})
        .join(long_parts.rows, ["conv_id", "part"], "left")
        .fillna(1, "n_parts")
        .withColumn("prompt_turns", F.coalesce("prompt_turns", common_turns))
        .withColumns(
            {
                "prompt": F.slice("chosen", 1, n_shared),
                "chosen": F.slice("chosen", n_shared + 1, F.size("chosen")),
                "rejected": F.slice("rejected", n_shared + 1, F.size("rejected")),
            }
        )
    )
    has_answers = (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    return divided.select(
        "conv_id",
        "part",
        "n_parts",
        "prompt_turns",
        *(
            template.render(F.col(name)).alias(name)
            for name in ("prompt", "chosen", "rejected")
        ),
        *(
            template.mask(F.col(side)).alias(f"{side}_mask")
            for side in ("chosen", "rejected")
        ),
    ).withColumn("trainable", (F.col("n_parts") == 1) & has_answers)

"""Repair conversations into an optional system turn followed by strict user/assistant pairs.

The minimum-cost edit sequence is a shortest path through a four-state automaton. The remaining cost
from each state forms a vector, and only a few distinct vectors occur once they are normalised by
subtracting the minimum. The effect of every four-row block on every vector is therefore precomputed
(the Method of Four Russians), so a conversation needs one lookup per block. Each block is then
expanded backward into per-row vectors, so the forward pass can break ties in lexicographic order.

Conversations too long for one task are split into segments. The same tables summarise how a segment
maps any vector and state, so only the summaries are chained and each segment is repaired locally.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlake.llm.arrays import lengths_to_offsets, concat_ranges
from leadlake.operators.joins import join_skewed
from leadlake.params import validate_positive
from leadlake.session import stage

# Costs of Keep, Rerole, Delete and Insert, and the penalty for retaining a truncated turn.
EDIT_COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
FAULTS = ("blank", "duplicate", "truncated")
METRICS = ("gaps", *FAULTS, "illegal", "cost")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
WHITESPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")

# Automaton states and, per state, the expected role, next state and roles needed to finish.
START, PROMPTED, ASKED, ANSWERED = STATES = range(4)
EXPECTED_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (ASKED, ASKED, ANSWERED, ASKED)
CLOSING_ROLES = ((), ("user", "assistant"), ("assistant",), ())

# A row's symbol is twice the index of its role initial, plus one if the row is truncated.
ROLE_INITIALS = (None, "s", "u", "a")
FORCED_DELETE_SYMBOL = 2 * len(ROLE_INITIALS)
N_SYMBOLS = FORCED_DELETE_SYMBOL + 1
BLOCK_ROWS = 4
# ID of the cost vector at the end of a conversation.
TERMINAL_VECTOR_ID = 0

SEGMENT_ROWS = 2_048


class Transition(NamedTuple):
    """The edits applied at one row. ``roles`` holds the role each edit assigns, if any."""

    edits: str
    roles: tuple[str | None, ...]
    cost: int
    state: int


def _get_transitions(state: int, symbol: int) -> list[Transition]:
    """Return the candidate transitions for a row, in tie-breaking order.

    Consecutive insertions and an insertion before a deletion are omitted, as neither is ever the
    first minimum-cost choice.
    """

    def make_transition(
        edits: str, roles: tuple[str | None, ...], next_state: int
    ) -> Transition:
        penalty = TRUNCATED_COST * (symbol % 2) * (edits != "D")
        return Transition(
            edits, roles, sum(map(EDIT_COSTS.get, edits)) + penalty, next_state
        )

    moves = [make_transition("D", (None,), state)]
    if symbol == FORCED_DELETE_SYMBOL:
        return moves
    initial = ROLE_INITIALS[symbol // 2]
    if (state, initial) == (START, "s"):
        moves.append(make_transition("K", (None,), PROMPTED))
    for edits, roles, row_state in [
        ("", (), state),
        ("I", (EXPECTED_ROLE[state],), NEXT_STATE[state]),
    ]:
        edit, role = (
            ("K", None)
            if initial == EXPECTED_ROLE[row_state][0]
            else ("R", EXPECTED_ROLE[row_state])
        )
        moves.append(
            make_transition(edits + edit, (*roles, role), NEXT_STATE[row_state])
        )
    return sorted(moves, key=lambda move: move.edits)


class BlockTables:
    """Lookup tables from a row or block and its next cost vector to the prior vector and best path."""

    def __init__(self):
        closing_moves = [
            Transition("I" * len(roles), roles, EDIT_COSTS["I"] * len(roles), ANSWERED)
            for roles in CLOSING_ROLES
        ]
        moves = list(closing_moves)
        vectors = [tuple(move.cost for move in closing_moves)]
        steps = []

        def get_or_assign_id(item: tuple, seen: list) -> int:
            if item not in seen:
                seen.append(item)
            return seen.index(item)

        # Worklist: ``vectors`` grows during iteration until every reachable vector is found.
        for after in vectors:
            for symbol in range(N_SYMBOLS):
                options_by_state = (_get_transitions(state, symbol) for state in STATES)
                best = [
                    min(options, key=lambda move: move.cost + after[move.state])
                    for options in options_by_state
                ]
                costs = [move.cost + after[move.state] for move in best]
                before = get_or_assign_id(
                    tuple(cost - min(costs) for cost in costs), vectors
                )
                steps.append(
                    [
                        before,
                        min(costs),
                        *(get_or_assign_id(move, moves) for move in best),
                    ]
                )
        row_table = (
            np.array(steps, np.uint8)
            .reshape(len(vectors), N_SYMBOLS, -1)
            .swapaxes(0, 1)
        )
        self.vectors = np.array(vectors)
        self.row_before = row_table[..., 0]
        row_cost = row_table[..., 1]
        self.row_move = row_table[..., 2:]
        self.move_state = np.array([move.state for move in moves], np.uint8)
        self.move_edits = pa.array([list(move.edits) for move in moves])
        self.move_roles = pa.array([move.roles for move in moves])

        # Build the block tables by prepending one row at a time to the empty block.
        before = np.arange(len(vectors), dtype=np.uint8)[None]
        cost, exits = np.zeros_like(before), np.tile(
            np.uint8(STATES), (1, len(vectors), 1)
        )
        for _ in range(BLOCK_ROWS):
            next_states = self.move_state[self.row_move[:, before]]
            exits = np.concatenate(np.take_along_axis(exits[None], next_states, axis=3))
            cost = np.concatenate(cost + row_cost[:, before])
            before = np.concatenate(self.row_before[:, before])
        self.block_before = before
        self.block_cost = cost
        self.block_exit = exits

    @staticmethod
    def _blocks(
        symbols: pa.ListArray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the blocks, their codes, each list's block offset and each symbol's flat index.

        Partial blocks are padded with forced deletes, which leave the vector and state unchanged.
        """
        lengths = symbols.value_lengths().to_numpy()
        offsets = lengths_to_offsets(-(-lengths // BLOCK_ROWS))
        positions = concat_ranges(offsets[:-1] * BLOCK_ROWS, lengths)
        blocks = np.full((offsets[-1], BLOCK_ROWS), FORCED_DELETE_SYMBOL)
        blocks.flat[positions] = symbols.flatten().to_numpy()
        return (
            blocks,
            blocks @ N_SYMBOLS ** np.arange(BLOCK_ROWS)[::-1],
            offsets,
            positions,
        )

    def summarise(self, symbols: pa.ListArray) -> pa.StructArray:
        """For each segment, map every end vector to its start vector and per-state exit states."""
        _, codes, offsets, _ = self._blocks(symbols)
        summaries = []
        for segment_codes in np.split(codes, offsets[1:])[:-1]:
            vectors = np.arange(len(self.vectors), dtype=np.uint8)
            exits = np.tile(np.uint8(STATES), (len(vectors), 1))
            for code in segment_codes[::-1]:
                exits = np.take_along_axis(
                    exits, self.block_exit[code, vectors], axis=1
                )
                vectors = self.block_before[code, vectors]
            summaries.append({"vectors": vectors.tobytes(), "exits": exits.tobytes()})
        return pa.array(
            summaries, pa.struct({"vectors": pa.binary(), "exits": pa.binary()})
        )

    def trace(
        self,
        symbols: pa.ListArray,
        vector: np.ndarray,
        state: np.ndarray,
        is_last: np.ndarray,
    ) -> pa.StructArray:
        """Return each segment's edits and cost, given its end vector and entry state."""
        blocks, codes, offsets, positions = self._blocks(symbols)
        lengths = symbols.value_lengths().to_numpy()
        n_blocks = np.diff(offsets)
        cost = EDIT_COSTS["D"] * (lengths - n_blocks * BLOCK_ROWS)
        first_vector = vector.copy()
        last_state = state.copy()
        next_vectors = np.empty_like(blocks)
        entry_states = np.empty_like(codes)
        active_by_step = [
            np.flatnonzero(n_blocks > step) for step in range(n_blocks.max(initial=0))
        ]
        for step, active in enumerate(active_by_step):
            idx = offsets[active + 1] - 1 - step
            next_vectors[idx, -1] = first_vector[active]
            cost[active] += self.block_cost[codes[idx], first_vector[active]]
            first_vector[active] = self.block_before[codes[idx], first_vector[active]]
        for step, active in enumerate(active_by_step):
            idx = offsets[active] + step
            entry_states[idx] = last_state[active]
            last_state[active] = self.block_exit[
                codes[idx], next_vectors[idx, -1], entry_states[idx]
            ]
        cost += (
            self.vectors[first_vector, state]
            - self.vectors[vector, last_state] * ~is_last
        )

        for row in range(BLOCK_ROWS - 1, 0, -1):
            next_vectors[:, row - 1] = self.row_before[
                blocks[:, row], next_vectors[:, row]
            ]
        moves = np.empty_like(blocks)
        for row in range(BLOCK_ROWS):
            moves[:, row] = self.row_move[
                blocks[:, row], next_vectors[:, row], entry_states
            ]
            entry_states = self.move_state[moves[:, row]]

        # Each closing move has the same ID as its state, and the one for START is a no-op.
        ends = np.cumsum(lengths)
        moves = np.insert(
            moves.flat[positions], ends, np.where(is_last, last_state, START)
        )
        edits = self.move_edits.take(moves)
        roles = self.move_roles.take(moves)
        row_indices = np.repeat(
            concat_ranges(np.zeros_like(ends), lengths + 1), edits.value_lengths()
        )
        steps = pa.StructArray.from_arrays(
            [edits.flatten(), roles.flatten(), row_indices.astype(np.int32)],
            ["edit", "role", "row"],
        )
        segment_steps = pa.ListArray.from_arrays(
            edits.offsets.take(lengths_to_offsets(lengths + 1)), steps
        )
        return pa.StructArray.from_arrays([cost, segment_steps], ["cost", "steps"])


@cache
def block_tables() -> BlockTables:
    return BlockTables()


def repair_segments(turns: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Repair conversations (``conv_id, turn, role, text``) at minimum cost under ``EDIT_COSTS``.

    Returns one row per conversation, or per ``segment`` if it exceeds ``segment_rows`` rows, with
    the ``METRICS``, an ``audit`` string of edit codes and the ``repaired`` turns. Pass the result to
    :func:`repaired_turns` or :func:`repair_report`, whose output is independent of segmentation.

    Only a row's first matching fault is recorded: blank (empty or whitespace-only), duplicate (same
    role and text as an earlier row) or truncated (no sentence terminator at the end). Blank and
    duplicate rows are always deleted. Roles are matched on their first letter. Cost ties go to the
    lexicographically smallest audit string.

    Null roles and texts are treated as empty, and long texts are never shortened. Rows are ordered
    by turn (nulls first), role and text, and repeated rows count as duplicates. Rows with a null ID
    form one conversation. Empty input gives empty output, and extra columns are ignored.
    """
    rows = turns.select(
        F.struct("conv_id").alias("chat"),
        F.col("turn").cast("long"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    row_counts = rows.groupBy("chat").count()
    long_chats = stage(
        row_counts.filter(
            F.col("count") > validate_positive(segment_rows, "segment_rows")
        )
    )
    if not long_chats.count:
        return _apply_repairs(_build_single_segments(rows))
    short_df, long_df = (
        join_skewed(rows, long_chats, "chat", ["turn", "role", "text"], how)
        for how in ("left_anti", "left_semi")
    )
    return _apply_repairs(_build_single_segments(short_df)).unionByName(
        _apply_repairs(_split_long_chats(long_df, segment_rows))
    )


def _collect_segment_rows(is_duplicate: Column) -> Column:
    """Aggregate a segment's rows into a sorted array, tagging each with its first fault."""
    last_char = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(*SENTENCE_TERMINATORS), "truncated")
    )
    row = F.struct(
        "turn", "role", "text", is_duplicate.alias("is_copy"), fault.alias("fault")
    )
    return F.sort_array(F.collect_list(row)).alias("rows")


def _encode_symbols() -> Column:
    def encode_row(row: Column) -> Column:
        role_idx = F.array_position(
            F.lit(list(ROLE_INITIALS[1:])), F.left(row["role"], F.lit(1))
        )
        when_valid = F.when(row["fault"].isNull(), 2 * role_idx)
        return (
            when_valid.when(row["fault"] == "truncated", 2 * role_idx + 1)
            .otherwise(FORCED_DELETE_SYMBOL)
            .cast("byte")
        )

    return F.transform("rows", encode_row)


def _comparison_fields(row: Column) -> Column:
    """Return the fields used to compare adjacent rows: turn number and role initial."""
    return F.struct(
        row["turn"].alias("turn"), F.left(row["role"], F.lit(1)).alias("initial")
    )


def _build_single_segments(rows: DataFrame) -> DataFrame:
    """Group each conversation into one segment using a single shuffle."""
    duplicate_rank = F.row_number().over(
        Window.partitionBy("chat", "role", "text").orderBy("turn")
    )
    segment_defaults = {
        "segment": F.lit(0).cast("long"),
        "previous": F.lit(None).cast("struct<turn: bigint, initial: string>"),
        "is_last": F.lit(True),
        "vector": F.lit(TERMINAL_VECTOR_ID),
        "state": F.lit(START),
    }
    ranked = rows.repartition("chat").withColumn("copy_no", duplicate_rank)
    chats = ranked.groupBy("chat").agg(_collect_segment_rows(F.col("copy_no") > 1))
    return chats.withColumns(segment_defaults)


def _split_long_chats(rows: DataFrame, segment_rows: int) -> DataFrame:
    """Split long conversations into segments, each with its end vector and entry state."""
    # A materialised row ID lets range partitioning spread even identical rows across tasks.
    with_row_ids = stage(
        rows.withColumn("serial", F.monotonically_increasing_id())
    ).rows
    sort_keys = ["chat", "turn", "role", "text", "serial"]
    sorted_rows = stage(
        with_row_ids.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("content", F.struct("chat", "role", F.unhex(F.sha2("text", 256))))
    ).rows
    content_counts = sorted_rows.groupBy("content").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    first_occurrences = stage(content_counts.filter(F.col("n") > 1).drop("n"))
    segments = stage(
        join_skewed(sorted_rows, first_occurrences, "content", ["place"], "left")
        .withColumn(
            "segment", F.call_function("div", F.col("place"), F.lit(segment_rows))
        )
        .groupBy("chat", "segment")
        .agg(_collect_segment_rows(F.col("place") > F.coalesce("first", "place")))
    ).rows

    tables = block_tables()
    segment_window = Window.partitionBy("chat").orderBy("segment")

    @F.arrow_udf("vectors binary, exits binary")
    def summarise(symbols: pa.Array) -> pa.Array:
        return tables.summarise(symbols)

    last_row = _comparison_fields(F.element_at("rows", -1)).alias("last_row")
    summaries = segments.select(
        "chat", "segment", last_row, summarise(_encode_symbols()).alias("summary")
    )
    with_boundaries = summaries.select(
        "chat",
        "segment",
        "summary.*",
        F.lag("last_row").over(segment_window).alias("previous"),
        F.isnull(F.lead("segment").over(segment_window)).alias("is_last"),
    )
    backward = with_boundaries.withColumns(
        {"restarts": F.col("is_last"), "table": F.col("vectors")}
    )
    exits = F.substr("exits", F.col("vector") * len(STATES) + 1, F.lit(len(STATES)))
    forward = _propagate_across_segments(
        backward, F.desc("segment"), "vector", TERMINAL_VECTOR_ID
    ).withColumns({"restarts": F.isnull("previous"), "table": exits})
    segment_states = _propagate_across_segments(
        forward.drop("vectors", "exits"), F.asc("segment"), "state", START
    )
    return segments.join(segment_states, ["chat", "segment"])


def _propagate_across_segments(
    summaries: DataFrame, order: Column, output_col: str, initial: int
) -> DataFrame:
    """Propagate a value through each segment's lookup ``table``, recording its incoming value.

    The value resets for each conversation. Summaries are streamed, so it is a task's only state.
    """

    def propagate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = initial
        for batch in batches:
            values = []
            for should_reset, table in zip(
                batch["restarts"].to_pylist(), batch["table"].to_pylist()
            ):
                values.append(initial if should_reset else value)
                value = table[values[-1]]
            yield batch.append_column(output_col, pa.array(values, pa.int32()))

    schema = StructType([*summaries.schema]).add(output_col, "integer")
    sorted_summaries = summaries.repartition("chat").sortWithinPartitions("chat", order)
    return sorted_summaries.mapInArrow(propagate, schema)


def _apply_repairs(segments: DataFrame) -> DataFrame:
    """Compute each segment's edits from its symbols alone, then apply them to its rows in the JVM."""
    tables = block_tables()

    @F.arrow_udf(
        "cost bigint, steps array<struct<edit: string, role: string, row: int>>"
    )
    def trace(
        symbols: pa.Array, vector: pa.Array, state: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        return tables.trace(
            symbols, *(arr.to_numpy(False) for arr in (vector, state, is_last))
        )

    def build_turn(step: Column) -> Column:
        source = F.when(step["edit"] != "I", F.get("rows", step["row"]))
        return F.struct(
            F.coalesce(step["role"], source["role"]).alias("role"),
            F.coalesce(source["text"], F.lit("")).alias("text"),
            step["edit"].alias("edit"),
            source["turn"].alias("source_turn"),
        )

    def count_missing_turns(prev_row: Column, row: Column) -> Column:
        return F.greatest(row["turn"] - prev_row["turn"] - 1, F.lit(0))

    def is_illegal_transition(prev_row: Column, row: Column) -> Column:
        pair = F.concat(prev_row["initial"], row["initial"])
        return F.when(~pair.isin(*VALID_ROLE_TRANSITIONS), 1).otherwise(0)

    def sum_over_adjacent_rows(metric_fn) -> Column:
        fields = F.transform("rows", _comparison_fields)
        values = F.zip_with(
            F.array_prepend(fields, F.col("previous")), fields, metric_fn
        )
        return F.aggregate(
            values, F.lit(0).cast("long"), lambda total, value: total + value
        )

    def count_faults(fault: str) -> Column:
        return (
            F.size(F.filter("rows.fault", lambda x: x == fault))
            .cast("long")
            .alias(fault)
        )

    output_steps = F.filter("way.steps", lambda step: step["edit"] != "D")
    return segments.withColumn(
        "way", trace(_encode_symbols(), "vector", "state", "is_last")
    ).select(
        "chat.conv_id",
        "segment",
        F.isnull("previous").alias("is_first"),
        "is_last",
        sum_over_adjacent_rows(count_missing_turns).alias("gaps"),
        *map(count_faults, FAULTS),
        sum_over_adjacent_rows(is_illegal_transition).alias("illegal"),
        "way.cost",
        F.array_join("way.steps.edit", "").alias("audit"),
        F.transform(output_steps, build_turn).alias("repaired"),
    )


def _is_single_segment() -> Column:
    return F.col("is_first") & F.col("is_last")


def repaired_turns(segments: DataFrame) -> DataFrame:
    """Return repaired turns as ``conv_id, turn, role, text, edit, source_turn``, numbered from 0."""
    size = F.size("repaired")
    segment_window = Window.partitionBy("conv_id").orderBy("segment")
    multi_segment = segments.filter(~_is_single_segment())
    turn_offsets = multi_segment.select(
        "conv_id", "segment", size.alias("size")
    ).select(
        F.struct("conv_id", "segment").alias("key"),
        (F.sum("size").over(segment_window) - F.col("size")).alias("before"),
    )
    return (
        multi_segment.withColumn("key", F.struct("conv_id", "segment"))
        .join(turn_offsets, "key")
        .unionByName(segments.filter(_is_single_segment()), allowMissingColumns=True)
        .select("conv_id", "before", F.posexplode("repaired").alias("place", "row"))
        .select(
            "conv_id",
            (F.coalesce("before", F.lit(0)) + F.col("place")).alias("turn"),
            "row.*",
        )
    )


def repair_report(segments: DataFrame) -> DataFrame:
    """Return each conversation's ``METRICS``, ``audit`` and the SHA-256 of its ``role:text`` lines.

    ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between
    adjacent rows. SHA-256 is sequential, so a long conversation is streamed through a single task.
    """
    lines = F.transform(
        "repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    serialised = segments.withColumn("text", F.array_join(lines, "\n").cast("binary"))
    single_segment_report = serialised.filter(_is_single_segment()).select(
        "conv_id", *METRICS, "audit", F.sha2("text", 256).alias("repaired_sha256")
    )
    return single_segment_report.unionByName(
        serialised.filter(~_is_single_segment())
        .drop("repaired")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(
            _merge_segments,
            StructType.fromDDL(single_segment_report.schema.simpleString()),
        )
    )


def _merge_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for idx, segment in enumerate(batch.to_pylist()):
            if segment["is_first"]:
                totals, audits = dict.fromkeys(METRICS, 0), []
                digest, separator = hashlib.sha256(), b""
            totals = {name: total + segment[name] for name, total in totals.items()}
            audits.append(segment["audit"])
            if segment["text"]:
                digest.update(separator + segment["text"])
                separator = b"\n"
            if segment["is_last"]:
                report = totals | {
                    "audit": "".join(audits),
                    "repaired_sha256": digest.hexdigest(),
                }
                columns = {name: [value] for name, value in report.items()}
                yield pa.record_batch(
                    {"conv_id": batch["conv_id"][idx : idx + 1], **columns}
                )

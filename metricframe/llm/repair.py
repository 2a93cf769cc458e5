"""Minimum-cost structural repair of chat conversations.

A valid conversation is empty, or has an optional system turn followed by pairs of user and assistant turns.
Roles are identified by their first letter. Each turn gets the first fault that applies: *blank* if it contains
only ASCII whitespace, *duplicate* if its role and text occurred earlier, and *truncated* if it does not end in
`.`, `!` or `?`.

Keeping a turn is free, changing its role costs 3, deleting it costs 4 and inserting an empty turn costs 3. Blank
and duplicate turns must be deleted, and retaining a truncated turn adds 3. Ties between minimum-cost repairs are
broken by the lexicographic order of their edit codes. The solver is implemented in `agenda`.

Conversations are split into segments. Multi-segment conversations are solved hierarchically: each segment is
summarised as a single step, those steps are segmented recursively, and the states chosen at the top level are
propagated back down. No task holds more than one segment of a conversation at a time, and the result is still
the exact minimum-cost derivation.
"""

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframe.llm import agenda
from metricframe.llm.tables import sanitise_text
from metricframe.llm.tasks import Batches, apply_chunked, map_batches
from metricframe.operators.ordered import (
    OrderedGroups,
    group_size,
    last_before,
    count_before,
)
from metricframe.operators.rows import union_all
from metricframe.operators.skew import (
    SkewSplitGroups,
    get_shuffle_partitions,
    split_by_size,
)
from metricframe.sources.scratch import materialize_to_parquet

_STEPS_PER_CALL = 1 << 16
_ROWS_PER_BATCH = 1024
_CHOICES_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("entry", pa.int32()),
            ("exit", pa.int32()),
            ("cost", pa.int64()),
            ("audit", pa.string()),
        ]
    )
)
_WHITE_SPACE = " \t\n\v\f\r"

# Each segment entry's contribution to its conversation's counts. An entry represents `copies` consecutive equal rows.
_FAULT_COUNT_EXPRS = {
    "gaps": "coalesce(greatest(try_subtract(try_subtract(e.turn, e.previous.turn), 1), 0), 0)",
    "blank": "if(e.fault = 'blank', e.copies, 0)",
    "duplicate": "CASE e.fault WHEN 'blank' THEN 0 WHEN 'duplicate' THEN e.copies ELSE e.copies - 1 END",
    "truncated": "if(e.fault = 'truncated', 1, 0)",
    "illegal": "e.copies - 1 + if(e.previous.initial || left(e.role, 1) NOT IN ('su', 'ua', 'au'), 1, 0)",
    "cost": "e.cost",
}


@dataclass(frozen=True)
class RepairResult:
    """The result of repairing a table of conversations.

    `segments` has the columns `conv_id`, `segment`, `is_whole` and `entries`. `entries` lists the distinct turns
    in order, each with its `position`, `copies` and `fault`, and the `cost`, `audit` and resulting state (`exit`)
    of its edits.
    """

    segments: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired turns with the columns `conv_id`, `place`, `role`, `text`, `edit` and `original_turn`.

        `edit` is `K` (kept), `R` (role changed) or `I` (inserted). `place` is increasing but not consecutive,
        and `original_turn` is null for inserted turns.
        """
        return self.segments.select("conv_id", F.inline(_apply_edits()))

    def report(self) -> DataFrame:
        """Return the fault counts, repair `cost`, `audit` trail and output digest for each `conv_id`.

        `blank`, `duplicate` and `truncated` count turns, `illegal` counts invalid role transitions between adjacent
        turns, and `gaps` counts missing turn numbers. `repaired_sha256` is the hash of the repaired turns formatted
        as `role:text` lines. Long conversations are hashed incrementally, one segment at a time.
        """
        count_cols = [
            F.expr(
                f"aggregate(entries, 0L, (n, e) -> try_add(n, {count_expr})) AS {name}"
            )
            for name, count_expr in _FAULT_COUNT_EXPRS.items()
        ]
        lines = F.transform(
            _apply_edits(), lambda turn: F.concat(turn.role, F.lit(":"), turn.text)
        )
        segment_reports_df = self.segments.select(
            "conv_id",
            "segment",
            "is_whole",
            *count_cols,
            F.array_join("entries.audit", "").alias("audit"),
            F.array_join(lines, "\n").alias("lines"),
        )
        single_segment_df = segment_reports_df.filter("is_whole").select(
            "conv_id",
            *_FAULT_COUNT_EXPRS,
            "audit",
            F.sha2("lines", 256).alias("repaired_sha256"),
        )
        multi_segment_df = segment_reports_df.filter("NOT is_whole")
        if multi_segment_df.isEmpty():
            return single_segment_df
        sorted_df = multi_segment_df.repartition(
            get_shuffle_partitions(multi_segment_df.sparkSession), "conv_id"
        ).sortWithinPartitions("conv_id", "segment")
        return single_segment_df.unionByName(
            map_batches(
                sorted_df, _merge_segment_reports, single_segment_df.schema.toNullable()
            )
        )


def repair_conversations(
    conversations: DataFrame, segment_turns: int = 256
) -> RepairResult:
    """Repair conversations given as rows of `conv_id`, `turn`, `role` and `text`.

    Other columns are ignored, regardless of their names. Turns are ordered by turn number (nulls first), then by
    role and text. Each duplicate row counts as a separate turn. A null role or text is treated as empty, and rows
    with a null `conv_id` form one conversation. Empty input produces empty output.

    `segment_turns` is the maximum number of distinct turns a task holds at once. It does not affect the result.
    """
    if segment_turns < 2:
        raise ValueError("a segment must hold at least two turns")
    turns_df = conversations.select(
        "conv_id",
        F.col("turn").cast("bigint"),
        sanitise_text("role").alias("role"),
        sanitise_text().alias("text"),
    )
    numbered_turns = _deduplicate_and_number_turns(turns_df)
    entry = F.struct(
        "position",
        "turn",
        "role",
        "text",
        "copies",
        "previous",
        "fault",
        _turn_symbol().alias("step"),
    )
    turn_dfs = (
        df for df in (numbered_turns.light, numbered_turns.sliced) if df is not None
    )
    segments_df = materialize_to_parquet(
        union_all(_group_into_segments(df, entry, segment_turns) for df in turn_dfs)
    )

    def with_choice(entry: Column, choice: Column) -> Column:
        extra_copies = entry.copies - 1
        entry = entry.withField("exit", choice.exit).withField(
            "cost", choice.cost + agenda.EDIT_COSTS["D"] * extra_copies
        )
        return entry.withField("edits", choice.audit).withField(
            "audit",
            F.concat(choice.audit, F.repeat(F.lit("D"), extra_copies.cast("int"))),
        )

    solved_df = _with_choices(_with_end_markers(segments_df), segment_turns)
    return RepairResult(
        solved_df.select(
            "conv_id",
            "segment",
            "is_whole",
            F.zip_with("entries", "choices", with_choice).alias("entries"),
        )
    )


def _deduplicate_and_number_turns(turns_df: DataFrame) -> OrderedGroups:
    """Deduplicate turns and add the columns `copies`, `fault`, `position`, `n_positions` and `previous`."""
    groups = split_by_size(turns_df, ["conv_id"], copies="copies")
    message = F.struct("role", "text")
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("said_before") == message, "duplicate")
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )
    classified_turns = (
        OrderedGroups.of_sized(groups, ["conv_id"], ["role", "text", "turn"])
        .fold(said_before=last_before(message))
        .transform(lambda df: df.withColumn("fault", fault).drop("said_before"))
    )
    heavy_df = (
        None
        if classified_turns.sliced is None
        else materialize_to_parquet(classified_turns.sliced.drop("_slice"))
    )
    ordered_turns = OrderedGroups.of_sized(
        SkewSplitGroups(classified_turns.light, heavy_df, groups.slice_rows),
        ["conv_id"],
        ["turn", "role", "text"],
    )
    previous_turn = last_before(F.expr("struct(turn, left(role, 1) AS initial)"))
    return ordered_turns.fold(
        position=count_before(), n_positions=group_size(), previous=previous_turn
    )


def _turn_symbol() -> Column:
    role_initial = F.left("role", F.lit(1))
    fault = F.col("fault")
    role_symbol = F.when(
        role_initial.isin(*agenda.ROLE_INITIALS), role_initial
    ).otherwise(agenda.OTHER_ROLE)
    return (
        F.when(fault.isNull(), role_symbol)
        .when(fault == "truncated", F.upper(role_symbol))
        .otherwise(agenda.UNUSABLE)
    )


def _group_into_segments(
    steps_df: DataFrame, entry: Column, segment_size: int
) -> DataFrame:
    """Group rows with `position` and `n_positions` into numbered segments, each with a sorted `entries` array."""
    grouped = steps_df.groupBy(
        "conv_id",
        F.expr(f"position div {segment_size} AS segment"),
        F.expr(f"(n_positions + {segment_size - 1}) div {segment_size} AS n_segments"),
    )
    return grouped.agg(F.sort_array(F.collect_list(entry)).alias("entries")).withColumn(
        "is_whole", F.expr("n_segments = 1")
    )


def _with_end_markers(segments_df: DataFrame) -> DataFrame:
    """Append an end marker to each conversation so that a missing assistant turn can be inserted before it."""
    marker_values = {
        "position": F.element_at("entries", -1).position + 1,
        "copies": F.lit(1),
        "step": F.lit(agenda.END),
    }
    entry_schema = segments_df.schema["entries"].dataType.elementType
    end_marker = F.struct(
        *(
            marker_values.get(field.name, F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in entry_schema
        )
    )
    is_last_segment = F.col("segment") == F.col("n_segments") - 1
    return segments_df.withColumn(
        "entries",
        F.when(is_last_segment, F.concat("entries", F.array(end_marker))).otherwise(
            F.col("entries")
        ),
    )


def _with_choices(segments_df: DataFrame, segment_size: int) -> DataFrame:
    """Add `choices`: the transition that the conversation's minimum-cost derivation takes at each segment entry."""
    steps = F.col("entries.step")
    with_states_df = segments_df.filter("is_whole").withColumns(
        {"entry": F.lit(agenda.START), "exit": F.lit(agenda.DONE)}
    )
    multi_segment_df = segments_df.filter("NOT is_whole")
    if not multi_segment_df.isEmpty():
        summary = _apply_per_row(agenda.summarise, steps, pa.string(), "string")
        summaries_df = multi_segment_df.select(
            "conv_id",
            F.col("segment").alias("position"),
            F.col("n_segments").alias("n_positions"),
            summary.alias("step"),
        )
        parent_df = _with_choices(
            materialize_to_parquet(
                _group_into_segments(
                    summaries_df, F.struct("position", "step"), segment_size
                )
            ),
            segment_size,
        )
        boundary_states_df = parent_df.selectExpr(
            "conv_id AS of", "inline(arrays_zip(entries, choices))"
        ).select("of", "entries.position", "choices.entry", "choices.exit")
        join_condition = F.expr("conv_id <=> of AND segment = position")
        with_states_df = with_states_df.unionByName(
            multi_segment_df.join(boundary_states_df, join_condition).drop(
                "of", "position"
            )
        )
    solver_input = F.concat(F.array("entry", "exit").cast("array<string>"), steps)
    choices = _apply_per_row(
        _solve_derivation,
        solver_input,
        _CHOICES_ARROW_TYPE,
        "array<struct<entry: int, exit: int, cost: bigint, audit: string>>",
    )
    return with_states_df.select(*segments_df.columns, choices.alias("choices"))


def _solve_derivation(question: tuple[str, ...]) -> list[tuple]:
    choices = agenda.derive(question[2:], int(question[0]), int(question[1]))
    return [
        (entry_state, exit_state, *weight)
        for entry_state, exit_state, weight in choices
    ]


def _apply_per_row(
    func: Callable[[tuple[str, ...]], object],
    array_col: Column,
    arrow_type: pa.DataType,
    sql_type: str,
) -> Column:
    def apply_to_chunk(rows: pa.ListArray) -> pa.Array:
        return pa.array([func(tuple(row)) for row in rows.to_pylist()], arrow_type)

    return apply_chunked(
        apply_to_chunk, array_col, sql_type, _STEPS_PER_CALL, is_costly=False
    )


def _apply_edits() -> Column:
    """Return a segment's edited turns. Inserted and reassigned turns get the role that leads to the next state."""

    def expand_entry(entry: Column) -> Column:
        has_insertion = entry.edits.startswith("I")
        turn_edit = F.replace(entry.edits, F.lit("I"))
        is_retained = turn_edit.isin("K", "R")

        def get_role(is_user: Column) -> Column:
            return F.when(is_user, "user").otherwise("assistant")

        def build_turn(
            offset: int, role: Column, text: Column, edit: Column, original_turn: Column
        ) -> Column:
            fields = {
                "place": 2 * entry.position + offset,
                "role": role,
                "text": text,
                "edit": edit,
                "original_turn": original_turn,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        ends_with_user = entry.exit == agenda.USER
        inserted_turn = build_turn(
            0,
            get_role(ends_with_user != is_retained),
            F.lit(""),
            F.lit("I"),
            F.lit(None).cast("bigint"),
        )
        retained_turn = build_turn(
            1,
            F.when(turn_edit == "R", get_role(ends_with_user)).otherwise(entry.role),
            entry.text,
            turn_edit,
            entry.turn,
        )
        return F.array_compact(
            F.array(
                F.when(has_insertion, inserted_turn), F.when(is_retained, retained_turn)
            )
        )

    return F.flatten(F.transform("entries", expand_entry))


def _merge_segment_reports(batches: Batches) -> Batches:
    """Merge consecutive segment reports with the same `conv_id` into one report per conversation."""

    def merge_reports(conv_id: object, segments: Iterable[dict]) -> dict:
        counts, audits, digest, separator = (
            dict.fromkeys(_FAULT_COUNT_EXPRS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for segment in segments:
            counts = {name: count + segment[name] for name, count in counts.items()}
            audits.append(segment["audit"])
            if segment["lines"]:
                digest.update(separator + segment["lines"].encode())
                separator = b"\n"
        return {
            "conv_id": conv_id,
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }

    first_batch = next(batches, None)
    if first_batch is None:
        return
    schema = pa.schema(
        [
            *first_batch.select(["conv_id", *_FAULT_COUNT_EXPRS, "audit"]).schema,
            ("repaired_sha256", pa.string()),
        ]
    )
    rows = (row for batch in chain([first_batch], batches) for row in batch.to_pylist())
    reports = (
        merge_reports(conv_id, segments)
        for conv_id, segments in groupby(rows, key=lambda row: row["conv_id"])
    )
    while report_batch := list(islice(reports, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(report_batch, schema)

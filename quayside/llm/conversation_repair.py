"""Repair conversations with minimum-cost edits so that user and assistant turns alternate.

Spark detects defective turns and encodes each conversation as a shape string, one symbol per turn.
The search in :mod:`derivations` computes edits from the shape and Spark applies them, so no text is
sent to Python. A typical conversation is shuffled once.

Long conversations are split into parts. Each part is solved for all pairs of states, the spans of
adjacent parts are composed in a tree reduction, and the minimum-cost path determines each part's
entry and goal states. The edits match those of a single search over the whole conversation.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quayside.llm import derivations
from quayside.llm.columns import WORD, text_or_empty
from quayside.llm.derivations import (
    ASSISTANT,
    END,
    OTHER,
    START,
    SYSTEM,
    UNUSABLE,
    USER,
    EditCosts,
)
from quayside.llm.tables import with_exclusive_prefix_sum
from quayside.operators.joins import join_summary, materialize_for_join
from quayside.storage import checkpointed

DEFECT_TYPES = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
VALID_ROLE_PAIRS = (SYSTEM + USER, USER + ASSISTANT, ASSISTANT + USER)

# Maximum turns and bytes per part. The byte limit excludes the part's last turn.
TURNS_PER_PART = 512
BYTES_PER_PART = 2**23

# Ties on turn number and role are broken by a text prefix of this length, then by digest.
PREFIX_LENGTH = 64

SPANS_SCHEMA = "array<struct<entry: string, route: string, cost: long>>"
REPAIR_SCHEMA = (
    "struct<cost: long, audit: string, turns: array<struct<was: int, role: string>>>"
)


def _map_distinct_values(derive: Callable, column: Column, return_type: str) -> Column:
    """Apply ``derive`` to each value, evaluating each distinct string once per batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def map_batch(values: pa.Array) -> pa.Array:
        if pa.types.is_nested(values.type):
            return pa.array(map(derive, values.to_pylist()), arrow_type)
        encoded = values.dictionary_encode()
        return pa.array(map(derive, encoded.dictionary.to_pylist()), arrow_type).take(
            encoded.indices
        )

    return map_batch(column)


def _role_code(turn: Column) -> Column:
    initial = F.substring(turn["role"], 1, 1)
    return F.when(initial.isin(SYSTEM, USER, ASSISTANT), initial).otherwise(OTHER)


def _detect_defect(turn: Column, position: Column) -> Column:
    is_duplicate = turn["is_known"] | (
        F.array_position("given.digest", turn["digest"]) <= position
    )
    return (
        F.when(~turn["text"].rlike(WORD), BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~turn["text"].rlike(SENTENCE_END_PATTERN), TRUNCATED)
    )


def _encode_turn(turn: Column, fault: Column) -> Column:
    role_codes = SYSTEM + USER + ASSISTANT + OTHER
    truncated_code = F.translate(_role_code(turn), role_codes, role_codes.upper())
    usable_code = F.when(fault.isNull(), _role_code(turn)).when(
        fault == TRUNCATED, truncated_code
    )
    return usable_code.otherwise(UNUSABLE)


def _collect_turns_by_part(turns: DataFrame) -> DataFrame:
    """Collect each part's sorted turns into ``given`` and add their ``faults`` and ``shape``."""
    turn = F.struct("turn", "role", "opening", "digest", "is_known", "text")
    return (
        turns.groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(turn)).alias("given"))
        .withColumn("faults", F.transform("given", _detect_defect))
        .withColumn(
            "shape", F.array_join(F.zip_with("given", "faults", _encode_turn), "")
        )
    )


def _with_repair_plan(
    parts: DataFrame, entry: Column, goal: Column, costs: EditCosts
) -> DataFrame:
    def plan_repair(task: str) -> tuple:
        return derivations.find_min_cost_repair(task[2:], task[0], task[1], costs)

    return parts.withColumn(
        "repair",
        _map_distinct_values(
            plan_repair, F.concat(entry, goal, "shape"), REPAIR_SCHEMA
        ),
    )


def _plan_single_part_repairs(turns: DataFrame, costs: EditCosts) -> DataFrame:
    """Plan repairs for conversations that fit in a single part."""
    single_part_turns = turns.withColumns(
        {"part": F.lit(0).cast("long"), "is_known": F.lit(False)}
    )
    parts = _collect_turns_by_part(single_part_turns).withColumn(
        "shape", F.concat("shape", F.lit(END))
    )
    return _with_repair_plan(parts, F.lit(START), F.lit(END), costs).withColumns(
        {
            "is_whole": F.lit(True),
            "first_turn": F.lit(0).cast("long"),
            "previous": F.lit(None),
        }
    )


def _split_into_parts(turns: DataFrame) -> DataFrame:
    """Assign each turn a ``part``, and set ``is_known`` if an earlier part has its role and text."""
    # The partition id breaks ties between duplicate rows, so any number of them can be split.
    order_by = ("turn", "role", "opening", "digest", "read_by")
    with_partition_id = turns.withColumn("read_by", F.spark_partition_id())
    assigned = with_exclusive_prefix_sum(
        with_partition_id, ["conv_id"], order_by, "weight", "before"
    )
    assigned = assigned.withColumn("part", F.expr(f"before div {BYTES_PER_PART}"))
    cross_part_duplicates = (
        assigned.groupBy("conv_id", "digest")
        .agg(F.min("part").alias("first"), F.max("part").alias("last"))
        .where(F.col("first") < F.col("last"))
    )
    joined = join_summary(
        assigned,
        materialize_for_join(cross_part_duplicates),
        ["conv_id", "digest"],
        "left",
    )
    return joined.withColumn(
        "is_known", F.coalesce(F.col("first") < F.col("part"), F.lit(False))
    )


def _resolve_boundary_states(
    shapes: DataFrame, fan_in: int, costs: EditCosts
) -> DataFrame:
    """Find each part's ``entry`` and ``goal`` states on its conversation's minimum-cost path."""

    def compose(segments: list) -> list:
        return derivations.compose_spans(
            [[derivations.Span(**s) for s in spans] for spans in segments]
        )

    spans = _map_distinct_values(
        lambda shape: derivations.compute_spans(shape, costs),
        F.col("shape"),
        SPANS_SCHEMA,
    )
    level = shapes.select("conv_id", "part", spans.alias("spans"))
    max_part = shapes.agg(F.max("part")).first()[0]
    while max_part:
        sorted_spans = F.sort_array(F.collect_list(F.struct("part", "spans")))["spans"]
        parent_part = F.expr(f"part div {fan_in}").alias("part")
        grouped = level.groupBy("conv_id", parent_part).agg(sorted_spans.alias("spans"))
        level = grouped.withColumn(
            "spans", _map_distinct_values(compose, F.col("spans"), SPANS_SCHEMA)
        )
        max_part //= fan_in
    return (
        level.select("conv_id", F.inline("spans"))
        .where(F.col("entry") == START)
        .withColumn("goal", F.split("route", ""))
        .withColumn("entry", F.slice(F.array_prepend("goal", START), 1, F.size("goal")))
        .select(
            "conv_id",
            F.posexplode(F.arrays_zip("entry", "goal")).alias("part", "states"),
        )
        .select("conv_id", F.col("part").cast("long"), "states.*")
    )


def _plan_multipart_repairs(
    turns: DataFrame, fan_in: int, costs: EditCosts
) -> DataFrame:
    """Split long conversations into parts and plan a repair for each part."""
    join_keys = ["conv_id", "part"]
    parts = checkpointed(_collect_turns_by_part(_split_into_parts(turns)))
    last_parts = parts.groupBy("conv_id").agg(
        F.max("part").alias("part"), F.lit(END).alias("end")
    )
    shapes = join_summary(
        parts.select(*join_keys, "shape"),
        materialize_for_join(last_parts),
        join_keys,
        "left",
    )
    shapes = shapes.select(*join_keys, F.concat_ws("", "shape", "end").alias("shape"))

    with_states = join_summary(
        shapes,
        materialize_for_join(_resolve_boundary_states(shapes, fan_in, costs)),
        join_keys,
    )
    repairs = checkpointed(
        _with_repair_plan(with_states, F.col("entry"), F.col("goal"), costs)
    )
    with_sizes = repairs.select(
        *join_keys, "repair", F.size("repair.turns").alias("size")
    )
    with_offsets = with_exclusive_prefix_sum(
        with_sizes, ["conv_id"], ["part"], "size", "first_turn"
    )

    last_turn = F.element_at("given", -1).withField("text", F.lit("")).alias("previous")
    previous_turns = parts.select(
        "conv_id", (F.col("part") + 1).alias("part"), last_turn
    )
    plans = materialize_for_join(
        join_summary(with_offsets, previous_turns, join_keys, "left")
    )
    return join_summary(parts, plans, join_keys).withColumn("is_whole", F.lit(False))


def _apply_repairs(parts: DataFrame) -> DataFrame:
    """Apply each part's ``repair`` plan and count the defects in its original turns."""

    def apply_edit(turn: Column) -> Column:
        original = F.get("given", turn["was"])
        role = F.coalesce(turn["role"], original["role"])
        text = F.coalesce(original["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    def sum_over_adjacent_turns(count_fn: Callable[[Column, Column], Column]) -> Column:
        def compare_with_previous(turn: Column, position: Column) -> Column:
            previous = F.coalesce(F.get("given", position - 1), "previous")
            return F.when(previous.isNotNull(), count_fn(previous, turn)).otherwise(0)

        return F.aggregate(
            F.transform("given", compare_with_previous),
            F.lit(0).cast("long"),
            F.try_add,
        )

    def count_missing_turns(previous: Column, turn: Column) -> Column:
        missing = F.try_subtract(
            F.try_subtract(turn["turn"], F.lit(1)), previous["turn"]
        )
        return F.when(turn["turn"] > previous["turn"], missing).otherwise(0)

    def is_illegal_transition(previous: Column, turn: Column) -> Column:
        return (
            ~F.concat(_role_code(previous), _role_code(turn)).isin(*VALID_ROLE_PAIRS)
        ).cast("long")

    def count_defects(defect_type: str) -> Column:
        return (
            F.size(F.filter("faults", lambda fault: fault == defect_type))
            .cast("long")
            .alias(defect_type)
        )

    return parts.select(
        "conv_id",
        "part",
        "is_whole",
        "first_turn",
        F.transform("repair.turns", apply_edit).alias("turns"),
        sum_over_adjacent_turns(count_missing_turns).alias("gaps"),
        *map(count_defects, DEFECT_TYPES),
        sum_over_adjacent_turns(is_illegal_transition).alias("illegal"),
        "repair.cost",
        "repair.audit",
    )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair the conversations in ``turns`` (``conv_id, turn, role, text``).

    A valid conversation is either empty or has an optional system turn followed by user/assistant
    pairs. Roles are identified by their first letter. A turn can be kept (K), reassigned to user or
    assistant (R) or deleted (D), and an empty turn can be inserted (I). Each turn is classified by
    its first matching defect: ``blank`` if it contains only ASCII whitespace, ``duplicate`` if an
    earlier turn has the same role and text, and ``truncated`` unless it ends in ``.``, ``!`` or
    ``?``. Blank and duplicate turns are always deleted. Ties between minimum-cost repairs are
    broken by the lexicographically smallest ``audit``, the sequence of edit codes.

    Returns one row per conversation and ``part``, with the repaired ``turns`` (``role, text``) and
    the new number of the first turn. ``is_whole`` is true for conversations short enough to need no
    splitting. In addition to ``cost``, ``audit`` and the defect counts, ``gaps`` counts missing
    turn numbers (null on long overflow) and ``illegal`` counts invalid role transitions between
    adjacent turns.

    Turns are ordered by number, role, text prefix and digest, nulls first. Repeated rows count as
    duplicates, null text is treated as empty, a null role is treated as unrecognized, and rows with
    a null id form one conversation. Texts are read in full regardless of length, other columns are
    ignored, and empty input produces empty output.
    """
    if min(costs) < 0 or not costs.insert or part_turns < 2:
        raise ValueError(
            "No cost may be negative, inserting must cost, and parts need two turns."
        )
    text = text_or_empty()
    role_and_text = F.concat(F.coalesce(F.md5("role"), F.lit("-")), text)
    # Turn weights are capped at the part size, so a conversation's part numbers are contiguous.
    weight = F.greatest(F.octet_length(text), F.lit(-(-BYTES_PER_PART // part_turns)))
    prepared = turns.select(
        "conv_id",
        F.col("turn").cast("long"),
        "role",
        text.alias("text"),
        F.substring(text, 1, PREFIX_LENGTH).alias("opening"),
        F.unhex(F.md5(role_and_text)).alias("digest"),
        F.least(weight, F.lit(BYTES_PER_PART)).alias("weight"),
    )
    conv_weights = prepared.groupBy("conv_id").agg(F.sum("weight").alias("weight"))
    long_conv_ids = materialize_for_join(
        conv_weights.where(F.col("weight") > BYTES_PER_PART).select("conv_id")
    )
    if long_conv_ids.isEmpty():
        return _apply_repairs(_plan_single_part_repairs(prepared, costs))
    single_part_plans = _plan_single_part_repairs(
        join_summary(prepared, long_conv_ids, ["conv_id"], "anti"), costs
    )
    multipart_plans = _plan_multipart_repairs(
        join_summary(prepared, long_conv_ids, ["conv_id"], "semi"), part_turns, costs
    )
    return _apply_repairs(single_part_plans).unionByName(
        _apply_repairs(multipart_plans)
    )


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode :func:`repair_conversations` output to ``conv_id, turn, role, text``, numbered from 0."""
    turns = parts.select(
        "conv_id", "first_turn", F.posexplode("turns").alias("at", "said")
    )
    return turns.select(
        "conv_id", (F.col("first_turn") + F.col("at")).alias("turn"), "said.*"
    )


def repair_report(parts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the counts, the ``audit`` and any ``extra_aggs`` per conversation."""
    audits = F.sort_array(F.collect_list(F.struct("part", "audit")))["audit"]
    totals = (
        F.when(F.every(F.isnotnull(name)), F.try_sum(name)).alias(name)
        for name in COUNT_COLUMNS
    )
    return parts.groupBy("conv_id").agg(
        *totals, F.array_join(audits, "").alias("audit"), *extra_aggs
    )

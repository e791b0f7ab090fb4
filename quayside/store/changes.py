"""Summarize each version of the fact table and its changes from the previous version."""

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from quayside.operators.joins import broadcast_if_small, join_summary
from quayside.schemas import MONTHLY_FACT_SCHEMA, TEXT, TOTAL_TYPE, nullable_struct
from quayside.sources.tables import create_local_table
from quayside.storage import checkpointed
from quayside.store.versions import (
    REFRESH,
    RESTATED_ROW_SCHEMA,
    FactStore,
    Piece,
    Version,
)

GROUP_KEYS = ("trade_year", "direction", "category")

PIECE_CHANGES_SCHEMA = nullable_struct(
    segment=TEXT,
    trade_year=IntegerType(),
    moved_in=IntegerType(),
    is_leaving=IntegerType(),
)
COMMIT_LOG_SCHEMA = nullable_struct(
    fact_version=IntegerType(),
    step=TEXT,
    label=TEXT,
    committed_at=TEXT,
    row_count=LongType(),
)


class PieceChange(NamedTuple):
    """The addition or removal of a piece in version ``moved_in``."""

    piece: Piece
    moved_in: int
    is_leaving: int


def read_commit_log(store: FactStore) -> DataFrame:
    """Return each version's step, commit time and row count, reading only the commit markers."""
    commits = [
        (
            v.number,
            v.step,
            v.label,
            v.committed_at,
            sum(piece.rows for piece in v.pieces),
        )
        for v in store.history()
    ]
    return create_local_table(store.spark, commits, COMMIT_LOG_SCHEMA)


def _list_piece_changes(history: list[Version]) -> list[PieceChange]:
    return [
        PieceChange(piece, current.number, int(piece in previous.pieces))
        for previous, current in pairwise([Version(), *history])
        for piece in {*previous.pieces} ^ {*current.pieces}
    ]


def _join_piece_changes(df: DataFrame, changes: Iterable[PieceChange]) -> DataFrame:
    change_rows = [
        (change.piece.segment, change.piece.year, *change[1:]) for change in changes
    ]
    changes_df = broadcast_if_small(
        create_local_table(df.sparkSession, change_rows, PIECE_CHANGES_SCHEMA)
    )
    return join_summary(df, changes_df, ["segment", "trade_year"])


def read_changed_pieces(
    history: list[Version], read_pieces: Callable[[Collection[Piece]], DataFrame]
) -> DataFrame:
    """Return each piece's ``read_pieces`` output once per version that added or removed it.

    ``moved_in`` is the version number, and ``is_leaving`` is 0 for an addition or 1 for a removal.
    """
    df = read_pieces({piece for version in history for piece in version.pieces})
    return _join_piece_changes(df, _list_piece_changes(history))


def _classify_rewrites(
    history: list[Version],
) -> tuple[list[PieceChange], list[PieceChange]]:
    """Split rewrites by how their unchanged rows are found: ``former_copies`` or row comparison.

    A restated piece's counts cover its year if it replaces, or is replaced by, exactly its source
    pieces. A year with only additions or only removals needs no comparison.
    """
    changes_by_version_year = defaultdict(list)
    changes_to_count = []
    changes_to_compare = []
    for change in _list_piece_changes(history):
        changes_by_version_year[change.moved_in, change.piece.year].append(change)

    def is_swapped_with_source(change: PieceChange, changes: list[PieceChange]) -> bool:
        if not (source_version := change.piece.restated_from):
            return False
        source_pieces = {
            piece
            for piece in history[source_version - 1].pieces
            if piece.year == change.piece.year
        }
        return source_pieces == {
            other.piece for other in changes if other.is_leaving != change.is_leaving
        }

    for (version_number, _), changes in changes_by_version_year.items():
        change_type_counts = Counter(change.is_leaving for change in changes)
        if history[version_number - 1].step == REFRESH or len(change_type_counts) < 2:
            continue
        candidates = (
            change for change in changes if change_type_counts[change.is_leaving] == 1
        )
        if restated := next(
            (
                change
                for change in candidates
                if is_swapped_with_source(change, changes)
            ),
            None,
        ):
            changes_to_count.append(restated)
        else:
            changes_to_compare += changes
    return changes_to_count, changes_to_compare


def _aggregate_piece_totals(store: FactStore, pieces: Collection[Piece]) -> DataFrame:
    """Aggregate row counts and value per piece and group.

    ``former`` and ``kept`` count the unchanged rows before and after restatement, respectively.
    """
    return (
        store.rows_of(pieces, RESTATED_ROW_SCHEMA)
        .groupBy("segment", *GROUP_KEYS)
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.zeroifnull("value_kusd")).alias("value"),
            F.count_if(F.col("former_copies") > 0).alias("kept"),
            F.sum("former_copies").alias("former"),
        )
    )


def _subtract_unchanged_rows(
    df: DataFrame, added: Column, removed: Column
) -> DataFrame:
    """Return negative deltas that exclude unchanged rows from the added and removed counts."""
    adjustments = (-added).alias("added_rows"), (-removed).alias("removed_rows")
    return df.select("moved_in", *GROUP_KEYS, *adjustments)


def _subtract_unchanged_by_counts(
    totals_df: DataFrame, changes: list[PieceChange]
) -> DataFrame:
    is_removal = F.col("is_leaving") == 1
    kept_count = F.col("kept")
    former_count = F.col("former")
    added = F.when(is_removal, former_count).otherwise(kept_count)
    return _subtract_unchanged_rows(
        _join_piece_changes(totals_df, changes),
        added,
        kept_count + former_count - added,
    )


def _subtract_unchanged_by_comparison(
    store: FactStore, changes: list[PieceChange]
) -> DataFrame:
    added, removed = F.col("came"), F.col("went")
    row_counts_df = (
        _join_piece_changes(
            store.rows_of({change.piece for change in changes}), changes
        )
        .groupBy("moved_in", *MONTHLY_FACT_SCHEMA.names)
        .agg(
            F.sum(1 - F.col("is_leaving")).alias("came"),
            F.sum("is_leaving").alias("went"),
        )
    )
    return _subtract_unchanged_rows(
        row_counts_df.filter((added > 0) & (removed > 0)), added, removed
    )


def summarize_version_changes(store: FactStore) -> DataFrame:
    """Return row count, value and rows added and removed per version, year, direction and category.

    A relabelled row counts as one removal and one addition. Each piece is aggregated once, however
    many versions share it: it contributes a delta when added or removed, and totals are running
    sums of those deltas. A refresh preserves every row and a restatement records its unchanged row
    counts, so fact rows are shuffled only to compare other rewrites, such as a load that overwrites
    an earlier one.
    """
    history = store.history()
    totals_df = checkpointed(
        _aggregate_piece_totals(store, {piece for v in history for piece in v.pieces})
    )
    is_refresh = F.col("moved_in").isin(
        [v.number for v in history if v.step == REFRESH]
    )
    row_count = F.col("rows")
    sign = 1 - 2 * F.col("is_leaving")
    removed = F.when(is_refresh, 0).otherwise(row_count * F.col("is_leaving"))
    deltas_df = _join_piece_changes(totals_df, _list_piece_changes(history)).select(
        "moved_in",
        *GROUP_KEYS,
        (sign * row_count).alias("rows"),
        (sign * F.col("value")).alias("value"),
        (sign * row_count + removed).alias("added_rows"),
        removed.alias("removed_rows"),
    )
    changes_to_count, changes_to_compare = _classify_rewrites(history)
    for adjustments_df in _subtract_unchanged_by_counts(
        totals_df, changes_to_count
    ), _subtract_unchanged_by_comparison(store, changes_to_compare):
        deltas_df = deltas_df.unionByName(adjustments_df, allowMissingColumns=True)

    is_same_version = (F.col("moved_in") == F.col("fact_version")).cast("int")
    return (
        deltas_df.withColumn(
            "fact_version", F.explode(F.sequence("moved_in", F.lit(len(history))))
        )
        .groupBy("fact_version", *GROUP_KEYS)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("value").cast(TOTAL_TYPE).alias("value_kusd"),
            *(
                F.sum(is_same_version * F.col(name)).alias(name)
                for name in ("added_rows", "removed_rows")
            ),
        )
        .filter((F.col("row_count") > 0) | (F.col("removed_rows") > 0))
    )

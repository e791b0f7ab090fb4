"""Incremental merge into the stored fact, with a cost that scales with new rows, not history.

Each month of each piece has a Bloom filter of its row hashes, so stored rows are read only for
months where an incoming row matches a filter. Once a year has too many pieces, the small ones are
compacted into the new piece, so readers open few files regardless of the number of batches.
"""

from collections import Counter
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType

from quayside.operators import bloom
from quayside.operators.joins import fits_broadcast, join_summary, materialize_for_join
from quayside.schemas import MONTHLY_FACT_SCHEMA, TEXT, nullable_struct
from quayside.sinks.tables import rebalance_by
from quayside.sources.tables import create_local_table
from quayside.storage import checkpointed
from quayside.store.versions import REFRESH, FactStore, Piece, Version

# Maximum number of pieces per year in a version.
MAX_PIECES = 8

BLOOM_FILTER_SIZES_SCHEMA = nullable_struct(
    segment=TEXT, trade_year=IntegerType(), trade_date=DateType(), blocks=LongType()
)
BLOOM_FILTER_KEYS = BLOOM_FILTER_SIZES_SCHEMA.names[:-1]


def _with_row_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("digest", F.xxhash64(*MONTHLY_FACT_SCHEMA.names))


def _get_bloom_filter_sizes(store: FactStore, pieces: Iterable[Piece]) -> DataFrame:
    """Return one row per Bloom filter, so at most ``MAX_PIECES`` rows per calendar month."""
    row_counts = Counter()
    for piece in pieces:
        for count in piece.counts:
            row_counts[piece.segment, piece.year, count.month] += count.rows
    sizes = [(*key, bloom.required_blocks(count)) for key, count in row_counts.items()]
    return F.broadcast(
        create_local_table(store.spark, sizes, BLOOM_FILTER_SIZES_SCHEMA)
    )


def _load_or_build_bloom_filters(
    store: FactStore, pieces: Collection[Piece]
) -> DataFrame:
    """Return the Bloom filters for ``pieces``, building any that are not stored yet."""

    def build_filters(rows: DataFrame) -> DataFrame:
        sized = join_summary(
            _with_row_hash(rows),
            _get_bloom_filter_sizes(store, pieces),
            BLOOM_FILTER_KEYS,
        )
        return bloom.build_filters(sized, BLOOM_FILTER_KEYS).sortWithinPartitions(
            *BLOOM_FILTER_KEYS
        )

    return store.derived("filters", pieces, build_filters)


def _prefilter_by_hash(stored: DataFrame, hashes: DataFrame) -> DataFrame:
    """Filter ``stored`` at scan time to rows matching ``hashes``. May include false positives."""
    if fits_broadcast(hashes):
        return materialize_for_join(stored.join(F.broadcast(hashes), "digest", "semi"))
    return bloom.bloom_prefilter(stored, hashes)


def find_new_rows(store: FactStore, version: Version, rows: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` that are not in ``version``, using null-safe equality."""
    rows = checkpointed(_with_row_hash(rows.to(MONTHLY_FACT_SCHEMA).distinct()))
    month_keys = BLOOM_FILTER_KEYS[1:]
    years = {year for year, in rows.select("trade_year").distinct().collect()}
    filters = _load_or_build_bloom_filters(store, version.pieces)
    filters = filters.filter(F.col("trade_year").isin(*years) | F.isnull("trade_year"))
    probes = join_summary(
        rows.select(*month_keys, "digest"),
        _get_bloom_filter_sizes(store, version.pieces),
        month_keys,
    )
    hits = checkpointed(bloom.probe_filters(probes, filters, BLOOM_FILTER_KEYS))

    candidates = hits.select(*BLOOM_FILTER_KEYS).distinct().collect()
    if not candidates:
        return rows.drop("digest")
    piece_keys = {(hit.segment, hit.trade_year) for hit in candidates}
    stored = store.rows_of(piece for piece in version.pieces if piece[:2] in piece_keys)
    in_months = F.col("trade_date").isin(*{hit.trade_date for hit in candidates})
    stored = _with_row_hash(stored.filter(in_months | F.isnull("trade_date")))
    existing = _prefilter_by_hash(stored.select(rows.columns), hits.select("digest"))
    # The hash is the first join key, so a sort-merge join can compare on a single number.
    columns_match = (
        rows[name].eqNullSafe(existing[name]) for name in MONTHLY_FACT_SCHEMA.names
    )
    new_rows = rows.join(
        existing, [rows["digest"] == existing["digest"], *columns_match], "anti"
    )
    return new_rows.drop("digest")


def select_pieces_to_compact(
    pieces: Collection[Piece], new_row_count: int
) -> list[Piece]:
    """Select which of a year's ``pieces`` to compact with its new rows; none below ``MAX_PIECES``.

    Select the smallest piece, then each further piece no larger than the total to write so far.
    A large piece is therefore rewritten only once the year has grown by that piece's size.
    """
    to_compact, total_rows = [], new_row_count
    if len(pieces) >= MAX_PIECES:
        for piece in sorted(pieces, key=lambda piece: piece.rows):
            if len(pieces) - len(to_compact) < MAX_PIECES and piece.rows > total_rows:
                break
            to_compact.append(piece)
            total_rows += piece.rows
    return to_compact


def extended(
    store: FactStore, pieces: Collection[Piece], new_rows: DataFrame
) -> Collection[Piece]:
    """Write ``new_rows``, compacting ``pieces`` as needed, and return the pieces holding both.

    ``new_rows`` must have an ``added_in`` column. It is read twice, so it should be checkpointed.
    """
    counts_by_year = dict(new_rows.groupBy("trade_year").count().collect())
    if not counts_by_year:
        return pieces

    to_compact = set()
    for year, count in counts_by_year.items():
        to_compact.update(
            select_pieces_to_compact([p for p in pieces if p.year == year], count)
        )
    combined = new_rows.unionByName(store.rows_of(to_compact).drop("segment"))
    new_pieces = store.write_segment(rebalance_by(combined, "trade_year"))
    _load_or_build_bloom_filters(store, new_pieces)
    return (*(piece for piece in pieces if piece not in to_compact), *new_pieces)


def merge_rows(store: FactStore, rows: DataFrame, label: str | None = None) -> Version:
    """Insert the distinct ``rows`` that are not stored yet and return the version containing them.

    If no row is new, return the latest version, so replays are idempotent. A step with a ``label``
    always gets its own version. If a concurrent refresh commits first, the new rows are merged into
    its version, so rows common to both are stored once.
    """
    base = store.latest()
    new_rows = checkpointed(find_new_rows(store, base, rows))

    def append_rows(version: Version, added: DataFrame) -> Collection[Piece]:
        versioned_rows = added.withColumn("added_in", F.lit(version.number + 1))
        return extended(store, version.pieces, versioned_rows)

    def resolve_conflict(
        _pieces: Collection[Piece], _base: Version, latest: Version
    ) -> Collection[Piece]:
        return append_rows(latest, checkpointed(find_new_rows(store, latest, new_rows)))

    return store.commit_in_turn(
        base, REFRESH, append_rows(base, new_rows), resolve_conflict, label
    )

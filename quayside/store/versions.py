"""Versioned storage for the monthly fact. Each version is published by a single commit marker.

Every write creates a new segment, ``monthly_trade/rows/segment=<name>``: an immutable, sorted
Parquet table partitioned by year. A piece is one year partition of a segment. The commit marker
``monthly_trade/versions/<number>.json`` lists a version's pieces and is written only once they are
complete. Readers therefore see only complete versions, earlier versions stay readable, and an
interrupted write leaves only unreferenced files. Restoring an earlier version writes a new marker
without copying data.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from quayside import storage
from quayside.operators.filters import (
    TRADED_MONTH_KEYS,
    mark_partitioned_by_year,
    register_last_months,
    register_traded_months,
)
from quayside.schemas import MONTHLY_FACT_SCHEMA, TEXT, nullable_struct
from quayside.sinks.tables import overwrite_table
from quayside.sources.tables import create_local_table

FACT_NAME = "monthly_trade"
FACT_SORT_COLUMNS = ("trade_date", "direction", "hs6", "country")

# Stored rows also record the version that added their figure.
STORED_ROW_SCHEMA = StructType(
    [*MONTHLY_FACT_SCHEMA, *nullable_struct(added_in=IntegerType())]
)

# Restated rows also record how many identical rows existed in the version that was restated.
RESTATED_ROW_SCHEMA = StructType(
    [*STORED_ROW_SCHEMA, *nullable_struct(former_copies=LongType())]
)

# Each piece has a sidecar table of the months in which each of its products was traded.
STORED_MONTH_SCHEMA = StructType(
    [MONTHLY_FACT_SCHEMA[name] for name in ("trade_year", *TRADED_MONTH_KEYS)]
)

# The steps that create a version. Only a refresh keeps all rows of the previous version.
LOAD = "load"
REFRESH = "refresh"
RESTATE = "restate"
RESTORE = "restore"

# Spark's partition directory value for a null year.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MonthCount(NamedTuple):
    month: date | None
    direction: str | None
    rows: int


class Piece(NamedTuple):
    """One year partition of a segment, with row counts per month and direction.

    If ``restated_from`` is set, it is the source version number and rows have ``former_copies``.
    """

    segment: str
    year: int | None
    counts: tuple[MonthCount, ...]
    restated_from: int | None = None

    @property
    def rows(self) -> int:
        return sum(count.rows for count in self.counts)

    @property
    def folder(self) -> str:
        year = NULL_PARTITION if self.year is None else self.year
        return f"segment={self.segment}/trade_year={year}"


@dataclass(frozen=True)
class Version:
    """The metadata in a commit marker. Number 0 represents a fact with no version yet.

    ``loaded_in`` is the version number of the last load, and ``rewritten_in`` that of the last
    non-refresh step. ``is_restated`` indicates whether the rows were restated after their load. A
    job can set ``label`` to detect after a restart that the step already completed.
    """

    number: int = 0
    step: str | None = None
    label: str | None = None
    committed_at: str | None = None
    loaded_in: int = 0
    rewritten_in: int = 0
    is_restated: bool = False
    pieces: tuple[Piece, ...] = ()

    @property
    def name(self) -> str:
        """An identifier that stays unique even if a recreated fact reuses the version number."""
        return f"{self.number} {self.committed_at}"

    def last_months(self) -> dict[str | None, date]:
        """Return the latest date for each direction."""
        dated = (
            count for piece in self.pieces for count in piece.counts if count.month
        )
        return {
            count.direction: count.month
            for count in sorted(dated, key=lambda c: c.month)
        }

    def years_follow_dates(self) -> bool:
        return all(
            c.month and c.month.year == p.year for p in self.pieces for c in p.counts
        )


ConflictResolver = Callable[[Collection[Piece], Version, Version], Collection[Piece]]


def repartition_by_fact_order(rows: DataFrame) -> DataFrame:
    """Range-partition ``rows`` by the fact's sort order, so identical rows share a partition.

    Nearly all fact rows are distinct, so aggregating before the shuffle would only waste memory.
    Range-partitioned files hold few months each, so a month's filters and sums are aggregated in
    few tasks. Including the amount columns lets Spark split skewed keys.
    """
    keys = (*FACT_SORT_COLUMNS, "value_kusd", "net_weight_mt")
    return rows.repartitionByRange(*map(F.asc_nulls_last, keys))


def deduplicate_fact(fact: DataFrame) -> DataFrame:
    """Deduplicate and partition ``fact`` for storage. Sampling the ranges costs an extra scan."""
    return repartition_by_fact_order(fact.select(MONTHLY_FACT_SCHEMA.names)).distinct()


def _generate_unique_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _parse_commit_marker(text: str) -> Version:
    def parse_count(
        month: str | None, direction: str | None, row_count: int
    ) -> MonthCount:
        return MonthCount(month and date.fromisoformat(month), direction, row_count)

    fields = json.loads(text)
    pieces = tuple(
        Piece(
            segment,
            year,
            tuple(parse_count(*entry) for entry in counts),
            *restated_from,
        )
        for segment, year, counts, *restated_from in fields.pop("pieces")
    )
    return Version(**fields, pieces=pieces)


class FactStore:
    """Versioned store for the fact in ``folder``. Supports concurrent readers and writers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.root = f"{folder}/{FACT_NAME}"

    def _marker(self, number: int) -> str:
        return f"{self.root}/versions/{number}.json"

    def version(self, number: int) -> Version:
        if not storage.exists(self.spark, self._marker(number)):
            raise FileNotFoundError(
                f"The fact in {self.folder} has no version {number}."
            )
        return _parse_commit_marker(
            storage.read_text_file(self.spark, self._marker(number))
        )

    def latest(self) -> Version:
        """Return the latest version. Numbers have no gaps, so exponential search avoids a listing."""
        number, stride = 0, 1
        while stride:
            exists = storage.exists(self.spark, self._marker(number + stride))
            number, stride = (
                (number + stride, stride * 2) if exists else (number, stride // 2)
            )
        return self.version(number) if number else Version()

    def history(self) -> list[Version]:
        return [self.version(number) for number in range(1, self.latest().number + 1)]

    def _scan(
        self, table: str, folders: Iterable[str], schema: StructType
    ) -> DataFrame:
        base_path = f"{self.root}/{table}"
        if not (paths := [f"{base_path}/{folder}" for folder in folders]):
            return create_local_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*paths).select(schema.names)

    def rows_of(
        self, pieces: Iterable[Piece], schema: StructType = STORED_ROW_SCHEMA
    ) -> DataFrame:
        """Read the fact rows in ``pieces``, including the ``added_in`` and ``segment`` columns."""
        folders = [piece.folder for piece in pieces]
        return self._scan(
            "rows", folders, StructType([*schema, *nullable_struct(segment=TEXT)])
        )

    def read(self, version: Version) -> DataFrame:
        """Read the fact as of ``version``.

        The result carries metadata on its latest months and each product's traded months. If every
        row is in the partition for its date's year, date filters prune the other years.
        """
        fact = self.rows_of(version.pieces)
        last_months = version.last_months()
        if last_months and version.years_follow_dates():
            fact = mark_partitioned_by_year(fact, max(last_months.values()).year)
        fact = register_last_months(fact.select(MONTHLY_FACT_SCHEMA.names), last_months)
        folders = [piece.folder for piece in version.pieces]
        return register_traded_months(
            fact, partial(self._scan, "months", folders, STORED_MONTH_SCHEMA)
        )

    def rows_added(self, earlier: Version, later: Version) -> DataFrame:
        """Return the stored rows added by refreshes, reading only pieces newer than ``earlier``."""
        if 0 < earlier.number < later.rewritten_in:
            raise ValueError(
                f"The fact in {self.folder} was rewritten after version {earlier.number}, "
                "so it has to be read from the start."
            )
        written = self.rows_of({*later.pieces} - {*earlier.pieces})
        return written.filter(F.col("added_in") > earlier.number)

    def added_between(self, earlier: Version, later: Version) -> DataFrame:
        """Return :meth:`rows_added` with only the fact columns."""
        return self.rows_added(earlier, later).select(MONTHLY_FACT_SCHEMA.names)

    def derived(
        self,
        table: str,
        pieces: Collection[Piece],
        derive: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``derive`` to the rows in ``pieces``, materializing it once per piece in ``table``.

        ``derive`` must return rows for every piece, with ``segment`` and ``trade_year`` columns.
        Missing pieces are built together in a new folder, then a pointer file per piece records
        that folder. Files being read are never replaced, and if two jobs build the same piece, the
        first writer wins.
        """
        base_path = f"{self.root}/{table}"
        pointer_paths = {piece: f"{base_path}/built/{piece.folder}" for piece in pieces}
        builds = {
            piece: storage.read_text_file(self.spark, path)
            for piece, path in pointer_paths.items()
        }
        if missing := [piece for piece in builds if not builds[piece]]:
            build = f"build={_generate_unique_name()}"
            rows = derive(self.rows_of(missing))
            rows.write.parquet(
                f"{base_path}/{build}", partitionBy=["segment", "trade_year"]
            )
            for piece in missing:
                builds[piece] = build
                with suppress(FileExistsError):
                    storage.create_text_file_atomically(
                        self.spark, pointer_paths[piece], build
                    )
        folders = [f"{build}/{piece.folder}" for piece, build in builds.items()]
        return self._scan(table, folders, derive(self.rows_of([])).schema)

    def write_segment(
        self, rows: DataFrame, restated_from: int | None = None
    ) -> tuple[Piece, ...]:
        """Write ``rows``, including ``added_in``, to a segment that is invisible until committed.

        There are few years, so each task sorts and writes one file per year without a shuffle.
        The number of counts collected to the driver is bounded by the calendar.
        """
        segment = _generate_unique_name()
        schema = RESTATED_ROW_SCHEMA if restated_from else STORED_ROW_SCHEMA
        path = f"{self.root}/rows/segment={segment}"
        sort_keys = ("trade_year", *map(F.asc_nulls_last, FACT_SORT_COLUMNS))
        rows.to(schema).sortWithinPartitions(*sort_keys).write.parquet(
            path, partitionBy=sort_keys[0]
        )

        written = self.spark.read.schema(STORED_ROW_SCHEMA).parquet(path)
        months = written.groupBy(STORED_MONTH_SCHEMA.names).count()
        months = overwrite_table(
            months, f"{self.root}/months/segment={segment}", ["trade_year"]
        )
        counts = defaultdict(list)
        for year, *count in (
            months.groupBy("trade_year", *FACT_SORT_COLUMNS[:2]).sum("count").collect()
        ):
            counts[year].append(MonthCount(*count))
        return tuple(
            Piece(segment, year, tuple(counts[year]), restated_from) for year in counts
        )

    def _publish(self, version: Version) -> Version:
        version = replace(version, committed_at=datetime.now(UTC).isoformat())
        text = json.dumps(asdict(version), default=str)
        storage.create_text_file_atomically(
            self.spark, self._marker(version.number), text
        )
        return version

    def commit(
        self,
        base: Version,
        step: str,
        pieces: Iterable[Piece],
        label: str | None = None,
    ) -> Version:
        """Commit ``pieces`` as the version after ``base``. Fails if another job committed first."""
        number = base.number + 1
        version = Version(
            number=number,
            step=step,
            label=label,
            loaded_in=number if step == LOAD else base.loaded_in,
            rewritten_in=base.rewritten_in if step == REFRESH else number,
            is_restated=base.is_restated if step == REFRESH else step == RESTATE,
            pieces=tuple(pieces),
        )
        return self._publish(version)

    def commit_in_turn(
        self,
        base: Version,
        step: str,
        pieces: Collection[Piece],
        resolve_conflict: ConflictResolver,
        label: str | None = None,
    ) -> Version:
        """Commit ``pieces`` built from ``base``, retrying on conflicts with concurrent refreshes.

        ``resolve_conflict(pieces, base, latest)`` returns the pieces to commit after ``latest``
        instead. If a concurrent job has rewritten the fact, the changes are incompatible and the
        commit fails. A refresh without a ``label`` creates no version if it has nothing to add.
        """
        while label or step != REFRESH or {*pieces} != {*base.pieces}:
            try:
                return self.commit(base, step, pieces, label)
            except FileExistsError:
                latest = self.latest()
                if not latest.rewritten_in <= base.number < latest.number:
                    raise
            pieces = resolve_conflict(pieces, base, latest)
            base = latest
        return base

    def restore(self, number: int) -> Version:
        """Restore version ``number`` as a new version, unless the latest has the same pieces.

        This is a metadata-only operation, and the intermediate versions stay readable.
        """
        base, target = self.latest(), self.version(number)
        if target.pieces == base.pieces:
            return base
        for piece in target.pieces:
            if not storage.exists(self.spark, f"{self.root}/rows/{piece.folder}"):
                raise FileNotFoundError(
                    f"Version {number} needs {piece.folder}, which is gone."
                )
        overrides = {"number": base.number + 1, "rewritten_in": base.number + 1}
        return self._publish(
            replace(target, **overrides, step=RESTORE, label=f"version {number}")
        )

    def load(self, fact: DataFrame, label: str | None = None) -> Version:
        """Commit ``fact`` as the next version, replacing all existing rows."""
        base = self.latest()
        pieces = self.write_segment(fact.withColumn("added_in", F.lit(base.number + 1)))
        return self.commit(base, LOAD, pieces, label)

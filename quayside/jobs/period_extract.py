"""Export a requested date range from the stored fact table as CSV extracts."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.defaults import EXPORT, IMPORT
from quayside.fact_store import load_fact
from quayside.operators.filters import between_months
from quayside.operators.lookups import keep_tracked
from quayside.sinks.csv_files import write_csv
from quayside.sinks.tables import write_concurrently
from quayside.sources.tables import read_lookup

log = logging.getLogger(__name__)

DEFAULT_MONTHS = 24
COLUMNS = ("trade_date", "direction", "hs6", "country", "value_kusd", "net_weight_mt")


def _resolve_month(year_month: str | None, as_of: date, months_back: int) -> date:
    """Parse a ``YYYYMM`` month, defaulting to ``months_back`` months before ``as_of``."""
    if year_month is not None:
        return datetime.strptime(year_month, "%Y%m").date()
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months_back, 12)
    return date(year, month + 1, 1)


def run_period_extract(
    spark: SparkSession,
    fact_folder: str,
    lookups: str,
    output: str,
    start: str | None = None,
    end: str | None = None,
    directions: Sequence[str] = (IMPORT, EXPORT),
    as_of: date | None = None,
) -> DataFrame:
    """Write the tracked products' rows from ``start`` through ``end``, one extract per direction.

    Months use the ``YYYYMM`` format. The default range is the 24 months before the month of
    ``as_of``, which defaults to today. Completed extracts are not rewritten. Returns the requested
    rows with their extract name.
    """
    as_of = as_of or date.today()
    start_month = _resolve_month(start, as_of, DEFAULT_MONTHS)
    end_month = _resolve_month(end, as_of, 1)
    if start_month > end_month:
        raise ValueError(
            f"The range starts in {start_month:%Y-%m}, after its end in {end_month:%Y-%m}."
        )
    name_template = f"customs_%s_{start_month:%Y%m}_{end_month:%Y%m}.csv"

    in_range = between_months(load_fact(spark, fact_folder), start_month, end_month)
    requested = in_range.filter(F.col("direction").isin(*directions)).select(*COLUMNS)
    rows = keep_tracked(requested, read_lookup(spark, lookups, "product_groups"))

    def write_extract(direction: str) -> None:
        path = f"{output}/{name_template % direction}"
        if storage.is_complete(spark, path):
            log.info("%s exists already and is kept.", path)
        else:
            write_csv(rows.filter(F.col("direction") == direction), path)

    write_concurrently(
        spark, [partial(write_extract, direction) for direction in set(directions)]
    )
    return rows.select(
        F.format_string(name_template, "direction").alias("extract_name"), *COLUMNS
    )

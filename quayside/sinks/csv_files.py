"""Spreadsheet-compatible CSV files that round-trip without data loss."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import storage
from quayside.operators.ordering import sort_with_tiebreakers

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# CSV files with quoted line breaks are not splittable on read, so cap the size of each file.
ROWS_PER_FILE = 1_000_000

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    rows: DataFrame, path: str, order_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    """Overwrite the directory ``path`` with UTF-8 CSV files, each with a BOM and a header.

    With ``order_by``, rows are sorted ascending, nulls last, across files in file name order. A
    small report produces a single file. With ``mode="append"``, existing files are kept.
    """
    if order_by:
        rows = sort_with_tiebreakers(rows, order_by)
    first_column, *other_columns = rows.columns
    (
        rows.toDF(BYTE_ORDER_MARK + first_column, *other_columns)
        .write.mode(mode)
        .options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
        .csv(path)
    )


def write_csv_file(
    report: DataFrame, path: str, order_by: Sequence[str], headers: Sequence[str]
) -> None:
    """Atomically replace ``path`` with a single CSV file, sorted ascending with nulls last.

    A single task writes the file, so use this for human-readable reports, not fact tables.
    """
    sorted_df = report.repartition(1).sortWithinPartitions(
        *map(F.asc_nulls_last, order_by)
    )
    writer = sorted_df.toDF(BYTE_ORDER_MARK + headers[0], *headers[1:]).write
    writer = writer.options(**CSV_OPTIONS, maxRecordsPerFile=0)
    storage.replace_file(report.sparkSession, path, writer.csv)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool = True
) -> DataFrame:
    """Read CSV written by this module. With ``header=False``, the first line is read as data."""
    # By default, quoted empty strings are also read as null. Use a null marker that matches no
    # real value so that only unquoted empty fields become null.
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(path, header=header)

"""Convert raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All stages but the last preserve the input
columns. Handling of nulls, duplicate rows and empty tables is defined by each stage's operator.
"""

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.llm import line_dedup, mixing, packing, quality, queries, simhash
from quayside.llm.columns import WORD, unique_column_name
from quayside.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the corpus labels.

    Each row is scored only on its full text, with null treated as empty. If there are no labels,
    all rows are kept.
    """
    return quality.filter_by_quality(docs, queries.quality_model(spark, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contained only such lines.

    The first document containing a shared line keeps it; otherwise a widely syndicated article
    would be removed entirely. Null and empty texts are unchanged, and null sources count as a
    single site. The ``n_chars`` column is updated if present.
    """
    removed_count_col = unique_column_name(docs, "removed_lines")
    cleaned = line_dedup.remove_boilerplate(
        docs, keep_first=True, count_as=removed_count_col
    )
    is_unchanged = F.col(removed_count_col) == 0
    filtered = cleaned.filter(is_unchanged | F.col("text").rlike(WORD))
    if "n_chars" in docs.columns:
        length = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        filtered = filtered.withColumn("n_chars", length)
    return filtered.drop(removed_count_col)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the first document in each cluster.

    Duplicate rows form one cluster, as do all null, empty and blank texts. Null ids sort last.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Copies keep the original id.

    Null is treated as a separate source. Texts without words get only the integer part of their
    source's sampling rate, and duplicate rows are sampled identically.
    """
    return mixing.mix(docs, mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids and position.

    Null or empty text yields only the end token, long text is cut at the length limit, and every
    copy of a document is packed.
    """
    sequences = packing.pack_documents(docs, queries.DOCUMENT_LIMITS)
    return packing.explode_pieces(sequences).withColumn("ids_crc32", F.crc32("tokens"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage writes a Parquet table to ``<output>/<stage>/<attempt>``. ``output`` defaults to a
    new directory under ``spark.checkpoint.dir``. Pass the output directory of an interrupted run
    to resume after its last completed stage.
    """
    output = output or storage.new_workspace(spark, "corpus")
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        for path in (f"{output}/{name}/{attempt}" for attempt in count(1)):
            if storage.is_complete(spark, path):
                break
            if not storage.exists(spark, path):
                stage(spark, docs, sf_dir).write.parquet(path)
                break
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    options = parser.parse_args()
    chunks = run(get_session(options.master), options.data_dir, options.output)
    n_sequences, n_tokens = chunks.agg(
        F.count_if(F.col("offset") == 0), F.sum("length")
    ).first()
    print(f"Packed {n_tokens or 0:,} tokens into {n_sequences:,} sequences.")


if __name__ == "__main__":
    main()

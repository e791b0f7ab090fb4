"""Queries that run the operators with standard parameters, as functions of ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``embeddings``, ``pages`` and
``conversations``. For operators that produce tokens or spans, the query reports checksums so that
runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.llm import (
    conversation_repair,
    embedding_dedup,
    line_dedup,
    mixing,
    packing,
    quality,
    search,
    secret_scan,
    sharding,
    simhash,
    token_files,
    url_filter,
)
from quayside.llm.columns import utf8_bytes
from quayside.llm.tokens import TOKEN
from quayside.sources.tables import table_path

SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)
NEIGHBOURS = 5
QUERY_STRIDE = 50
FOLDS, HELD_OUT_FOLD = 4, 2
BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")

# Documents may be very short, and a low segment limit would leave their sequences half empty.
DOCUMENT_LIMITS = packing.SequenceLimits(segments=1024)
CONVERSATION_LIMITS = packing.SequenceLimits(segments=16, loss_tokens=1792)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "pages"))


def is_held_out() -> Column:
    """Return whether a document is in the fold held out for evaluating the classifier."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labels outside the held-out fold."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(~is_held_out())
    return quality.train(read_documents(spark, data_dir), labels)


def build_piece_report(sequences: DataFrame) -> DataFrame:
    """Report the origin, position and token checksum of each piece in packed ``sequences``."""
    checksum = F.crc32("tokens").alias("ids_crc32")
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors at cosine similarity 0.95 and flag the one kept per group."""
    return embedding_dedup.find_near_duplicate_vectors(read_embeddings(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of roughly equal byte size."""
    return sharding.assign_shards(read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        sharding.document_size().alias("size"),
        F.crc32(utf8_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    scored = quality.with_scores(
        read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group within Hamming distance 4."""
    groups = simhash.find_near_duplicate_texts(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_documents(spark, data_dir)
    selected_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.allocate_copies(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    ).select(
        "doc_id", "size", "source_size", "target", selected_words, "source", "copies"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and report the pieces."""
    return build_piece_report(
        packing.pack_documents(read_documents(spark, data_dir), DOCUMENT_LIMITS)
    )


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and pack all conversations, with loss on assistant turns, and report the pieces."""
    repaired = conversation_repair.repair_conversations(
        spark.read.parquet(table_path(data_dir, "conversations"))
    )
    return build_piece_report(packing.pack_conversations(repaired, CONVERSATION_LIMITS))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of the rule-based ones."""
    docs = read_documents(spark, data_dir)
    model = secret_scan.train(secret_scan.generate_training_samples(docs))
    rule_kinds = [rule.kind for rule in secret_scan.RULES]
    return secret_scan.with_secrets(docs, model).select(
        "doc_id",
        *(
            F.size(_filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(_format_spans(_filter_secrets_by_kind(*rule_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by four or more sources from each document."""
    cleaned = line_dedup.remove_boilerplate(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "source", "text", "removed_lines")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and return one index row per document."""
    path = storage.new_workspace(spark, "tokens")
    token_files.write_token_files(read_documents(spark, data_dir), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.length("tokens") / TOKEN.itemsize).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the top five other vectors by quantized inner product."""
    corpus = storage.checkpointed(
        search.quantize_embeddings(read_embeddings(spark, data_dir))
    )
    queries = corpus.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return search.top_k_search(queries, corpus, NEIGHBOURS)


def page_verdicts(
    spark: SparkSession, data_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked by matching rules against its URL and aliases."""
    rules = url_filter.build_rule_table(spark, block=BLOCKED_URLS, allow=ALLOWED_URLS)
    classified = url_filter.classify_pages(
        read_pages(spark, data_dir), rules, redirects
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "alias_rule", "alias_class"
    )

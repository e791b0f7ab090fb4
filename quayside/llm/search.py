"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995).

Each query term has an upper bound on its score contribution. The lowest-impact terms, whose bounds
sum to less than the threshold (the k-th best score so far), are non-essential. Only the posting
lists of essential terms are traversed; non-essential ones are probed for the candidates that can
still reach the threshold.

The corpus is split into shards. A seed shard is searched first to give every query an initial
threshold, stored in the ``bar`` column. Each remaining shard goes to one task, which indexes it
once and streams all queries through the index. The per-shard top-k results are then merged.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.vectors import has_unique_ids, select_id_and_vector, is_finite
from quayside.operators.joins import join_summary
from quayside.storage import checkpointed

# Weights outside the long range are clamped, so their stored magnitude is at least this value.
MAX_LONG = 2**63 - 1

# The seed shard's segments grow geometrically, so small ones set the threshold for larger ones.
FIRST_SEGMENT, SEGMENT_GROWTH = 64, 8

# Terms that occur in at least this fraction of a segment's rows are stored as dense arrays.
DENSITY_THRESHOLD = 0.25


class Postings:
    """Posting list for one term in a segment: ascending row indices and their weights."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, segment_rows: int):
        self.least = min(int(weights.min()), 0)
        self.greatest = max(int(weights.max()), 0)
        self.rows, self.weights = rows, weights
        if len(rows) >= DENSITY_THRESHOLD * segment_rows:
            self.rows = None
            self.weights = np.zeros(segment_rows, np.int64)
            self.weights[rows] = weights

    def bound(self, weight: int) -> int:
        """Return the term's maximum score contribution for a query weight of either sign."""
        return weight * (self.greatest if weight > 0 else self.least)

    def traverse(self, scores: np.ndarray, weight: int) -> None:
        if self.rows is None:
            scores += weight * self.weights
        else:
            scores[self.rows] += weight * self.weights

    def probe(self, rows: np.ndarray) -> np.ndarray:
        if self.rows is None:
            return self.weights[rows]
        indices = np.minimum(np.searchsorted(self.rows, rows), len(self.rows) - 1)
        return np.where(self.rows[indices] == rows, self.weights[indices], 0)


class IndexSegment:
    """Inverted index over a table of ``vec_id``, ``terms`` and ``weights``."""

    def __init__(self, table: pa.Table):
        self.ids = table["vec_id"].to_numpy()
        rows = pc.list_parent_indices(table["terms"]).to_numpy()
        terms = pc.list_flatten(table["terms"]).to_numpy()
        weights = pc.list_flatten(table["weights"]).fill_null(0).to_numpy()
        order = np.argsort(terms, kind="stable")
        term_groups = np.split(order, np.flatnonzero(np.diff(terms[order])) + 1)
        self.postings = {
            int(terms[group[0]]): Postings(rows[group], weights[group], len(table))
            for group in filter(len, term_groups)
        }

    def _wide_scores(self, terms: list[tuple], rows: np.ndarray) -> np.ndarray:
        """Compute scores with arbitrary-precision integers when partial sums might overflow."""
        scores = np.zeros(len(rows), object)
        overflowed = np.zeros(len(rows), bool)
        for _, weight, postings in terms:
            weights = postings.probe(rows).astype(object)
            scores += weight * weights
            overflowed |= (weights != 0) & (
                (abs(weights) >= MAX_LONG) | (abs(weight) >= MAX_LONG)
            )
        if (overflowed := overflowed | (abs(scores) > MAX_LONG)).any():
            raise OverflowError(
                f"A score of the row {self.ids[rows[overflowed][0]]} does not fit a long. "
                "Use a smaller scale."
            )
        return scores.astype(np.int64)

    def reaching(
        self, query: dict[int, int], threshold: int, exclude_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and exact scores of rows that reach ``threshold``, except ``exclude_id``."""
        terms = [
            (postings.bound(weight), weight, postings)
            for term, weight in query.items()
            if weight and (postings := self.postings.get(term))
        ]
        if (
            sum(abs(weight) * (p.greatest - p.least) for _, weight, p in terms)
            >= MAX_LONG
        ):
            rows = np.flatnonzero(self.ids != exclude_id)
            scores = self._wide_scores(terms, rows)
            return self.ids[rows[scores >= threshold]], scores[scores >= threshold]
        terms.sort(key=itemgetter(0))
        bound_sums = list(accumulate(map(itemgetter(0), terms), initial=0))
        num_nonessential = max(bisect_left(bound_sums, threshold) - 1, 0)

        scores = np.zeros(len(self.ids), np.int64)
        for _, weight, postings in terms[num_nonessential:]:
            postings.traverse(scores, weight)
        rows = np.flatnonzero(scores >= threshold - bound_sums[num_nonessential])
        scores = scores[rows]
        while num_nonessential and len(rows):
            num_nonessential -= 1
            _, weight, postings = terms[num_nonessential]
            scores += weight * postings.probe(rows)
            competitive = np.flatnonzero(
                scores >= threshold - bound_sums[num_nonessential]
            )
            rows = rows[competitive]
            scores = scores[competitive]
        keep_mask = self.ids[rows] != exclude_id
        return self.ids[rows[keep_mask]], scores[keep_mask]


class ShardIndex:
    """Segmented index of a shard, starting with a segment of ``first_segment_rows`` rows."""

    def __init__(self, rows: pa.Table, first_segment_rows: int = FIRST_SEGMENT):
        self.segments = []
        start = 0
        size = first_segment_rows
        while start < len(rows):
            self.segments.append(
                IndexSegment(rows.take(np.arange(start, min(start + size, len(rows)))))
            )
            start, size = start + size, size * SEGMENT_GROWTH

    def best(
        self, query: dict[int, int], k: int, threshold: int, exclude_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` distinct ids that reach ``threshold``, with their highest scores."""
        ids = scores = np.empty(0, np.int64)
        for segment in self.segments:
            segment_ids, segment_scores = segment.reaching(query, threshold, exclude_id)
            ids = np.append(ids, segment_ids)
            scores = np.append(scores, segment_scores)
            order = np.lexsort((ids, -scores))
            _, first_indices = np.unique(ids[order], return_index=True)
            top_indices = order[np.sort(first_indices)[:k]]
            ids = ids[top_indices]
            scores = scores[top_indices]
            threshold = int(scores[-1]) if len(scores) == k else threshold
        return ids, scores

    def search(
        self, queries: pa.RecordBatch, k: int, exclude_own: bool
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` ids, using ``bar`` as the initial threshold if present."""
        results = {"query_id": [], "vec_id": [], "score": []}
        for i in range(len(queries)):
            [row] = queries.slice(i, 1).to_pylist()
            query = dict(zip(row["terms"], row["weights"]))
            exclude_id = row["vec_id"] if exclude_own else None
            ids, scores = self.best(query, k, row.get("bar", -MAX_LONG), exclude_id)
            results["query_id"] += [row["vec_id"]] * len(ids)
            results["vec_id"] += ids.tolist()
            results["score"] += scores.tolist()
        return pa.record_batch(
            {name: pa.array(values, "int64") for name, values in results.items()}
        )


def _split_corpus_and_queries(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """Buffer the corpus rows, which come first and have a null ``bar``, and stream the queries."""
    corpus_batches = []
    for batch in batches:
        num_corpus_rows = batch["bar"].null_count
        corpus_batches += filter(len, [batch.slice(0, num_corpus_rows)])
        if num_corpus_rows < len(batch):
            return corpus_batches, chain([batch.slice(num_corpus_rows)], batches)
    return [], batches


def _search_in_tasks(
    queries: DataFrame,
    corpus: DataFrame,
    num_tasks: int,
    first_segment_rows: int,
    k: int,
    exclude_own: bool,
) -> DataFrame:
    """Return each query's top ``k`` matches among the corpus rows with the same ``task``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus_batches, query_batches = _split_corpus_and_queries(iter(batches))
        if corpus_batches:
            index = ShardIndex(
                pa.Table.from_batches(corpus_batches), first_segment_rows
            )
            yield from (index.search(batch, k, exclude_own) for batch in query_batches)

    return (
        corpus.unionByName(queries, allowMissingColumns=True)
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions(F.isnotnull("bar"))
        .mapInArrow(search_partition, "query_id long, vec_id long, score long")
    )


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    scores = candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``terms``, a map from each dimension to ``floor(scale * x)``.

    Vectors that are null or have a null or non-finite component are dropped. Rows are deduplicated
    on id and vector, so distinct vectors that share an id are all kept.
    """

    def to_map_entry(x: Column, dimension: Column) -> Column:
        return F.struct(dimension, F.floor(x.cast("double") * scale))

    vectors = select_id_and_vector(embeddings)
    vectors = vectors if has_unique_ids(vectors) else vectors.distinct()
    terms = F.map_from_entries(F.transform("embedding", to_map_entry)).alias("terms")
    return vectors.filter(is_finite()).select("vec_id", terms)


def _terms_to_arrays(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        F.col("vec_id").cast("long"),
        F.map_keys("terms").cast("array<long>").alias("terms"),
        F.map_values("terms").cast("array<long>").alias("weights"),
    ).dropna()


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    shard_values: int = 2**20,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``terms``, a map from integer terms to signed integer weights.
    The map can hold the words of a text or a dense vector from :func:`quantize_embeddings`, which
    also drops duplicate rows. Neither input is broadcast. Each task holds a shard of about
    ``shard_values`` weights. Only the seed shard is replicated, once per ``block_rows`` queries.

    Ties are broken by the smaller id. Every row is a candidate, even with a zero or negative score,
    but ``exclude_own`` excludes rows with the query's id. Rows with duplicate ids on either side
    are all scored, and each id is ranked once by its highest score. Missing terms and null weights
    count as zero. Rows with a null map are skipped, as are rows with a null id, which could not be
    identified in the results. Weights can have any magnitude, but a score that overflows a long
    raises an error. Other columns are ignored. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _terms_to_arrays(queries)
    corpus = _terms_to_arrays(corpus)
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    num_shards = math.ceil(
        (corpus.agg(F.sum(F.size("terms") + 1)).first()[0] or 1) / shard_values
    )

    def assign_task(rows: DataFrame, num_tasks: int) -> DataFrame:
        return rows.withColumn(
            "task", F.pmod(F.xxhash64(*rows.columns), F.lit(num_tasks)).cast("int")
        )

    def replicate(rows: DataFrame, num_tasks: int) -> DataFrame:
        return rows.withColumn(
            "task", F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1)))
        )

    corpus = assign_task(corpus, num_shards)
    num_remaining = num_shards - 1
    is_seed = F.col("task") == num_remaining
    task_queries = assign_task(queries, num_blocks).withColumn("bar", F.lit(-MAX_LONG))
    seed_shard = replicate(corpus.filter(is_seed), num_blocks)
    seed_hits = _merge_top_k(
        _search_in_tasks(
            task_queries, seed_shard, num_blocks, FIRST_SEGMENT, k, exclude_own
        ),
        k,
    )
    if not num_remaining:
        return seed_hits

    seed_hits = checkpointed(seed_hits)
    thresholds = (
        seed_hits.filter(F.col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "bar")
    )
    with_thresholds = join_summary(queries, thresholds, ["vec_id"], "left")
    task_queries = replicate(
        with_thresholds.withColumn("bar", F.coalesce("bar", F.lit(-MAX_LONG))),
        num_remaining,
    )
    remaining_hits = _search_in_tasks(
        task_queries,
        corpus.filter(~is_seed),
        num_remaining,
        shard_values,
        k,
        exclude_own,
    )
    return _merge_top_k(seed_hits.drop("rank").unionByName(remaining_hits), k)

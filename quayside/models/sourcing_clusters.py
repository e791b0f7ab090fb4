"""K-means clustering on supplier shares, to group products that depend on the same suppliers.

Profiles stay in long format, one row per product and supplier, and centroids are a table with one
row per supplier. No step needs to collect a full profile or centroid vector.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.aggregates import VALUE, focus_share, sum_by
from quayside.operators.filters import filter_imports, drop_null_partners
from quayside.operators.joins import join_summary
from quayside.operators.ordering import with_group_row_numbers
from quayside.storage import checkpointed


def _init_clusters_by_focus_share(products: DataFrame, groups: int) -> DataFrame:
    """Assign initial clusters by splitting products into equal-sized buckets by focus share."""
    order = [F.col("focus_pct"), F.col("hs6")]
    ranked = with_group_row_numbers(products, [], {"position": order})
    bucket = F.floor(
        (F.col("position") - 1) * groups / ranked.agg(F.count("*")).scalar()
    )
    return ranked.select("hs6", bucket.cast("int").alias("nearest"))


def _squared_distances(
    profiles: DataFrame, assignments: DataFrame, sizes: list[int]
) -> DataFrame:
    """Return each product's ``cluster_id`` and squared distance to every centroid (``squares``).

    Uses |profile|^2 - 2 dot(profile, centroid) + |centroid|^2, so only the suppliers in a profile
    are visited. The distance is null for an empty cluster.
    """
    assigned_profiles = profiles.join(assignments, "hs6")
    share = F.col("share")

    def mean_share(cluster_id: int) -> Column:
        cluster_shares = F.when(F.col("cluster_id") == cluster_id, share).otherwise(0.0)
        return F.try_divide(F.sum(cluster_shares), F.lit(sizes[cluster_id]))

    cluster_ids = range(len(sizes))
    centroids = assigned_profiles.groupBy("country").agg(
        F.array(*map(mean_share, cluster_ids)).alias("means")
    )
    squared_norms = centroids.agg(
        F.array(*(F.sum(F.col("means")[k] ** 2) for k in cluster_ids))
    )
    profile_terms = F.array(
        *(F.sum(share * (share - 2 * F.col("means")[k])) for k in cluster_ids)
    )
    return (
        assigned_profiles.join(centroids, "country")
        .groupBy("hs6", "cluster_id")
        .agg(profile_terms.alias("own_terms"))
        .withColumn("lengths", squared_norms.scalar())
        .withColumn(
            "squares",
            F.zip_with("own_terms", "lengths", lambda term, norm_sq: term + norm_sq),
        )
        .select("hs6", "cluster_id", "squares")
    )


def cluster_by_sourcing(
    fact: DataFrame, groups: int = 5, convergence_threshold: float = 0.98
) -> DataFrame:
    """Return each imported product's ``cluster_id`` and its ``distance`` from the centroid.

    Products are reassigned to the nearest centroid until at least a ``convergence_threshold``
    fraction is unchanged. Every reassignment lowers the sum of squared distances, so the loop
    terminates with a result no worse than the initial clustering.
    """
    imports = drop_null_partners(filter_imports(fact)).filter(F.col(VALUE) > 0)
    lanes = checkpointed(sum_by(imports, "hs6", "country", "is_focus"))
    products = focus_share(lanes, "hs6").drop("focus_kusd")
    share = F.col(VALUE).cast("double") / F.col("total_kusd").cast("double")
    with_totals = join_summary(sum_by(lanes, "hs6", "country"), products, ["hs6"])
    profiles = checkpointed(with_totals.select("hs6", "country", share.alias("share")))

    dist_sq = F.get("squares", "cluster_id")
    min_dist_sq = F.array_min("squares")
    # The tolerance stops floating-point error from making a product oscillate between tied centroids.
    nearest = F.when(
        min_dist_sq < dist_sq - 1e-12,
        F.array_position("squares", min_dist_sq).cast("int") - 1,
    )
    state = checkpointed(
        _init_clusters_by_focus_share(products, groups).withColumn(
            "cluster_id", F.lit(-1)
        )
    )
    while True:
        *sizes, num_unchanged = state.agg(
            *(
                F.count_if(F.col("nearest") == cluster_id)
                for cluster_id in range(groups)
            ),
            F.count_if(F.col("nearest") == F.col("cluster_id")),
        ).first()
        if "squares" in state.columns and num_unchanged >= convergence_threshold * sum(
            sizes
        ):
            break
        assignments = state.select("hs6", F.col("nearest").alias("cluster_id"))
        distances = _squared_distances(profiles, assignments, sizes)
        state = checkpointed(
            distances.withColumn("nearest", F.coalesce(nearest, "cluster_id"))
        )

    distance = F.sqrt(F.greatest(dist_sq, F.lit(0.0))).alias("distance")
    return products.join(state.select("hs6", "cluster_id", distance), "hs6")

"""Cluster billed patients by age, length of stay and costs using k-means.

Centroids are initialized from the best equal-frequency binning of a single feature. This needs no
random seed, is independent of partitioning, and guarantees a result no worse than that binning.
Spark ML's k-means does not accept initial centroids, so the iteration is implemented here.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.analytics.cases import aggregate_by_patient
from wardledger.functions.dates import stay_days
from wardledger.functions.money import mean_amount
from wardledger.functions.statistics import is_non_constant
from wardledger.operators.ordering import number_rows
from wardledger.operators.quantiles import SortedColumns
from wardledger.sources.scratch import materialize

FEATURES = ("age", "stay", "treatment_cost", "medication_cost")

# Stop iterating when at most this fraction of patients would be reassigned to another segment.
CONVERGENCE_THRESHOLD = 0.02

Centroids = Mapping[int, Sequence[float]]


def patient_segments(
    patients: DataFrame, billing: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Return the `segment` and centroid `distance` for each patient with all four features.

    Distances are Euclidean, with each feature scaled to a standard deviation of 1.
    """
    costs = aggregate_by_patient(
        billing,
        **{name: mean_amount(F.sum(name), F.count(name)) for name in FEATURES[2:]}
    )
    cases = patients.withColumn("stay", stay_days()).join(costs, "patient_id")
    points, row_count = _standardize_features(
        materialize(cases.select("patient_id", *FEATURES).dropna())
    )
    if not row_count:
        return points.select(
            "patient_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )

    centroids = _initialize_centroids(points, row_count, num_segments)
    means, _ = _update_centroids(points, centroids, centroids)
    while True:
        next_means, reassigned_count = _update_centroids(points, means, centroids)
        if reassigned_count <= CONVERGENCE_THRESHOLD * row_count:
            break
        centroids, means = means, next_means

    segment = F.col("segment")
    squared_distances = [
        F.when(segment == segment_id, _squared_distance(mean))
        for segment_id, mean in means.items()
    ]
    return points.withColumn("segment", _nearest_centroid(centroids)).select(
        "patient_id",
        "segment",
        F.sqrt(F.coalesce(*squared_distances)).alias("distance"),
    )


def _standardize_features(points: DataFrame) -> tuple[DataFrame, int]:
    stat_aggs = [
        F.struct(F.avg(name), F.when(is_non_constant(F.col(name)), F.stddev_pop(name)))
        for name in FEATURES
    ]
    row_count, *stats = points.agg(F.count("*"), *stat_aggs).first()
    scaled_features = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    }
    return points.withColumns(scaled_features), row_count


def _centroid() -> Column:
    return F.array(*[F.avg(name) for name in FEATURES]).alias("mean")


def _squared_distance(centroid: Sequence[float]) -> Column:
    deltas = [F.col(name) - coord for name, coord in zip(FEATURES, centroid)]
    return sum(delta * delta for delta in deltas)


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the nearest centroid's ID. Rounding stops floating-point error from breaking ties."""
    candidates = [
        F.struct(
            F.rint(_squared_distance(centroid) * 1e9), F.lit(segment_id).alias("number")
        )
        for segment_id, centroid in centroids.items()
    ]
    return F.array_min(F.array(*candidates))["number"]


def _update_centroids(
    points: DataFrame, centroids: Centroids, previous_centroids: Centroids
) -> tuple[Centroids, int]:
    """Run one k-means iteration and return the new centroids and the number of reassigned points."""
    segment_stats = (
        points.withColumn("segment", _nearest_centroid(centroids))
        .groupBy("segment")
        .agg(
            _centroid(),
            F.count_if(F.col("segment") != _nearest_centroid(previous_centroids)).alias(
                "moved"
            ),
        )
        .collect()
    )
    return {row.segment: row.mean for row in segment_stats}, sum(
        row.moved for row in segment_stats
    )


def _assign_quantile_bins(
    points: DataFrame, row_count: int, num_bins: int
) -> DataFrame:
    """Assign each patient a quantile bin (`band`) per `feature`, sorting only ties at bin edges."""
    bin_size, remainder = divmod(row_count, num_bins)
    bin_ends = [i * bin_size + min(i, remainder) for i in range(1, num_bins + 1)]
    ties = SortedColumns(points, FEATURES).ties_at(
        product(FEATURES, [end - 1 for end in bin_ends])
    )

    def build_bin_edge(name: str, end: int) -> Column:
        """Return a bin's upper `value` and how many rows tied at it precede the edge (`room`)."""
        tie = ties[name, end - 1]
        return F.struct(
            F.lit(tie.low).alias("value"), F.lit(end - tie.before).alias("room")
        )

    edges = F.array(
        *[
            F.array(*[build_bin_edge(name, end) for end in bin_ends])
            for name in FEATURES
        ]
    )
    edges = edges[F.col("feature")]
    value = F.col("value")
    exploded_df = points.select(
        "*", F.posexplode(F.array(*FEATURES)).alias("feature", "value")
    )
    is_tied = F.array_contains(edges["value"], value)
    tied_df = number_rows(
        exploded_df.where(is_tied), ["patient_id"], "place", ["feature", "value"]
    )
    lower_edges = F.filter(
        edges, lambda edge: F.struct(value, F.col("place").alias("room")) > edge
    )
    combined_df = tied_df.unionByName(
        exploded_df.where(~is_tied), allowMissingColumns=True
    )
    return combined_df.withColumn("band", F.size(lower_edges))


def _initialize_centroids(
    points: DataFrame, row_count: int, num_bins: int
) -> Centroids:
    """Return the quantile bin means of the feature with the lowest within-bin sum of squares."""
    bin_stats = (
        _assign_quantile_bins(points, row_count, num_bins)
        .groupBy("feature", "band")
        .agg(_centroid(), F.count("*").alias("patients"))
        .collect()
    )

    def between_bin_variance(feature: int) -> float:
        feature_bins = [row for row in bin_stats if row.feature == feature]
        return round(
            sum(row.patients * coord**2 for row in feature_bins for coord in row.mean)
            / row_count,
            9,
        )

    best_feature = max(range(len(FEATURES)), key=between_bin_variance)
    return {row.band: row.mean for row in bin_stats if row.feature == best_feature}

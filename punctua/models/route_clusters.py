"""Cluster routes by their time-of-day lateness profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua.functions.clock import local_hour
from punctua.functions.delays import is_late
from punctua.functions.ids import has_non_empty_ids
from punctua.operators.cleaning import clean_predictions
from punctua.sources.recording import Recording
from punctua.sources.workspace import checkpoint_df

# Inclusive ranges of local hours. All other hours fall in the night band.
DAYTIME_BANDS = {
    "late_morning": (6, 9),
    "late_midday": (10, 15),
    "late_evening": (16, 19),
}
BANDS = (*DAYTIME_BANDS, "late_night")
N_CLUSTERS = 4

_SEED = 1


def route_profiles(trip_updates: DataFrame) -> DataFrame:
    """Compute the late rate per time band for each route with a non-empty ID.

    Bands with no data fall back to the route's overall late rate.
    """
    hour = F.col("hour")
    late = is_late().cast("double")
    band_cases = [
        F.when(hour.between(*hours), name) for name, hours in DAYTIME_BANDS.items()
    ]
    late_rates = {name: F.avg(F.when(F.col("band") == name, late)) for name in BANDS}
    return (
        clean_predictions(trip_updates, through="route_id")
        .filter(has_non_empty_ids("route_id"))
        .withColumn("hour", local_hour())
        .withColumn("band", F.coalesce(*band_cases, F.lit("late_night")))
        .groupBy("route_id")
        .agg(
            *(
                F.coalesce(rate, F.avg(late)).alias(name)
                for name, rate in late_rates.items()
            )
        )
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Add a k-means ``cluster_id``. No cluster is empty, given enough distinct profiles."""
    profiles = checkpoint_df(profiles)
    samples = [
        list(row) for row in profiles.select(*BANDS).distinct().head(n_clusters + 1)
    ]
    if len(samples) <= n_clusters:
        return profiles.withColumn("cluster_id", _nearest_centroid(sorted(samples)))

    vectors = profiles.select(array_to_vector(F.array(*BANDS)).alias("features"))
    model = KMeans(k=n_clusters, seed=_SEED).fit(vectors)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    # k-means can leave a cluster empty. Reseeding it with an actual profile guarantees a member.
    while True:
        used_ids = sorted(
            row[0]
            for row in profiles.select(_nearest_centroid(centroids))
            .distinct()
            .collect()
        )
        centroids = [centroids[index] for index in used_ids]
        if len(centroids) == n_clusters:
            return profiles.withColumn("cluster_id", _nearest_centroid(centroids))
        centroids.append(next(sample for sample in samples if sample not in centroids))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid closest to a row's profile."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col(band) - rate) ** 2
            for band, rate in zip(BANDS, centroid, strict=True)
        )

    distances = F.array(*map(squared_distance, centroids)).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def run_route_profile_clusters(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Cluster routes with a similar pattern of lateness over the day."""
    return cluster_profiles(
        route_profiles(Recording(spark, recording_dir).trip_updates())
    )

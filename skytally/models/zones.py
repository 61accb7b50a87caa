"""Climate zones: k-means over each location's twelve monthly temperature and wind means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.profiles import MONTHS_PER_YEAR, filter_valid_rows
from skytally.schemas import INT, LONG, NUMBER, PLACE, build_schema
from skytally.sources.layouts import TableLayout
from skytally.sources.scratch import materialize, materialize_with_metric
from skytally.sources.versioned import VersionedTable

NUM_ZONES = 5

# Keep the best of this many initializations. Runs that produce an empty cluster do not count.
_NUM_INITS = 3
_MAX_INITS = 30
_VECTORS_PER_TASK = 100_000
_VECTOR_DECIMALS = 9

_MEAN_COLUMNS = ("avg_temperature", "avg_wind_speed")
_ZONE_PROFILE_SCHEMA = build_schema(
    zone=INT, month=INT, places=LONG, **dict.fromkeys(_MEAN_COLUMNS, NUMBER)
)


def zone_profile_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of mean zone profiles, with one row per zone and month."""
    return VersionedTable(spark, path, TableLayout(_ZONE_PROFILE_SCHEMA))


def assign_zones(
    profile: DataFrame, zone_profiles: VersionedTable, num_zones: int = NUM_ZONES
) -> DataFrame:
    """Return the `zone` and centroid `distance` of each location with twelve valid months.

    Overwrites `zone_profiles` with the centroids. Assignments are deterministic across reruns.
    """
    months = F.sort_array(F.collect_list(F.struct("month", *_MEAN_COLUMNS))).alias(
        "months"
    )
    places = (
        filter_valid_rows(profile)
        .groupBy(*PLACE)
        .agg(months)
        .where(F.array_size("months") == MONTHS_PER_YEAR)
    )
    # Round off floating-point noise from summation order, which would affect k-means initialization.
    vector = F.transform(
        F.concat(*(f"months.{name}" for name in _MEAN_COLUMNS)),
        lambda x: F.round(x, _VECTOR_DECIMALS),
    )
    places, num_places = materialize_with_metric(
        places.withColumn("vector", vector), F.count("*")
    )
    clustered = _with_zone(places, num_places, num_zones).select(
        *PLACE, "zone", "months"
    )
    clustered = materialize(clustered).select(*PLACE, "zone", F.inline("months"))

    zone_profiles.replace(
        clustered.groupBy("zone", "month").agg(
            F.count("*").alias("places"),
            *(F.avg(name).alias(name) for name in _MEAN_COLUMNS),
        )
    )
    # Safe to broadcast: twelve rows per zone, regardless of the number of locations.
    centroids = F.broadcast(zone_profiles.read())
    temp_diff, wind_diff = (clustered[name] - centroids[name] for name in _MEAN_COLUMNS)
    return (
        clustered.join(centroids, ["zone", "month"])
        .groupBy(*PLACE, "zone")
        .agg(F.sqrt(F.sum(temp_diff**2 + wind_diff**2)).alias("distance"))
    )


def _with_zone(places: DataFrame, num_places: int, num_zones: int) -> DataFrame:
    features = array_to_vector(F.col("vector"))
    # K-means initialization depends on partitioning and row order, so derive both from the values.
    vectors, num_distinct = materialize_with_metric(
        places.groupBy("vector")
        .agg(F.count("*").alias("places"))
        .repartition(1 + num_places // _VECTORS_PER_TASK, "vector", "places")
        .sortWithinPartitions("vector"),
        F.count("*"),
    )
    if num_distinct <= num_zones:
        sorted_vectors = sorted(row["vector"] for row in vectors.collect())
        centroids = F.lit(sorted_vectors).cast("array<array<double>>")
        return places.withColumn(
            "zone", (F.array_position(centroids, F.col("vector")) - 1).cast("int")
        )
    model = _fit_best_kmeans(vectors.withColumn("features", features), num_zones)
    return model.transform(places.withColumn("features", features))


def _fit_best_kmeans(vectors: DataFrame, num_zones: int) -> KMeansModel:
    valid_models = []
    for seed in range(_MAX_INITS):
        estimator = KMeans(
            k=num_zones,
            seed=seed,
            maxIter=200,
            weightCol="places",
            predictionCol="zone",
        )
        model = estimator.fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_zones:
            valid_models.append(model)
        if len(valid_models) == _NUM_INITS:
            break
    if not valid_models:
        raise RuntimeError(
            f"no start out of {_MAX_INITS} gave {num_zones} non-empty zones"
        )
    # Identical clusterings differ in the last digits of their cost, so round it and take the first.
    return min(
        valid_models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )

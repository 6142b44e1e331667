"""K-means behavioural segmentation for tiered campaigns."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from milemarker.concurrency import map_concurrently
from milemarker.errors import ConvergenceError
from milemarker.functions.columns import case_when, make_struct
from milemarker.operators.frames import create_local_dataframe
from milemarker.sources.storage import materialize

BEHAVIOUR_FEATURES = (
    "trips_30d",
    "app_sessions_30d",
    "remote_commands_30d",
    "driving_score",
    "energy_efficiency_score",
)
NUM_SEGMENTS = 4

# K-means converges to a local optimum, so run it with several seeds and keep the lowest-cost fit.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 1000
CENTRE_TOLERANCE = 1e-3
POINTS_PER_TASK = 200_000

_SCHEMA = "user_id string, segment int, squared_distance double"

Point = Sequence[float]


def owner_segments(
    user_features: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each user's k-means ``segment`` and squared distance to its centre.

    Segments are numbered from 0 by descending size. Features are standardised first, and missing
    values are imputed with the mean.
    """
    points = materialize(_standardise_features(user_features))
    distinct_points = (
        points.select(*BEHAVIOUR_FEATURES).distinct().take(num_segments + 1)
    )
    if not distinct_points:
        return create_local_dataframe(points.sparkSession, [], _SCHEMA)

    centres = (
        distinct_points
        if len(distinct_points) <= num_segments
        else _fit_best_centres(points, num_segments)
    )
    clusters = _describe_clusters(points, centres)
    # K-means can leave a cluster empty; reseed it with the point farthest from its nearest centre.
    for _ in range(MAX_ITERATIONS):
        if len(clusters) == min(num_segments, len(distinct_points)):
            break
        centres = [cluster.centre for cluster in clusters]
        centres.append(_farthest_point(points, centres))
        clusters = _describe_clusters(points, centres)

    clusters_by_size = sorted(
        clusters, key=lambda cluster: (-cluster.size, cluster.centre)
    )
    cluster_conditions = [
        F.col("cluster") == cluster.cluster for cluster in clusters_by_size
    ]
    segment = case_when(zip(cluster_conditions, range(num_segments)))
    distance = case_when(
        zip(
            cluster_conditions,
            (_squared_distance(cluster.centre) for cluster in clusters_by_size),
        )
    )
    return points.withColumn("cluster", _nearest_centre(centres)["cluster"]).select(
        "user_id", segment.alias("segment"), distance.alias("squared_distance")
    )


def _standardise_features(user_features: DataFrame) -> DataFrame:
    stats = user_features.agg(
        *(
            make_struct(
                mean=F.avg(name),
                deviation=F.when(F.min(name) < F.max(name), F.stddev_pop(name)),
            ).alias(name)
            for name in BEHAVIOUR_FEATURES
        )
    ).first()
    scaled = (
        (F.col(name) - stats[name].mean) / stats[name].deviation
        for name in BEHAVIOUR_FEATURES
    )
    return user_features.select(
        "user_id",
        *(
            F.coalesce(value, F.lit(0.0)).alias(name)
            for name, value in zip(BEHAVIOUR_FEATURES, scaled)
        ),
    )


def _fit_best_centres(points: DataFrame, num_segments: int) -> list[Point]:
    # Initial centres are sampled per partition, so fix partitioning and order for reproducibility.
    num_partitions = math.ceil(points.count() / POINTS_PER_TASK)
    partitioned = points.repartition(num_partitions, "user_id").sortWithinPartitions(
        "user_id"
    )
    vectors = materialize(
        partitioned.select(
            array_to_vector(F.array(*BEHAVIOUR_FEATURES)).alias("features")
        )
    )

    def fit_with_seed(seed: int) -> tuple[float, list[Point]] | None:
        model = KMeans(
            k=num_segments,
            initSteps=num_segments,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=CENTRE_TOLERANCE,
        ).fit(vectors)
        if model.summary.numIter >= MAX_ITERATIONS:
            return None
        return model.summary.trainingCost, [
            centre.tolist() for centre in model.clusterCenters()
        ]

    converged_fits = list(
        filter(None, map_concurrently(points.sparkSession, fit_with_seed, SEEDS))
    )
    if not converged_fits:
        raise ConvergenceError(
            f"the segments still moved after {MAX_ITERATIONS} iterations"
        )
    _, centres = min(converged_fits)
    return centres


def _describe_clusters(points: DataFrame, centres: Sequence[Point]) -> list[Row]:
    """Assign points to their nearest centre and collect each cluster's size and mean."""
    clusters = points.groupBy(_nearest_centre(centres)["cluster"].alias("cluster")).agg(
        F.count("*").alias("size"),
        F.array(*map(F.avg, BEHAVIOUR_FEATURES)).alias("centre"),
    )
    return clusters.collect()


def _farthest_point(points: DataFrame, centres: Sequence[Point]) -> Point:
    candidate = make_struct(
        distance=_nearest_centre(centres)["distance"],
        point=F.array(*BEHAVIOUR_FEATURES),
    )
    return points.agg(F.max(candidate)["point"]).first()[0]


def _nearest_centre(centres: Sequence[Point]) -> Column:
    candidates = (
        make_struct(distance=_squared_distance(centre), cluster=F.lit(index))
        for index, centre in enumerate(centres)
    )
    return F.array_min(F.array(*candidates))


def _squared_distance(centre: Point) -> Column:
    deltas = [
        F.col(name) - coordinate for name, coordinate in zip(BEHAVIOUR_FEATURES, centre)
    ]
    return sum(delta * delta for delta in deltas)

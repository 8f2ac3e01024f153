"""Weighted k-means with no empty clusters."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col

from cartlake.session import run_concurrently
from cartlake.workspace import pin

Center = tuple[float, ...]

_NUM_STARTS = 3
_MAX_ATTEMPTS = 5


def find_centers(
    df: DataFrame, feature_cols: Sequence[str], weight: Column, k: int, tolerance: float
) -> list[Center]:
    """Return `k` cluster centers in ascending order, or the distinct points if there are at most `k`.

    Duplicate points are merged first. k-means only finds a local optimum, so the best of several initializations
    is used; each runs until no center moves by more than `tolerance`.
    """
    weighted_points = df.groupBy(*feature_cols).agg(
        F.sum(weight).cast("double").alias("weight")
    )
    points = pin(
        weighted_points.withColumn("features", array_to_vector(array(*feature_cols)))
    )
    first_points = points.select(*feature_cols).take(k + 1)
    if len(first_points) <= k:
        return sorted(map(tuple, first_points))

    def fit(seed: int) -> KMeansModel:
        # An extreme outlier can leave initialization with too few candidate centers, so retries use more steps.
        init_steps = 2 + seed // _NUM_STARTS * k
        kmeans = KMeans(
            k=k,
            weightCol="weight",
            tol=tolerance,
            maxIter=300,
            initSteps=init_steps,
            seed=seed,
        )
        return kmeans.fit(points)

    for attempt in range(_MAX_ATTEMPTS):
        models = run_concurrently(
            df.sparkSession,
            fit,
            range(attempt * _NUM_STARTS, (attempt + 1) * _NUM_STARTS),
        )
        for model in sorted(models, key=lambda m: m.summary.trainingCost):
            if all(model.summary.clusterSizes):
                return sorted(
                    tuple(map(float, center)) for center in model.clusterCenters()
                )
    raise RuntimeError(f"k-means left one of {k} clusters empty in every attempt")


def nearest_center(feature_cols: Sequence[str], centers: Sequence[Center]) -> Column:
    """Return the zero-based index of the center nearest to each row."""
    distances = array(
        *(
            sum((col(name) - coord) ** 2 for name, coord in zip(feature_cols, center))
            for center in centers
        )
    )
    distances = distances.cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")

"""K-means clustering on named DataFrame columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.rules import all_not_null
from freightlens.ml import SEED
from freightlens.workspace import checkpoint

_MAX_ITERATIONS = 100

# k-means|| initialization can miss small groups of points and return fewer clusters than requested.
# Each additional step samples from the points that are still far from every chosen centre.
_INIT_STEPS = (2, 8, 32)


@dataclass(frozen=True)
class Clustering:
    """Cluster centres in the feature space of ``columns``, indexed by cluster ID."""

    columns: Sequence[str]
    centres: list[list[float]]

    def assign(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the ID of the nearest centre, or null if any feature is null."""
        distances_sql = ", ".join(map(self._squared_distance, self.centres))
        distances = F.expr(f"array({distances_sql})").cast("array<double>")
        nearest = F.array_position(distances, F.array_min(distances)) - 1
        return df.withColumn(output_col, nearest.cast("int"))

    def silhouette(self, df: DataFrame) -> float | None:
        """Return the squared Euclidean silhouette score (-1 to 1), or None below two clusters."""
        if len(self.centres) < 2:
            return None
        predictions = self.assign(df.filter(all_not_null(self.columns)), "prediction")
        return ClusteringEvaluator().evaluate(
            _with_feature_vector(predictions, self.columns)
        )

    def _squared_distance(self, centre: list[float]) -> str:
        diffs = (
            f"(`{name}` - {coord!r}D)"
            for name, coord in zip(self.columns, centre, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)


def cluster(df: DataFrame, columns: Sequence[str], k: int) -> Clustering:
    """Fit ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.

    Rows with null features are ignored. ``df`` is scanned several times, so pass a materialized
    table or a cheap projection of one.
    """
    points = df.filter(all_not_null(columns)).select(*columns)
    bounds = points.agg(F.array(*map(F.min, columns)), F.array(*map(F.max, columns)))
    min_values, max_values = bounds.first()
    if min_values == max_values:
        # MLlib cannot fit a single centre.
        return Clustering(columns, [] if None in min_values else [min_values])

    vectors = checkpoint(_with_feature_vector(points, columns).select("features"))
    for steps in _INIT_STEPS:
        model = KMeans(k=k, seed=SEED, initSteps=steps, maxIter=_MAX_ITERATIONS).fit(
            vectors
        )
        centres = _get_non_empty_centres(model)
        if len(centres) == k or len(centres) == points.distinct().count():
            break
    return Clustering(columns, sorted(centres))


def _with_feature_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.array(*columns).cast("array<double>"))
    )


def _get_non_empty_centres(model: KMeansModel) -> list[list[float]]:
    centres_with_sizes = zip(
        model.clusterCenters(), model.summary.clusterSizes, strict=False
    )
    return [centre.tolist() for centre, size in centres_with_sizes if size]

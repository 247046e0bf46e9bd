"""Customer segmentation: scale behavioural features, select k, cluster customers and name the segments."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from tillmark.errors import InsufficientDataError
from tillmark.models import scaling
from tillmark.models.encoding import distinct_labels, with_label_index
from tillmark.models.fitting import repartition_for_training
from tillmark.models.kmeans import Clustering, fit_best_clusterings
from tillmark.models.pca import PcaProjection
from tillmark.models.points import Points
from tillmark.models.scaling import FeatureScaler
from tillmark.models.silhouette import blockwise_silhouettes, silhouettes
from tillmark.operators import rfm, segments
from tillmark.sources.literals import literal_table
from tillmark.sources.schemas import DOUBLE, STRING, columns
from tillmark.sources.store import Store

# Behavioural features used to cluster customers.
CLUSTER_FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_basket_value",
    "purchase_rate",
    "n_categories",
    "return_rate",
    "spend_trend_ratio",
)
CLUSTER_COUNTS = range(2, 9)
_MIN_CUSTOMERS_PER_TASK = 2_500
# Below this size, task launch overhead exceeds processing time, so smaller tasks only help on otherwise idle cores.
_CUSTOMERS_PER_QUEUED_TASK = 100_000

_MODEL_NAME = "segment_model"
_MODEL_SCHEMA = columns(
    scaling=scaling.SCHEMA, means=ArrayType(ArrayType(DOUBLE)), names=ArrayType(STRING)
)


@dataclass(frozen=True)
class CustomerFeatureSpace:
    """Customer rows with scaled features alongside the original columns."""

    scaling: FeatureScaler
    points: Points

    @classmethod
    def of(
        cls, features: DataFrame, scaler: FeatureScaler | None = None
    ) -> CustomerFeatureSpace:
        scaler = scaler or FeatureScaler.fit(features, CLUSTER_FEATURES)
        return cls(
            scaler,
            Points(
                features.select("*", *scaler.columns()), "customer_id", scaler.names
            ),
        )

    @cached_property
    def customers(self) -> int:
        return self.points.table.count()

    def vectors(self) -> DataFrame:
        return self.points.table.select(self.points.key, *self.points.axes)

    def clusters(self, k: int) -> DataFrame:
        """Fit ``k`` clusters and return each customer's cluster and squared distance to its mean."""
        centroids = means = [[0.0] * len(self.points.axes)]
        if self.customers:
            (clustering,) = fit_best_clusterings(
                self._laid_out(self.vectors()), [k]
            ).values()
            centroids = clustering.centres
            means = clustering.means
        distance = self.points.squared_distance(means, col("cluster"))
        clustered_df = self.points.table.withColumn(
            "cluster", self.points.nearest(centroids)
        )
        return clustered_df.select(
            "customer_id", "cluster", distance.alias("squared_distance")
        )

    def compare_cluster_counts(
        self, k_values: Iterable[int] = CLUSTER_COUNTS
    ) -> ClusterCountComparison:
        """Fit k-means and compute the silhouette score for each k the data can support."""
        k_values = [k for k in k_values if k < self.customers]
        points = self._laid_out(self.vectors())
        clusterings = {
            k: result
            for k, result in fit_best_clusterings(points, k_values).items()
            if k in k_values
        }
        label_cols = {
            f"cluster_of_{k}": points.nearest(result.centres)
            for k, result in clusterings.items()
        }
        # Checkpoint to avoid recomputing the expensive cluster assignments in each of the three silhouette passes.
        labelled_df = points.table.withColumns(label_cols).checkpoint()
        scores = silhouettes(
            replace(points, table=labelled_df), dict(zip(label_cols, clusterings))
        )
        scores_by_k = {
            k: scores[label].overall for label, k in zip(label_cols, clusterings)
        }
        return ClusterCountComparison(self.customers, clusterings, scores_by_k)

    def label_silhouettes(self, label_col: str) -> DataFrame:
        """Return the customer count and mean silhouette score for each value of an existing string column."""
        df = self.points.table
        labels = distinct_labels(df, label_col)
        rows = [(label, self.customers, None) for label in labels]
        if len(labels) > 1:
            indexed_df = with_label_index(df, label_col, labels, "group")
            points = self._laid_out(
                indexed_df.select(
                    "customer_id", *self.points.axes, col("group").cast("int")
                )
            )
            scores = blockwise_silhouettes(points, "group", len(labels))
            rows = zip(labels, scores.sizes.tolist(), scores.means.tolist())
        return literal_table(
            df.sparkSession,
            rows,
            f"{label_col} string, customers bigint, silhouette double",
        )

    def loadings(self, projection: PcaProjection) -> DataFrame:
        """Return each feature's loading on each principal component, or no rows if all features are constant."""
        rows = [
            (component, feature, loading, ratio)
            for component, (direction, ratio) in enumerate(
                zip(projection.directions, projection.explained), 1
            )
            for feature, loading in zip(self.scaling.features, direction)
            if direction.any()
        ]
        schema = "component int, feature string, loading double, explained_variance_ratio double"
        return literal_table(self.points.table.sparkSession, rows, schema)

    def _laid_out(self, table: DataFrame) -> Points:
        partitioned_df = repartition_for_training(
            table, [self.points.key], self.customers, _MIN_CUSTOMERS_PER_TASK
        )
        n_cores = table.sparkSession.sparkContext.defaultParallelism
        n_partitions = n_cores * max(
            self.customers // (n_cores * _CUSTOMERS_PER_QUEUED_TASK), 1
        )
        return replace(self.points, table=partitioned_df.coalesce(n_partitions))


@dataclass(frozen=True)
class ClusterCountComparison:
    """The best clustering and its silhouette score for each candidate k."""

    customers: int
    clusterings: dict[int, Clustering]
    silhouettes: dict[int, float]

    @property
    def chosen(self) -> int | None:
        """The k with the highest silhouette score, choosing the smallest on ties."""
        return max(sorted(self.silhouettes), key=self.silhouettes.get, default=None)

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                k,
                self.customers,
                clustering.inertia,
                self.silhouettes[k],
                k == self.chosen,
            )
            for k, clustering in self.clusterings.items()
        ]
        schema = "k int, customers bigint, inertia double, silhouette double, is_chosen boolean"
        return literal_table(spark, rows, schema)


@dataclass(frozen=True)
class SegmentModel:
    """The fitted scaler, cluster means and segment names needed to assign new customers to segments."""

    scaling: FeatureScaler
    means: list[list[float]]
    names: list[str]

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the ``cluster`` with the nearest mean and its ``segment`` name."""
        points = CustomerFeatureSpace.of(features, self.scaling).points
        return self.named(
            points.table.select(
                *features.columns, points.nearest(self.means).alias("cluster")
            )
        )

    def named(self, clustered_df: DataFrame) -> DataFrame:
        return clustered_df.withColumn("segment", lit(self.names)[col("cluster")])

    def save(self, store: Store) -> None:
        store.write_document(_MODEL_NAME, asdict(self), _MODEL_SCHEMA)

    @staticmethod
    def is_saved(store: Store) -> bool:
        return store.has(_MODEL_NAME)

    @classmethod
    def load(cls, store: Store) -> SegmentModel:
        saved = store.read_document(_MODEL_NAME, _MODEL_SCHEMA)
        return cls(FeatureScaler(**saved["scaling"]), saved["means"], saved["names"])


@dataclass(frozen=True)
class Segmentation:
    """Customer features with ``k``, ``cluster`` and ``segment`` added, plus the model and k selection results."""

    customers: DataFrame
    model: SegmentModel
    comparison: ClusterCountComparison

    @classmethod
    def of(
        cls, features: DataFrame, k_values: Iterable[int] = CLUSTER_COUNTS
    ) -> Segmentation:
        space = CustomerFeatureSpace.of(features)
        comparison = space.compare_cluster_counts(k_values)
        k = comparison.chosen
        if k is None:
            raise InsufficientDataError(
                f"cannot segment {space.customers} customers: it takes at least three, not all behaving alike"
            )
        clustering = comparison.clusterings[k]
        cluster = space.points.nearest(clustering.centres)
        clustered_df = space.points.table.select(
            *features.columns, lit(k).alias("k"), cluster.alias("cluster")
        )
        segments_df = segments.label_groups(
            rfm.with_churn_flag(clustered_df), ["cluster"]
        )
        segment_names = [
            name
            for _, name in sorted(segments_df.select("cluster", "segment").collect())
        ]
        model = SegmentModel(space.scaling, clustering.means.tolist(), segment_names)
        return cls(model.named(clustered_df), model, comparison)

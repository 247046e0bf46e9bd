"""Jobs that cluster customers by behaviour, label the clusters and report on them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillmark.models.pca import PcaProjection
from tillmark.models.segmentation import (
    CLUSTER_FEATURES,
    CustomerFeatureSpace,
    Segmentation,
)
from tillmark.operators import rfm, segments
from tillmark.plans.upstream import SEGMENTS, current_features
from tillmark.sources.scratch import materialize, scratch_scope
from tillmark.sources.store import Store

logger = logging.getLogger(__name__)

DEFAULT_CLUSTERS = 4


@scratch_scope()
def segment_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster all customers using the k with the best silhouette, label the clusters and save the results."""
    segments_df = save_segments(
        _load_scored_features(spark, data_dir, out_dir), Store(spark, out_dir)
    )
    customer_columns = [
        "customer_id",
        "value_tier",
        "region",
        *segments.MEASURES,
        "is_churned",
        "rfm_score",
    ]
    return segments_df.select(*customer_columns, "k", "cluster", "segment")


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, share, feature averages and churn rate of each segment."""
    return segments.profile_segments(
        Segmentation.of(rfm.with_churn_flag(_load_features(spark, data_dir))).customers
    )


def segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each segment."""
    return segments.count_by_segment(
        Segmentation.of(_load_features(spark, data_dir)).customers
    )


def at_risk_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 active customers with the lowest RFM scores, for the retention team."""
    return segments.get_at_risk_customers(
        Segmentation.of(_load_scored_features(spark, data_dir)).customers
    )


def rfm_cell_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each combination of RFM scores and label it using the segment rules, without clustering."""
    return segments.label_groups(
        _load_scored_features(spark, data_dir), ["r_score", "f_score", "m_score"]
    )


def scaled_cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's eight clustering features as z-scores."""
    return _build_feature_space(spark, data_dir).vectors()


def cluster_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature means, standard deviations and exact medians used for scaling and cluster labelling."""
    return segments.feature_statistics(
        _load_features(spark, data_dir), CLUSTER_FEATURES
    )


def kmeans_clusters(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_CLUSTERS
) -> DataFrame:
    """Assign all customers to ``k`` clusters, keeping the best of ten k-means initializations."""
    return _build_feature_space(spark, data_dir).clusters(k)


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 2 to 8 clusters by inertia and silhouette, and flag the k with the best silhouette."""
    return _build_feature_space(spark, data_dir).compare_cluster_counts().report(spark)


def value_tier_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the existing value tiers as a baseline for the learned segments."""
    return _build_feature_space(spark, data_dir).label_silhouettes("value_tier")


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings and explained variance of the first two principal components."""
    feature_space = _build_feature_space(spark, data_dir)
    return feature_space.loadings(PcaProjection.fit(feature_space.points))


def pca_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each customer onto the first two principal components."""
    points = _build_feature_space(spark, data_dir).points
    return points.table.select(
        "customer_id", *PcaProjection.fit(points).coordinates(points)
    )


def save_segments(scored_features_df: DataFrame, store: Store) -> DataFrame:
    """Segment customers and save the assignments, model, k comparison, PCA coordinates and segment profile."""
    segmentation = Segmentation.of(scored_features_df)
    comparison = segmentation.comparison
    model = segmentation.model
    logger.info(
        "segments: k=%d, silhouette %.3f",
        comparison.chosen,
        comparison.silhouettes[comparison.chosen],
    )
    model.save(store)
    segments_df = store.write(SEGMENTS, segmentation.customers)
    points = CustomerFeatureSpace.of(segments_df, model.scaling).points
    pca = PcaProjection.fit(points)
    variance_columns = [
        lit(ratio).alias(f"pc{n}_explained")
        for n, ratio in enumerate(pca.explained.tolist(), 1)
    ]
    store.write_all(
        {
            "cluster_counts": comparison.report(store.spark),
            "segment_map": points.table.select(
                "customer_id", "segment", *pca.coordinates(points), *variance_columns
            ),
            "segment_profile": segments.profile_segments(segments_df),
        }
    )
    return segments_df


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(current_features(spark, data_dir))


def _load_scored_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    return rfm.with_scores(current_features(spark, data_dir, out_dir))


def _build_feature_space(spark: SparkSession, data_dir: str) -> CustomerFeatureSpace:
    return CustomerFeatureSpace.of(_load_features(spark, data_dir))

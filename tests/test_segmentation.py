import numpy as np
import pytest

from tests.support import assert_same_table, run_sql, table
from tillmark.errors import MissingOutputError, ConvergenceError, InsufficientDataError
from tillmark.models import kmeans, silhouette
from tillmark.models.pca import PcaProjection
from tillmark.models.points import Points
from tillmark.models.segmentation import (
    CLUSTER_FEATURES,
    CustomerFeatureSpace,
    Segmentation,
    SegmentModel,
)
from tillmark.plans import customers_sql, dashboard, segments
from tillmark.plans.upstream import current_features
from tillmark.sources.scratch import materialize
from tillmark.sources.store import Store


def make_feature_space(spark, vectors, tiers=None):
    schema = ", ".join(
        [
            "customer_id string",
            "value_tier string",
            *[f"{name} double" for name in CLUSTER_FEATURES],
        ]
    )
    tiers = [None] * len(vectors) if tiers is None else tiers
    rows = [
        (f"C{n:05}", tier, *map(float, vector))
        for n, (tier, vector) in enumerate(zip(tiers, vectors))
    ]
    return CustomerFeatureSpace.of(table(spark, rows, schema))


def to_sorted_pandas(df):
    return df.toPandas().sort_values("customer_id").set_index("customer_id")


def squared_distances(points, centres):
    return np.array([np.square(points - centre).sum(1) for centre in centres]).T


def exact_silhouettes(points, labels):
    groups, group_indices = np.unique(labels, return_inverse=True)
    is_member = np.eye(len(groups), dtype=bool)[group_indices]
    peer_counts = is_member.sum(0) - is_member
    mean_distances = (
        np.sqrt(squared_distances(points, points))
        @ is_member
        / np.maximum(peer_counts, 1)
    )
    a = mean_distances[is_member]
    b = np.where(is_member, np.inf, mean_distances).min(1)
    return np.where(
        peer_counts[is_member] > 0, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0
    )


def converged_inertia(points, k, seed):
    rng = np.random.default_rng(seed)
    centres = [rng.choice(points)]
    while len(centres) < k:
        min_distances = squared_distances(points, centres).min(1)
        centres.append(rng.choice(points, p=min_distances / min_distances.sum()))
    labels, previous_labels = squared_distances(points, centres).argmin(1), None
    while not np.array_equal(labels, previous_labels):
        distances = squared_distances(
            points, [points[labels == c].mean(0) for c in np.unique(labels)]
        )
        labels, previous_labels = distances.argmin(1), labels
    return distances.min(1).sum()


def assert_good_clustering(points, labels, k):
    """Check cluster assignments and inertia, and return each point's squared distance to its centroid."""
    assert sorted(set(labels)) == list(range(k))
    distances = squared_distances(
        points, [points[labels == cluster].mean(0) for cluster in range(k)]
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.mean(assigned_distances <= distances.min(1)) >= 0.99
    assert assigned_distances.sum() <= 1.05 * min(
        converged_inertia(points, k, seed) for seed in range(10)
    )
    return assigned_distances


@pytest.fixture(scope="module")
def space(spark, medium_shop):
    return CustomerFeatureSpace.of(materialize(current_features(spark, medium_shop)))


@pytest.fixture(scope="module")
def points(space):
    return to_sorted_pandas(space.vectors()).to_numpy()


@pytest.fixture(scope="module")
def segment_store(spark, small_shop, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("segments")))
    segments.segment_customers(spark, small_shop, store.folder)
    return store


def test_kmeans_inertia_is_close_to_best_of_ten_reference_runs(
    spark, medium_shop, points
):
    actual = to_sorted_pandas(segments.kmeans_clusters(spark, medium_shop))
    distances = assert_good_clustering(points, actual.cluster.to_numpy(), 4)
    assert actual.squared_distance.to_numpy() == pytest.approx(distances)


def test_cluster_count_comparison_matches_exact_inertia_and_silhouette(
    spark, medium_shop, space, points
):
    comparison = space.compare_cluster_counts()
    assert list(comparison.clusterings) == [2, 3, 4, 5, 6, 7, 8]
    for k, clustering in comparison.clusterings.items():
        labels = squared_distances(points, clustering.centres).argmin(1)
        assert clustering.inertia == pytest.approx(
            assert_good_clustering(points, labels, k).sum()
        )
        assert comparison.silhouettes[k] == pytest.approx(
            exact_silhouettes(points, labels).mean(), abs=0.002
        )
    assert comparison.silhouettes[comparison.chosen] == max(
        comparison.silhouettes.values()
    )
    assert_same_table(
        segments.choose_cluster_count(spark, medium_shop), comparison.report(spark)
    )


def test_tier_silhouettes_match_exact_pairwise_scores(
    spark, medium_shop, space, points
):
    tiers = to_sorted_pandas(space.points.table).value_tier.astype(str).to_numpy()
    exact = exact_silhouettes(points, tiers)
    actual = {
        str(tier): metrics
        for tier, *metrics in segments.value_tier_silhouette(
            spark, medium_shop
        ).collect()
    }
    assert actual == {
        t: [sum(tiers == t), pytest.approx(exact[tiers == t].mean(), abs=0.002)]
        for t in set(tiers)
    }


@pytest.mark.parametrize("groups_per_block", [silhouette.GROUPS_PER_BLOCK, 2])
def test_silhouettes_with_heavy_tails_duplicates_and_tiny_groups(
    spark, monkeypatch, groups_per_block
):
    monkeypatch.setattr(silhouette, "GROUPS_PER_BLOCK", groups_per_block)
    rng = np.random.default_rng(8)
    groups = {
        "copies": np.zeros((1100, 8)),
        "tails": rng.standard_cauchy((1500, 8)),
        "thread": np.outer(rng.lognormal(0, 2, 600), np.ones(8)),
        "pair": rng.normal(size=(2, 8)),
        "alone": np.full((1, 8), 1e4),
    }
    tiers = np.array([name for name, vectors in groups.items() for _ in vectors])
    feature_space = make_feature_space(
        spark, np.concatenate(list(groups.values())), tiers.tolist()
    )
    exact = exact_silhouettes(
        to_sorted_pandas(feature_space.vectors()).to_numpy(), tiers
    )
    actual = {
        row.value_tier: row.silhouette
        for row in feature_space.label_silhouettes("value_tier").collect()
    }
    assert actual == pytest.approx(
        {name: exact[tiers == name].mean() for name in groups}, abs=0.005
    )


def test_cluster_count_is_capped_by_distinct_feature_vectors(spark):
    feature_space = make_feature_space(spark, np.eye(8)[[0] * 20 + [1, 2]])
    clusters = to_sorted_pandas(feature_space.clusters(4))
    assert sorted(clusters.cluster.value_counts()) == [1, 1, 20]
    assert clusters.squared_distance.max() == pytest.approx(0)
    assert list(feature_space.compare_cluster_counts().clusterings) == [2, 3]


@pytest.mark.parametrize("customers", [0, 5])
def test_empty_or_constant_features(spark, customers):
    constant_space = make_feature_space(spark, np.full((customers, 8), 0.1))
    pca = PcaProjection.fit(constant_space.points)
    assert constant_space.loadings(pca).isEmpty()
    assert (
        constant_space.points.table.select(
            pca.coordinates(constant_space.points)
        ).collect()
        == [(0, 0)] * customers
    )
    assert (
        constant_space.clusters(4).select("cluster", "squared_distance").collect()
        == [(0, 0)] * customers
    )
    assert constant_space.label_silhouettes("value_tier").collect() == [
        (None, customers, None)
    ] * bool(customers)
    with pytest.raises(InsufficientDataError, match="cannot segment"):
        Segmentation.of(constant_space.points.table.drop(*constant_space.points.axes))


def test_kmeans_selects_best_initialisation_even_if_it_converges_later(
    spark, monkeypatch
):
    """One cluster per parallel line is a local optimum; splitting both lines in half gives slightly lower inertia."""
    rows = [
        (2 * x + side, float(x), 49.0 * side) for x in range(100) for side in (0, 1)
    ]
    line_points = Points(
        table(spark, rows, "id long, x double, y double"), "id", ["x", "y"]
    )
    initial_centres = np.array([[[49.5, 0], [49.5, 49]], [[0, 24.5], [1, 24.5]]])
    assert kmeans.fit_best_of_starts(line_points, initial_centres)[
        2
    ].means == pytest.approx(np.array([[24.5, 24.5], [74.5, 24.5]]), abs=1)
    monkeypatch.setattr(kmeans, "MAX_STEPS", 2)
    with pytest.raises(ConvergenceError):
        kmeans.fit_best_of_starts(line_points, initial_centres)


def test_pca_projection_matches_svd(spark, medium_shop, points):
    _, singular_values, directions = np.linalg.svd(points, full_matrices=False)
    expected = np.array([d * np.sign(d[np.abs(d).argmax()]) for d in directions[:2]])
    components = segments.pca_components(spark, medium_shop).toPandas()
    assert list(components.feature) == list(CLUSTER_FEATURES) * 2
    assert components.loading.to_numpy() == pytest.approx(expected.ravel())
    assert components.explained_variance_ratio.unique() == pytest.approx(
        singular_values[:2] ** 2 / np.sum(singular_values**2)
    )
    assert to_sorted_pandas(
        segments.pca_coordinates(spark, medium_shop)
    ).to_numpy() == pytest.approx(points @ expected.T)


def test_clusters_are_named_from_their_means(segment_store):
    segments_pdf = segment_store.read(segments.SEGMENTS).toPandas()
    rfm_columns = ["recency_days", "frequency", "monetary"]
    for (_, name), members in segments_pdf.groupby(["cluster", "segment"]):
        r, f, m = members[rfm_columns].mean() / segments_pdf[rfm_columns].median()
        rule_matches = {
            "At Risk / Lapsed": r > 1.5 and m < 1,
            "VIP / Champions": m >= 2 and f >= 1,
            "Loyal Regulars": f >= 1 and r <= 1,
            "Low-Engagement / New": f < 0.5 and m < 0.5,
            "Steady / Average": True,
        }
        assert name == next(
            candidate for candidate, is_match in rule_matches.items() if is_match
        )
    chosen_k = segment_store.read("cluster_counts").filter("is_chosen").first().k
    assert set(segments_pdf.k) == {segments_pdf.cluster.nunique()} == {chosen_k}
    assert segment_store.read("segment_map").count() == len(segments_pdf)


def test_segmentation_preserves_features(small_shop, segment_store):
    stored_df = segment_store.read(segments.SEGMENTS).drop("k", "cluster", "segment")
    assert_same_table(
        stored_df, run_sql(small_shop, customers_sql.BUILD_CUSTOMER_FEATURES)
    )


def test_saved_model_reproduces_segment_assignments(segment_store):
    stored_df = (
        segment_store.read(segments.SEGMENTS)
        .drop("cluster")
        .withColumnRenamed("segment", "stored_segment")
    )
    assigned_pdf = SegmentModel.load(segment_store).assign(stored_df).toPandas()
    assert (assigned_pdf.segment == assigned_pdf.stored_segment).mean() >= 0.99


def test_reports_match_stored_segments(spark, small_shop, segment_store):
    segments_pdf = segment_store.read(segments.SEGMENTS).toPandas()
    profile = (
        segments.segment_profile(spark, small_shop).toPandas().set_index("segment")
    )
    means = segments_pdf.groupby("segment")[
        ["recency_days", "frequency", "monetary", "is_churned"]
    ].mean()
    assert profile.iloc[:, 2:].to_numpy() == pytest.approx(
        means.sort_values("monetary").to_numpy()[::-1], abs=0.00501
    )
    assert profile.customer_share.to_dict() == pytest.approx(
        segments_pdf.segment.value_counts(normalize=True).to_dict()
    )
    assert (
        dict(segments.segment_mix(spark, small_shop).collect())
        == segments_pdf.segment.value_counts().to_dict()
    )
    at_risk_pdf = (
        segments_pdf[segments_pdf.is_churned == 0]
        .sort_values(["rfm_score", "customer_id"])
        .head(25)
    )
    worklist = (
        segments.at_risk_worklist(spark, small_shop)
        .select("customer_id", "segment")
        .collect()
    )
    assert worklist == list(zip(at_risk_pdf.customer_id, at_risk_pdf.segment))


def test_dashboard_requires_segments_but_not_models(
    spark, small_shop, segment_store, tmp_path
):
    with pytest.raises(MissingOutputError, match="customer_segments"):
        dashboard.publish_dashboard_tables(spark, small_shop, str(tmp_path))
    pdf = segment_store.read(segments.SEGMENTS).toPandas()
    kpis = dashboard.publish_dashboard_tables(
        spark, small_shop, segment_store.folder
    ).first()
    expected = (
        len(pdf),
        pdf.monetary.sum(),
        sum(pdf.is_churned == 0),
        pdf.is_churned.mean(),
        None,
        None,
        None,
    )
    assert tuple(kpis) == pytest.approx(expected)
    published = segment_store.within(dashboard.FOLDER)
    row_counts = [
        published.read(name).count()
        for name in ("segment_scatter", "at_risk_worklist", "model_comparison")
    ]
    assert row_counts == [len(pdf), 25, 0]

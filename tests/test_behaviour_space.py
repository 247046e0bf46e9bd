from tillmark.models import segmentation
from tillmark.models.segmentation import CLUSTER_FEATURES, CustomerFeatureSpace


def test_small_input_partition_count_does_not_exceed_default_parallelism(spark):
    feature_exprs = [
        f"double(id % {modulus}) AS {name}"
        for modulus, name in enumerate(CLUSTER_FEATURES, 2)
    ]
    space = CustomerFeatureSpace.of(
        spark.range(60_000).selectExpr("string(id) AS customer_id", *feature_exprs)
    )
    points_df = space._laid_out(space.vectors()).table
    assert points_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert points_df.count() == 60_000


def test_silhouettes_reuse_materialized_cluster_assignments(spark, monkeypatch, capsys):
    original_silhouettes = segmentation.silhouettes

    def silhouettes_with_explain(points, labelings):
        points.table.explain()
        return original_silhouettes(points, labelings)

    monkeypatch.setattr(segmentation, "silhouettes", silhouettes_with_explain)
    feature_exprs = [f"double(id % 2) AS {name}" for name in CLUSTER_FEATURES]
    space = CustomerFeatureSpace.of(
        spark.range(20).selectExpr("string(id) AS customer_id", *feature_exprs)
    )
    assert round(space.compare_cluster_counts([2]).silhouettes[2], 6) == 1
    plan = capsys.readouterr().out
    assert "cluster_of_2" in plan and "array_min" not in plan

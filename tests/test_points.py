import numpy as np

from tillmark.models import points


def test_sum_by_key_emits_each_key_once_per_task_across_batches(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    df = spark.range(100, numPartitions=2).selectExpr(
        "id", "double(id) AS x", "int(id % 3) AS label"
    )
    original_map_in_arrow = type(df).mapInArrow
    output_dfs = []

    def map_in_arrow_spy(*args):
        output_dfs.append(original_map_in_arrow(*args))
        return output_dfs[-1]

    monkeypatch.setattr(type(df), "mapInArrow", map_in_arrow_spy)
    keys, sums = points.Points(df, "id", ["x"]).sum_by_key(
        lambda batch, labels: (labels, batch), 1, ["label"]
    )
    assert dict(zip(keys, sums[:, 0])) == {
        label: sum(range(label, 100, 3)) for label in range(3)
    }
    assert output_dfs[0].count() == 2 * 3


def test_chunked_nearest_centroid_search_matches_brute_force():
    vectors, centroids = np.split(
        np.random.default_rng(0).integers(-9, 9, (1300, 3)).astype(float), [1000]
    )
    assert np.array_equal(
        points.nearest_centres(vectors, centroids),
        np.square(vectors[:, None] - centroids).sum(2).argmin(1),
    )

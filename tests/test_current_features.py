from tests.support import assert_same_table, day, line, write_inputs
from tillmark.operators import cleaning
from tillmark.plans import upstream
from tillmark.sources.scratch import materialize


def test_current_features_materializes_only_duplicates_for_large_parquet(
    spark, tmp_path, monkeypatch, as_if_large
):
    lines = [
        line(1),
        line(1),
        line(2, on=40, price=12.0),
        line(3, "B", on=50),
        line(3, "B", on=60, quantity=-1),
    ]
    customers = [(customer_id, "regular", day(0), "North") for customer_id in "ABC"]
    data_dir = write_inputs(tmp_path, transactions_raw=lines, customers_raw=customers)
    materialized_counts = []
    expected_df, _ = upstream.build_latest_features_and_date(
        upstream.history(spark, data_dir), upstream.load_customers(spark, data_dir)
    )
    monkeypatch.setattr(
        cleaning,
        "materialize",
        lambda df: materialized_counts.append(df.count()) or materialize(df),
    )
    assert_same_table(upstream.current_features(spark, data_dir), expected_df)
    assert max(materialized_counts) == 1

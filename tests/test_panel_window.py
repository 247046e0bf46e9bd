from tests.support import day, line, table
from tillmark.operators import activity, cleaning, panel
from tillmark.sources import schemas


def test_lines_after_last_label_window_are_not_shuffled(spark, monkeypatch):
    purchases = [("A", 0), ("A", 100), ("B", 0), ("B", 101), ("B", 300)]
    raw_df = table(
        spark,
        [
            line(order_id, customer_id, order_day)
            for order_id, (customer_id, order_day) in enumerate(purchases)
        ],
        schemas.RAW_LINES,
    )
    customers_df = table(
        spark,
        [(customer_id, "regular", day(0), "North") for customer_id in "AB"],
        schemas.CUSTOMERS,
    )
    shuffled_counts = []
    original_summarise_days = activity.summarise_days

    def summarise_days_spy(lines_df, summary):
        shuffled_counts.append(lines_df.count())
        return original_summarise_days(lines_df, summary)

    monkeypatch.setattr(activity, "summarise_days", summarise_days_spy)
    panel_df = panel.build(
        cleaning.apply_cleaning_rules(raw_df, cleaning.NO_FENCES),
        customers_df,
        panel.Snapshots(day(10), 1, 45),
    )
    assert sorted(
        panel_df.select("customer_id", "frequency", "future_churn").collect()
    ) == [("A", 1, 0), ("B", 1, 1)]
    assert shuffled_counts == [3]

import pytest

from tests.support import line, write_inputs
from tillmark import cli, session
from tillmark.sources.store import Store


@pytest.fixture
def data_dir(tmp_path):
    lines = [line(1), line(2, on=40)]
    customers = [("A", None, None, None)]
    return write_inputs(
        tmp_path / "in", transactions_raw=lines, customers_raw=customers
    )


def test_result_is_written_under_job_name(spark, odd_data, tmp_path):
    options = [
        "--input",
        odd_data,
        "--output",
        str(tmp_path),
        "--as-of",
        "2022-07-01",
        "--csv",
    ]
    cli.run(spark, cli.parse_args(["customer_features_as_of", *options]))
    stored_df = Store(spark, str(tmp_path)).read("customer_features_as_of")
    assert stored_df.select("customer_id", "recency_days").collect() == [
        ("NEVER_BOUGHT", 16)
    ]
    assert any(
        "NEVER_BOUGHT,starter" in part.read_text()
        for part in tmp_path.glob("*_csv/*.csv")
    )


def test_shuffle_partitions_scale_with_input_unless_already_configured(spark):
    new_session = spark.newSession()
    partition_counts = []
    for input_bytes in (2**20, 2**40, 2**50):
        session.configure_shuffle_partitions(new_session, input_bytes)
        partition_counts.append(new_session.conf.get(session.INITIAL_PARTITIONS, None))
    assert partition_counts == [None, "32768", "32768"]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert len(cli.discover_jobs()) >= 90 and all(
        name in help_tokens for name in cli.discover_jobs()
    )

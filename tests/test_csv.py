import csv
import io
import random
from datetime import date

import pytest

from tests.support import assert_same_table, line, table
from tillmark.errors import SchemaMismatchError
from tillmark.operators import exports
from tillmark.plans import ingest
from tillmark.sources import csv_files, schemas
from tillmark.sources.inputs import Inputs
from tillmark.sources.store import Store


def classify(spark, lines):
    lines_df = table(
        spark,
        [("f", line_no, text) for line_no, text in enumerate(lines)],
        schemas.EXPORT_LINES,
    )
    return exports.classify_lines(lines_df).orderBy("line_no").collect()


def test_malformed_lines_are_rejected_with_first_failed_check(spark):
    # These lines are synthetic and intentionally malformed.
    expected_reasons = {
        '1,A,2024-01-01,P,7" single,1,1.0': "quoting",
        '1,A,2024-01-01,P,"a"b,1,1.0,R': "quoting",
        '1,A,2024-01-01,P,""",1,1.0,R': "quoting",
        "1,A,2024-01-01,P,c,1,1.0": "field_count",
        "1,A,2024-01-01,P,c,1,1.0,R,": "field_count",
        "4.1E+09,,2024-01-01,P,c,1,1.0,R": "order_id",
        '1,"",2024-02-30,P,c,1,1.0,R': "customer_id",
        "1,A,2024-02-30,,c,1,1.0,R": "order_date",
        "1,A,0000-01-01,P,c,1,1.0,R": "order_date",
        "1,A,2024-01-01,,c,x,1.0,R": "product_id",
        "1,A,2024-01-01,P,c,2147483648,x,R": "quantity",
        "1,A,2024-01-01,P,c,1\r,1.0,R": "quantity",
        "1,A,2024-01-01,P,c,1,1.0d,R": "unit_price",
    }
    actual = [
        (row.line_text, row.status, row.reason)
        for row in classify(spark, expected_reasons)
    ]
    assert actual == [
        (text, "rejected", reason) for text, reason in expected_reasons.items()
    ]


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(2)

    def generate_text():
        return "".join(rng.choices('ab ,"\\#é\t', k=rng.randint(1, 6)))

    records = [
        (
            n - 9,
            generate_text(),
            date(2024, 2, 29),
            generate_text(),
            generate_text(),
            -n,
            n / 4,
            generate_text(),
        )
        for n in range(500)
    ]
    records.append(
        (
            2**63 - 1,
            "A",
            date(1, 1, 1),
            "P",
            'say ""hi"", ' * 20_000,
            -(2**31),
            None,
            None,
        )
    )
    buffer = io.StringIO()
    for record in records:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        ).writerow(record)
    rows = classify(spark, buffer.getvalue().split("\n")[:-1])
    assert [
        tuple(row[name] for name in schemas.RAW_LINES.names) for row in rows
    ] == records


def test_write_csv_preserves_all_values(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        " outer ",
        'a "b", c',
        '"',
        '""',
        "\\",
        "\\N",
        "null",
        "#x",
        "mid\rline",
        "end\r",
        "陶器",
    ]
    df = table(
        spark,
        [(value, 0.1 + 0.2, value) for value in values],
        "first string, price double, last string",
    )
    assert_same_table(csv_files.write_csv(df, str(tmp_path / "out")), df)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    files = {
        "big.csv": [f"line {n}" if n % 50 else "" for n in range(1, 900)],
        "café 5%+.csv": ["a\r", "b\rc"],
    }
    (tmp_path / "export_lines.csv").mkdir()
    for name, lines in files.items():
        (tmp_path / "export_lines.csv" / name).write_bytes(
            "".join(f"{text}\n" for text in lines).encode()
        )
    actual = sorted(
        tuple(row) for row in Inputs(spark, str(tmp_path)).export_lines().collect()
    )
    assert actual == [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]


def test_reads_raw_tables_from_csv(spark, tmp_path):
    (tmp_path / "transactions_raw.csv").write_bytes(
        f"{exports.HEADER}\r\n1,A,2023-01-01,P1,Books,1,10.0,\r\n".encode()
    )
    assert [
        tuple(row) for row in Inputs(spark, str(tmp_path)).transactions().collect()
    ] == [line(region=None)]


def test_csv_columns_are_resolved_by_header_per_file(spark, tmp_path):
    (tmp_path / "products.csv").mkdir()
    files = {
        "reordered [1].csv": "\ufeffunit_price,category,product_id\r\n1.5,Books,P1\r\n",
        "extra.csv": 'note,product_id,Category,category,unit_price\nx,P2,y,"two\r\nlines, ""quoted""",\nx,P3,y,"",3\n',
        "only_header.csv": "product_id,category,unit_price\n",
    }
    for name, text in files.items():
        (tmp_path / "products.csv" / name).write_bytes(text.encode())
    products_df = Inputs(spark, str(tmp_path), multi_line=True).products()
    assert sorted(products_df.collect()) == [
        ("P1", "Books", 1.5),
        ("P2", 'two\r\nlines, "quoted"', None),
        ("P3", "", 3.0),
    ]


def test_missing_csv_column_is_named_in_schema_error(spark, tmp_path):
    (tmp_path / "products.csv").write_text("category,product_id,price\nBooks,P1,1.0\n")
    with pytest.raises(SchemaMismatchError, match="column unit_price is missing"):
        Inputs(spark, str(tmp_path)).products()


def test_clean_csv_export_writes_quarantine_and_audit_tables(spark, odd_data, tmp_path):
    for _ in range(2):
        clean_df = ingest.clean_csv_export(spark, odd_data, str(tmp_path))
    store = Store(spark, str(tmp_path))
    audit = store.read(ingest.CLEAN_CSV_AUDIT).first()
    assert (audit.rows_in, audit.duplicates_removed, clean_df.count()) == (7, 2, 5)
    assert store.read(ingest.QUARANTINE).count() == 18

"""Tests for reading CSV exports and deliveries. All unusual and malformed input is synthetic."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from tillhouse.deliveries.drift import propose_column_mappings
from tillhouse.deliveries.jobs import match_drifted_columns
from tillhouse.deliveries.values import scan_records
from tillhouse.functions.csv_fields import split_fields, unquoted
from tillhouse.functions.parsing import read_count, read_money, read_time
from tillhouse.layout import PAYMENTS
from tillhouse.sources.csv_exports import FILE_POSITION, read_csv, write_csv
from tillhouse.sources.feeds import schema_of
from tillhouse.sources.landing import DeliveredFiles

# Pads lines so that a few of them span several input splits.
LONG_PADDING = " " * 3_000


def evaluate_on_texts(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", function(F.col("text"))).collect())


def write_csv_file(folder, text, name="table.csv"):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            read_money,
            {
                " 4.5e+01 ": 45,
                "-2.675": Decimal("-2.68"),
                "+.005": Decimal("0.01"),
                "1e-999999999": 0,
            },
            [
                "$4.50",
                "4,50",
                "inf",
                "1d",
                ".",
                "1e999999999",
                "9999999999999999.995",
                "3\n",
                "١",
            ],
        ),
        (
            read_count,
            {"-3": -3, "3.0": 3, "3e2": 300, "9223372036854775807": 2**63 - 1},
            ["2.5", "9223372036854775808", "1e30", "three"],
        ),
        (
            read_time,
            {
                " 2024-02-29 ": datetime(2024, 2, 29),
                "2024-03-10T02:30:00.000001": datetime(2024, 3, 10, 2, 30, 0, 1),
            },
            [
                "2023-02-29",
                "31/01/2025",
                "2024-01-01 24:00:00",
                "2024-01-01 10:00:00Z",
                "today",
            ],
        ),
    ],
)
def test_parses_valid_values_and_returns_null_for_invalid(
    spark, configure, ansi, function, readable, unreadable
):
    configure("spark.sql.ansi.enabled", ansi)
    expected = readable | dict.fromkeys([*unreadable, None])
    assert evaluate_on_texts(spark, function, expected) == expected


def test_splits_lines_into_fields(spark):
    long_text = '"x,' * 50_000
    expected = {
        "a,, b": ["a", "", " b"],
        '"a,b","""",""': ["a,b", '"', ""],
        '"a""",': ['a"', ""],
        '"' + long_text.replace('"', '""') + '"': [long_text],
        **dict.fromkeys(['a"b', '"a"b', '"a', ' "a"', '"a" ,b']),
    }
    actual = evaluate_on_texts(
        spark, lambda line: F.transform(split_fields(line), unquoted), expected
    )
    assert actual == expected


@pytest.mark.parametrize("split_bytes", ["4k", "1g"])
def test_export_round_trip_preserves_text(spark, tmp_path, configure, split_bytes):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    texts = [
        " a\t",
        'a "b", c',
        '"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#",
        "😀",
        "x" * 9000,
    ]
    df = spark.createDataFrame(
        [(text, text) for text in [*texts, None]], "a string, b string"
    )
    write_csv(df.repartition(2), str(tmp_path / "out"))
    reloaded_df = read_csv(spark, str(tmp_path / "out"), {})
    assert collect_rows(reloaded_df, "a", "b") == collect_rows(df)


def test_compressed_export_is_split_into_part_files_and_read_in_order(spark, tmp_path):
    note = F.when(F.col("id") % 50_000 == 0, 'a\n"b"').otherwise("plain")
    df = spark.range(260_000, numPartitions=1).withColumn("note", note)
    write_csv(df, str(tmp_path / "out"), compression="gzip")
    assert len(list((tmp_path / "out").glob("*.csv.gz"))) == 2
    reloaded_df = read_csv(spark, str(tmp_path / "out"), {"id": "bigint"})
    assert (
        reloaded_df.orderBy(FILE_POSITION).drop(FILE_POSITION).collect() == df.collect()
    )


def test_large_export_preserves_row_order_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "8k")
    numbers = list(range(20_000, 0, -1))
    path = write_csv_file(tmp_path, "\n".join(map(str, ["n", *numbers])))
    df = read_csv(spark, path)
    assert df.select(F.spark_partition_id()).distinct().count() > 10
    assert [row.n for row in df.orderBy(FILE_POSITION).collect()] == numbers


def test_staged_copy_is_under_half_the_export_size(spark, tmp_path):
    lines = (f"ORD{n:09d},{n**3 % 99_991},{n**5 % 999_983}" for n in range(50_000))
    path = write_csv_file(tmp_path, "\n".join(["id,a,b", *lines]))
    staged_files = [
        Path(uri.removeprefix("file://"))
        for uri in read_csv(spark, path, {}).inputFiles()
    ]
    assert (
        sum(file.stat().st_size for file in staged_files)
        < Path(path).stat().st_size / 2
    )


def test_file_with_multiline_values_is_read_in_multiple_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "4k")
    notes = ["plain", "a\nb", '"\r\n\n"', "n,note,more\n" * 400] * 8
    values = ['"' + note.replace('"', '""') + '"' for note in notes]
    lines = (f"{n},{value},{value}\r\n" for n, value in enumerate(values))
    df = read_csv(spark, write_csv_file(tmp_path, "n,note,more\n" + "".join(lines)))
    assert df.select(f"{FILE_POSITION}.file_block_start").distinct().count() >= 8
    actual = df.orderBy(FILE_POSITION).drop(FILE_POSITION).collect()
    assert list(map(tuple, actual)) == [(n, note, note) for n, note in enumerate(notes)]


@pytest.mark.parametrize("split_bytes", ["4k", "1g"])
@pytest.mark.parametrize(
    ("first_lines", "problem"),
    [
        ('1,5" disk,"Acme', "bad quoting"),
        ('1,a,"Acme', "a quote is left open"),
        ('1,a,"Acme\n9,z,Z\n0,b,"Bolt', "bad quoting"),
        ('1,5" disk,x\n0,7" disk,y', "bad quoting"),
    ],
)
def test_malformed_quoting_raises_instead_of_dropping_rows(
    spark, tmp_path, configure, split_bytes, first_lines, problem
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    lines = ["id,name,brand", *first_lines.splitlines(), "2,b,B", "3,c,C", "4,d,D"]
    path = write_csv_file(
        tmp_path, "".join(f"{LONG_PADDING}{line}\n" for line in lines)
    )
    with pytest.raises(Exception, match=f"table.csv: {problem}"):
        read_csv(spark, path, {}).count()


@pytest.mark.parametrize("split_bytes", ["4k", "1g"])
@pytest.mark.parametrize(
    "text", ["a,b\n1,x\r\n  \r\n2,y\r\n", "\na,b\r\n1,x\n   \n2,y"]
)
def test_handles_mixed_line_endings_and_blank_lines(
    spark, tmp_path, configure, split_bytes, text
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    df = read_csv(
        spark, write_csv_file(tmp_path, text.replace(",", f",{LONG_PADDING}")), {}
    )
    assert collect_rows(df, "a", "b") == Counter(
        [("1", LONG_PADDING + "x"), ("2", LONG_PADDING + "y")]
    )


def test_schema_is_inferred_from_all_values(spark, tmp_path):
    text = "\ufeffN,x,flag,mixed,none\r\n1,1,true,1,NA\r\n\r\n,-inf,FALSE,a\r\n"
    df = read_csv(spark, write_csv_file(tmp_path, text)).drop(FILE_POSITION)
    assert df.schema.simpleString() == (
        "struct<n:bigint,x:double,flag:boolean,mixed:string,none:string>"
    )
    assert collect_rows(df) == Counter(
        [(1, 1, True, "1", None), (None, float("-inf"), False, "a", None)]
    )


def test_export_line_with_too_many_fields_raises(spark, tmp_path):
    with pytest.raises(Exception, match="too many fields"):
        read_csv(spark, write_csv_file(tmp_path, "a,b\n1,2\n1,2,3\n"), {}).collect()


def test_part_files_with_mismatched_headers_raise(spark, tmp_path):
    write_csv_file(tmp_path, "a,b\n1,2\n", "part-1.csv")
    write_csv_file(tmp_path, "b,a\n2,1\n", "part-2.csv")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), {}).collect()


@pytest.mark.usefixtures("at_scale")
def test_large_delivery_lines_are_numbered_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "300")
    write_csv_file(
        tmp_path, "\n".join(["line", *map(str, range(2, 500))]), "my file.csv"
    )
    deliveries = DeliveredFiles.from_folder(spark, str(tmp_path))
    assert collect_rows(deliveries.files, "file_name", "header_line") == {
        ("my file.csv", "line"): 1
    }
    numbered_lines = collect_rows(deliveries.lines, "row_no", "line_text")
    assert numbered_lines == Counter((number, str(number)) for number in range(2, 500))


def test_each_delivery_is_parsed_with_its_own_header(spark, tmp_path):
    write_csv_file(
        tmp_path,
        'order_id,payment_amount\nO1,5\n\nO2\nO3,1,2\nO"4,1\n',
        "a/payments.csv",
    )
    write_csv_file(
        tmp_path,
        '" Payment_Amount",order_id,order_id\n"N/A","O,5",O6\n',
        "b/payments.csv",
    )
    records = scan_records(DeliveredFiles.from_folder(spark, str(tmp_path)), PAYMENTS)
    assert collect_rows(records, *PAYMENTS.columns) == Counter(
        [("O1", None, "5"), ("O2", None, None), ("O,5", None, None)]
    )


def test_column_mapping_uses_only_earlier_files_and_maps_each_column_once(spark):
    files = [
        ("ref,payment_method", ["ORD1,Card"]),
        ("order_id,payment_method", ["ORD1,Card", "ORD2,Cash"]),
        ("how,ref,old_ref,note", ["Cash,ORD2,ORD7,NA", "Card,ORD3,ORD8", 'bro"ken']),
    ]
    deliveries = DeliveredFiles(
        spark.createDataFrame(
            [
                (n, "payments.csv", datetime(2025, 1, 1), file[0])
                for n, file in enumerate(files)
            ],
            schema_of("landing_files"),
        ),
        spark.createDataFrame(
            [
                (row_no, n, line)
                for n, file in enumerate(files)
                for row_no, line in enumerate(file[1])
            ],
            schema_of("landing_lines"),
        ),
    )
    proposals = propose_column_mappings(deliveries)
    assert set(
        collect_rows(proposals, "file_id", "header_name", "verdict", "proposed_column")
    ) == {
        (0, "ref", "new_column", None),
        (2, "how", "renamed", "payment_method"),
        (2, "ref", "renamed", "order_id"),
        (2, "old_ref", "new_column", None),
        (2, "note", "no_values", None),
    }


def test_maps_renamed_columns_and_leaves_new_columns_unmapped(spark, retail_folder):
    proposals = match_drifted_columns(spark, retail_folder)
    assert set(collect_rows(proposals, "header_name", "proposed_column")) == {
        ("client_id", "customer_id"),
        ("loyalty_points", None),
        ("gift_wrap", None),
        ("remark", None),
    }


def test_maps_columns_with_masked_headers(spark, retail_folder):
    deliveries = DeliveredFiles.from_tables(spark, retail_folder)
    should_mask = (F.col("arrived_at") > "2025-02-24") & ~F.col("header_line").contains(
        '"'
    )
    masked_header = F.regexp_replace("header_line", "([^,]+)", "was $1")
    header = F.when(should_mask, masked_header).otherwise(F.col("header_line"))
    files = deliveries.files.withColumn("header_line", header)
    proposals = propose_column_mappings(DeliveredFiles(files, deliveries.lines))

    masked = proposals.filter(
        "startswith(header_name, 'was ') AND value_count > 0"
    ).collect()
    correct = [row for row in masked if row.header_name == f"was {row.proposed_column}"]
    incorrect = [row for row in masked if row.proposed_column and row not in correct]
    assert len(correct) >= 0.8 * len(masked) > 30
    assert len(incorrect) <= 0.05 * len(masked)

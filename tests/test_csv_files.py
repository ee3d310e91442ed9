"""Test validation and parsing of incoming CSV files. All files, including malformed ones, are synthetic."""

import csv
import io
import random

import pytest

from buyerlens.functions.text import NULL_TOKENS
from buyerlens.schema import CLIENT_COLUMNS, LISTING_COLUMNS, REQUIRED_LISTING_COLUMNS
from buyerlens.sources import feeds
from buyerlens.sources.csv_files import (
    Intake,
    validate_headers,
    read_csv_folders,
    parse_csv_files,
)
from buyerlens.sources.feeds import read_csv_feed
from tests import builders
from tests.compare import assert_rows_equal

BYTE_ORDER_MARK = chr(0xFEFF)
HEADER = ",".join(REQUIRED_LISTING_COLUMNS)


def test_headers_are_normalised_and_validated(spark):
    uppercase_header = ",".join(
        f'" {name.upper()}\t"' for name in REQUIRED_LISTING_COLUMNS
    )
    incomplete_header = (
        "transaction_date,listing_status,listing_id,floor_area_sqft,client_ref"
    )
    files = builders.make_csv_files(
        spark,
        ("properties", f"{BYTE_ORDER_MARK}\r\n\n{uppercase_header}\r\n"),
        ("properties", f'{BYTE_ORDER_MARK}"a,""b""",{HEADER},'),
        ("properties", f"{HEADER},Sale_Price"),
        ("properties", incomplete_header),
        ("Properties", HEADER),
        ("clients", None),
        ("clients", BYTE_ORDER_MARK),
    )
    all_missing = ",".join(sorted(CLIENT_COLUMNS))
    assert_rows_equal(
        validate_headers(files).drop("feed"),
        [
            (1, HEADER, "", True),
            (2, f'a,"b",{HEADER},', "", True),
            (3, f"{HEADER},sale_price", "", False),
            (4, incomplete_header, "sale_price,unit_category", False),
            (5, HEADER, "", False),
            (6, "", all_missing, False),
            (7, "", all_missing, False),
        ],
    )


def test_malformed_records_are_padded_or_quarantined(spark, tmp_path):
    long_field = 'a "b",\n' * 30_000
    escaped_field = long_field.replace('"', '""')
    text = f'{HEADER},tower,tower\nL1,"NA",Sold,1,2,3,4,A,B\n\n#short\r\n1,2,3,4,5,6,7,8,9,10\n \n"{escaped_field}",5" pipe\\'
    files = [
        ("properties", text),
        ("properties", HEADER),
        ("clients", "x\n1"),
        ("clients", ""),
    ]
    intake = Intake.store(
        builders.make_csv_files(spark, *files), str(tmp_path / "intake")
    )

    assert_rows_equal(
        intake.listings.select("record_no", "listing_id", "client_ref", "tower"),
        [
            (1, "L1", None, "A"),
            (2, "#short", None, None),
            (4, " ", None, None),
            (5, long_field, '5" pipe\\', None),
        ],
    )
    assert_rows_equal(
        intake.quarantine.drop("feed"),
        [
            (1, 3, "more fields than the header", "1,2,3,4,5,6,7,8,9,10"),
            (3, 0, "missing columns: " + ",".join(sorted(CLIENT_COLUMNS)), "x\n1"),
            (4, 0, "empty file", ""),
        ],
    )
    assert_rows_equal(
        intake.ledger.drop("feed"),
        [
            (1, "landed", 4, 3, 1),
            (2, "landed", 0, 0, 0),
            (3, "rejected", 0, 0, 0),
            (4, "rejected", 0, 0, 0),
        ],
    )


def test_python_csv_writer_output_round_trips(spark):
    rng = random.Random(3)
    files, expected = [], []
    for file_id in range(1, 41):
        columns = rng.sample([*LISTING_COLUMNS, "notes"], len(LISTING_COLUMNS) + 1)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.DictWriter(
            buffer, columns, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writeheader()
        for record_no in range(1, rng.randrange(20)):
            tokens = [
                "a",
                "é星",
                '"',
                ",",
                "\n",
                "\r\n",
                "\\",
                " ",
                "#",
                "NA",
                "😀",
                chr(0x2028),
            ]
            record = {
                name: "".join(rng.choices(tokens, k=rng.randrange(4)))
                for name in columns
            }
            writer.writerow(record)
            values = (
                None if record[name] in NULL_TOKENS else record[name]
                for name in LISTING_COLUMNS
            )
            expected.append((file_id, record_no, *values))
        files.append(("properties", buffer.getvalue()))
    assert_rows_equal(
        Intake(parse_csv_files(builders.make_csv_files(spark, *files))).listings,
        expected,
    )


def test_file_ids_are_assigned_in_path_order(spark, tmp_path):
    for name, text in {
        "b.csv": f"{HEADER}\nL2",
        "a 1.csv": f"{BYTE_ORDER_MARK}{HEADER}\nLé",
    }.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    listings = Intake(
        parse_csv_files(read_csv_folders(spark, {"properties": str(tmp_path)}))
    ).listings
    assert_rows_equal(listings.select("file_id", "listing_id"), [(1, "Lé"), (2, "L2")])


def test_large_files_preserve_row_order_across_partitions(
    spark, tmp_path, spark_setting
):
    spark_setting("spark.sql.files.maxPartitionBytes", "2000")
    for name, numbers in {"a.csv": range(1, 500), "b.csv": range(500, 4000)}.items():
        (tmp_path / name).write_text("number\n" + "\n".join(map(str, numbers)))
    feed = read_csv_feed(spark, str(tmp_path), multi_line=False)
    assert_rows_equal(
        feed.select("row_ord", "number"),
        [(number, str(number)) for number in range(1, 4000)],
    )


@pytest.mark.parametrize("note", ['say "hi", twice', 'two\n"lines",\nand more'])
def test_large_file_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, spark_setting, monkeypatch, note
):
    spark_setting("spark.sql.files.maxPartitionBytes", "2000")
    monkeypatch.setattr(feeds, "_WORTH_SPREADING_BYTES", 100)
    monkeypatch.setattr(feeds, "_spread", lambda df, _: df)
    rows = [(str(number), note if number == 300 else "plain") for number in range(500)]
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("number", "note"), *rows])
    feed = read_csv_feed(spark, str(tmp_path), ordered=False).drop("received_at")

    assert_rows_equal(feed, rows)
    assert (feed.rdd.getNumPartitions() == 1) == ("\n" in note)

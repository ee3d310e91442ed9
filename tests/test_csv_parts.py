"""Test chunked reads of large CSV files against whole-file reads. All files, including malformed ones, are synthetic."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from buyerlens.schema import CLIENT_COLUMNS
from buyerlens.sources import csv_parts
from buyerlens.sources.csv_files import Intake, read_csv_folders, parse_csv_files
from buyerlens.sources.streams import stream_csv_folders
from buyerlens.streaming.landing import ingest_csv_files
from buyerlens.support import files

HEADER = ",".join(CLIENT_COLUMNS)


@pytest.fixture
def limit_cells(spark_setting, monkeypatch):
    """Return a function that caps whole-file reads at 500 bytes, forcing larger files to be read in chunks."""

    def apply_limits() -> None:
        spark_setting("spark.sql.sources.binaryFile.maxLength", "500")
        spark_setting("spark.sql.files.maxPartitionBytes", "3000")
        spark_setting("spark.sql.files.openCostInBytes", "0")
        monkeypatch.setattr(csv_parts, "_WHOLE_FILE_BYTES", 500)
        monkeypatch.setattr(csv_parts, "_BLOCK_BYTES", 24)

    return apply_limits


def test_chunked_read_matches_whole_file_read(spark, tmp_path, limit_cells):
    rng = random.Random(7)
    tokens = [
        "a",
        "é😀",
        '"',
        '""',
        ',"',
        ",",
        ",,,,,",
        "\n",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\ufeff",
    ]
    contents = {
        f"{i}.csv": f"{HEADER}\n" + "".join(rng.choices(tokens, k=2500))
        for i in range(4)
    }
    contents["a [1] {b,c} 5%+.csv"] = (
        f'\ufeff"long\n{"x" * 50}\nnote",{HEADER}\n"' + 'a ""b"",\n' * 500 + '",C1\n,C2'
    )
    contents["unclosed.csv"] = "\n" * 99 + f'{HEADER}\nC1,"open\n' + 'C2,""\n' * 99
    contents["small.csv"] = f"{HEADER}\nC1"
    contents["rejected.csv"] = "client_id\n" + '"C\n1"\n\n' * 99
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "latin.csv").write_bytes(
        (f"{HEADER}\n" + 'Cé,"é\néé a"\n' * 99).encode("latin-1")
    )

    def read_records() -> tuple[list, list]:
        rows = parse_csv_files(
            read_csv_folders(spark, {"clients": str(tmp_path)})
        ).collect()
        rows.sort(key=lambda row: (row.file_id, row.record_no))
        rejected = [row.text for row in rows if row.kind == "rejected_file"]
        return [row for row in rows if row.kind != "rejected_file"], rejected

    whole_file_rows, _ = read_records()
    limit_cells()
    chunked_rows, rejected = read_records()

    assert len(whole_file_rows) > 1000 and chunked_rows == whole_file_rows
    assert (
        "".join(rejected) == contents["rejected.csv"] and max(map(len, rejected)) < 50
    )


def test_large_files_are_ingested_exactly_once_after_failure(
    spark, tmp_path, limit_cells, monkeypatch
):
    input_dir = tmp_path / "inbox"
    original_rename = files.rename
    input_dir.mkdir()
    (input_dir / "large 1.csv").write_text(
        f"{HEADER}\n" + "".join(f'C{i},"a\nb"\n' for i in range(1, 100))
    )
    (input_dir / "small.csv").write_text(f"{HEADER}\nC100")
    limit_cells()

    def run_ingestion() -> Intake:
        stream_df = stream_csv_folders(spark, {"clients": str(input_dir)})
        return ingest_csv_files(
            stream_df, str(tmp_path / "landed"), str(tmp_path / "checkpoint")
        )

    def rename_then_fail(*args) -> None:
        original_rename(*args)
        raise OSError("a made-up stop")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="a made-up stop"
    ):
        patch.setattr(files, "rename", rename_then_fail)
        run_ingestion()

    ingested = (
        run_ingestion()
        .client_feed()
        .select("row_ord", "client_id", "client_type")
        .collect()
    )
    assert sorted(ingested) == [
        *((i, f"C{i}", "a\nb") for i in range(1, 100)),
        (100, "C100", None),
    ]

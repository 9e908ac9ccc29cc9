import math
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskframe.functions.cells import NULL_MARKERS
from riskframe.plans.ingest.branch_files import load_branch_files
from riskframe.plans.ingest.loan_files import load_csv_files
from riskframe.sources.csv_files import read_csv, write_csv
from riskframe.sources.csv_lines import number_and_limit_records
from riskframe.sources.schemas import TableSchema
from riskframe.sources.tables import read_table
from riskframe.storage import (
    BACKUP_SUFFIX,
    Folder,
    ScratchFolder,
    create_small_dataframe,
    write_table,
)

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    strings = [
        " a ",
        "a,b",
        'q"q',
        '"',
        "two\nlines",
        "cr\rcr",
        "both\r\nends",
        "\\",
        '\\"',
        "#x",
        "Café",
        " ",
        "T",
    ]
    numbers = [0.1, 1 / 3, 5e-324, 1.7976931348623157e308, math.inf, -math.inf, None]
    rows = [
        (2**63 - 1 - n, text, numbers[n % 7])
        for n, text in enumerate([*strings, *NULL_MARKERS, None])
    ]
    df = create_small_dataframe(
        spark, rows * 2, "id bigint, t string, x double"
    ).select("t", "id", "x")
    write_csv(df.repartition(3), str(tmp_path / "in" / "things"))
    schemas = {"things": TableSchema(dict(df.dtypes))}
    for _ in range(2):
        report_df = load_csv_files(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), schemas
        )
    loaded_df = read_table(spark, str(tmp_path / "out"), "things").select(
        "id", "t", "x"
    )
    assert sorted(loaded_df.collect()) == sorted(
        (n, t if t in strings else None, x) for n, t, x in rows * 2
    )
    assert report_df.filter("column_name = 't'").first().text_length == 2 * sum(
        map(len, strings)
    )


def test_resolves_columns_by_name_and_infers_undeclared_types(spark, tmp_path):
    (tmp_path / "Bureau_Balance.csv").write_bytes(
        b"\xef\xbb\xbfW,MONTHS_BALANCE,N,X,E,SK_ID_BUREAU\r\n1,NA,1,1,,7\r\nword,-2,N/A,1.5,,8\r\n"
    )
    df = read_table(spark, str(tmp_path), "bureau_balance")
    assert df.columns == ["w", "months_balance", "n", "x", "e", "sk_id_bureau"]
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "bigint",
        "bigint",
        "double",
        "double",
        "bigint",
    ]
    assert df.collect() == [
        ("1", None, 1, 1, None, 7),
        ("word", -2, None, 1.5, None, 8),
    ]


def test_missing_file_missing_column_and_invalid_number_raise_clear_errors(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="bureau_balance"):
        read_table(spark, str(tmp_path), "bureau_balance")
    # Deliberately invalid files.
    (tmp_path / "bureau_balance.csv").write_text("SK_ID_BUREAU\n1\n")
    with pytest.raises(ValueError, match="months_balance"):
        read_table(spark, str(tmp_path), "bureau_balance")
    (tmp_path / "bureau_balance.csv").write_text(
        "SK_ID_BUREAU,MONTHS_BALANCE\n1,soon\n"
    )
    with pytest.raises(
        Exception, match="months_balance is declared bigint but holds soon"
    ):
        read_table(spark, str(tmp_path), "bureau_balance").collect()


def test_rejects_record_with_extra_field(spark, tmp_path):
    # Deliberately malformed file.
    (tmp_path / "a.csv").write_text("A,B\n1,2,3\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path)).collect()


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("A,B\n1,2\n")
    (tmp_path / "b.csv").write_text("B,A\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.fixture
def tiny_splits(session_setting):
    session_setting("spark.sql.files.maxPartitionBytes", "500")


@pytest.mark.parametrize("text", ["a,b", "a\nb", '\r\n""\n\n,'])
def test_large_file_is_partitioned_even_with_multiline_fields(
    spark, tmp_path, tiny_splits, text
):
    (tmp_path / "a.csv").write_bytes(
        b"N,T\n" + "".join(f'{n},"{text}"\n' for n in range(500)).encode()
    )
    df = read_csv(spark, str(tmp_path))
    assert sorted(df.collect()) == [(n, text.replace('""', '"')) for n in range(500)]
    assert df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize(
    "content", [b'A,B\n1,"x\ny",3\n', b'A,B\n1,"never closed\n2,b\n']
)
def test_rejects_malformed_multiline_record(spark, tmp_path, content):
    # Deliberately malformed files.
    (tmp_path / "a.csv").write_bytes(content)
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path)).collect()


def test_undeclared_column_with_infinities_is_inferred_as_numeric(spark, tmp_path):
    (tmp_path / "a.csv").write_text("X\n1\nInfinity\n-inf\n")
    assert [row.x for row in read_csv(spark, str(tmp_path)).collect()] == [
        1,
        math.inf,
        -math.inf,
    ]


def test_row_limit_does_not_parse_later_records(spark, tmp_path):
    # The last record is deliberately malformed.
    (tmp_path / "a.csv").write_text('N,T\n1,"a\n\n\nb"\n2\n')
    assert read_csv(spark, str(tmp_path), num_rows=1).collect() == [(1, "a\n\n\nb")]


def test_row_limit_returns_first_rows_in_file_order(spark, tmp_path, tiny_splits):
    (tmp_path / "a.csv").write_text("N\n9\n8\n")
    (tmp_path / "b.csv").write_text(
        "N\n" + "".join(f"{n}\n" for n in range(500, 0, -1))
    )
    assert [row.n for row in read_csv(spark, str(tmp_path), num_rows=4).collect()] == [
        9,
        8,
        500,
        499,
    ]


def test_row_limit_skips_unneeded_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("N\n9\n8\n7\n")
    # Deliberately malformed file.
    (tmp_path / "b.csv").write_text("N\n1,2\n")
    assert [row.n for row in read_csv(spark, str(tmp_path), num_rows=2).collect()] == [
        9,
        8,
    ]


def test_read_table_applies_row_limit(spark, tiny_data):
    limited_df = read_table(spark, tiny_data, "bureau_balance", num_rows=5)
    assert (
        limited_df.collect()
        == read_table(spark, tiny_data, "bureau_balance").collect()[:5]
    )


@pytest.mark.parametrize(("limit", "kept"), [(2, 2), (5000, 4), (None, 4)])
def test_records_are_numbered_without_gaps(spark, limit, kept):
    lines = {900_000: "z", 1: "H", 2: "", 3: "x", 5: "x", 70_000: " "}
    rows = [("b", 1, "H"), *(("a", *line) for line in lines.items())]
    records = sorted(
        number_and_limit_records(
            create_small_dataframe(spark, rows, LINES_SCHEMA), limit
        ).collect()
    )
    assert [(row.line_no, row.record_no) for row in records] == [
        (3, 1),
        (5, 2),
        (70_000, 3),
        (900_000, 4),
    ][:kept]


def test_invalid_lines_are_quarantined_with_raw_text(spark, tmp_path):
    # The last three lines are deliberately invalid.
    lines = ["Target,NOTE,sk_id_curr", '1,"a,b",7', "1,x,8,9", "yes,x,", "1"]
    tables = load_branch_files(
        create_small_dataframe(
            spark, [("a", *line) for line in enumerate(lines, 1)], LINES_SCHEMA
        ),
        str(tmp_path),
    )
    assert tables["applications"].select(
        "sk_id_curr", "target", "occupation"
    ).collect() == [(7, 1, None)]
    assert sorted(tables["quarantine"].collect()) == [
        ("a", 3, lines[2], "malformed"),
        ("a", 4, lines[3], "bad_number"),
        ("a", 5, lines[4], "no_id"),
    ]


def test_overwritten_table_is_backed_up_and_excluded_from_reads(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "batch=0"))
    assert write_table(spark.range(7, 8), str(tmp_path / "batch=0")).collect() == [(7,)]
    assert spark.read.parquet(str(tmp_path)).collect() == [(7, 0)]
    (backup_path,) = (tmp_path / BACKUP_SUFFIX).iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 3


@pytest.mark.parametrize("write", [write_table, write_csv])
def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["mine"]


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    scratch = ScratchFolder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Folder(spark, checkpoint_dir).has(Path(scratch.path).name)
    scratch.remove()
    assert not Folder(spark, checkpoint_dir).has(Path(scratch.path).name)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchFolder(SimpleNamespace(sparkContext=mock_context, conf={}), "test")


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "first é")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.read_text("note") == "first é"

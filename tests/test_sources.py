import csv
import gzip
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from airmerge import jobs
from airmerge.functions.text import file_revision
from airmerge.sources import tables
from airmerge.sources.archive import Archive, InputError
from airmerge.sources.csv_tree import CsvTree
from airmerge.sources.file_tree import FileTree
from airmerge.sources.lab_exports import read_lab_folder, write_csv_by_layout
from airmerge.sources.output import OutputFolder
from airmerge.sources.particle_exports import classify_files, read_aerosol_exports
from airmerge.sources.storage import Location
from tests.awkward_archive import COMMENTS, build_edge_case_tables
from tests.support import assert_matches_statement, assert_rows, at, write_rows

KEY_VALUE_SCHEMA = "k INT, v STRING"


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "not yet there")


def test_parses_instrument_and_flight_from_file_name(table):
    expected = [
        ("x/AMS_K1_export.csv", "AMS", "k1"),
        ("AMS/ K2_SP2.csv", "SP2", "k2"),
        ("SP2_K1_export_export.csv", "SP2", "k1export"),
        ("ams_notes.txt", "SMPS", "amsnotes.txt"),
    ]
    files_df = classify_files(table("path STRING", [row[:1] for row in expected]))
    assert_rows(files_df.drop("file_name"), expected)


def test_each_aerosol_file_is_parsed_with_its_own_header(table):
    files = [("AMS_a", "secs,org_k1\n1,2"), ("AMS_b", "so4_k2,secs,org_k3\n\n9,5,7")]
    result_df = read_aerosol_exports(
        table("path STRING, content STRING", files), ["org", "so4"]
    )
    assert_rows(
        result_df,
        [
            ("AMS_a", 2, "k1", 1.0, 2.0, None),
            ("AMS_b", 3, "k2", 5.0, None, 9.0),
            ("AMS_b", 3, "k3", 5.0, 7.0, None),
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "particle_file_catalog",
        "tidy_aerosol",
        "tidy_black_carbon",
        "size_distributions",
    ],
)
def test_directory_source_matches_table_source(spark, awkward_dir, tmp_path, name):
    export_dir = tmp_path / "exports 100%"
    for path, _, content in build_edge_case_tables()["particle_files"]:
        (export_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (export_dir / path).write_bytes((content or "").encode())
    result_df = getattr(jobs, name)(spark, awkward_dir, particle_dir=str(export_dir))
    assert_matches_statement(result_df, name, awkward_dir)


def test_csv_files_are_unioned_by_column_name(spark, tmp_path):
    (tmp_path / "deeper").mkdir()
    (tmp_path / "a.csv").write_text(
        'id,note,when\n1,"x,\n""y""",2024-03-05 00:00:01.5\n2,NA,\n'
    )
    (tmp_path / "deeper" / "b.csv").write_bytes(
        b"other,v,id\r\nz,2.5,3\r\nz,NaN,4\r\nz,NA\r\n"
    )
    schema = StructType.fromDDL("id INT, when TIMESTAMP, note STRING, v DOUBLE")
    assert_rows(
        CsvTree(FileTree(Location(spark, tmp_path))).read(schema).select(*schema.names),
        [
            (1, at(1.5), 'x,\n"y"', None),
            (2, None, "NA", None),
            (3, None, None, 2.5),
            (4, None, None, None),
            (None, None, None, None),
        ],
    )


def test_wide_export_with_blank_header_cells_is_not_truncated(spark, tmp_path):
    header = ["flight", '"two\nlines"', *[""] * 197, "ethane_ppb_v"]
    (tmp_path / "wide.csv").write_text(
        ",".join(header) + "\nK1" + ",x" * 198 + ",2.5\n"
    )
    (tmp_path / "narrow.csv").write_text("ethane_ppb_v,flight\n1.5,K2,surplus\n")
    samples_df = read_lab_folder(spark, tmp_path, ["ethane"])
    assert_rows(samples_df.select("flight", "ethane_ppb_v"), [("K1", 2.5), ("K2", 1.5)])


def test_reads_hidden_nested_and_compressed_lab_exports(spark, tmp_path):
    (tmp_path / "_late").mkdir()
    (tmp_path / "_a.csv").write_bytes(
        "flight,ethane_ppb_v\n\nK1,1\nK2".encode("utf-8-sig")
    )
    (tmp_path / "_late" / ".b.csv.gz").write_bytes(
        gzip.compress(b"ethane_ppb_v,flight\n3,K3")
    )
    (tmp_path / "_SUCCESS").touch()
    (tmp_path / "notes.txt").write_text("Sent again\nafter the column was changed\n")
    samples_df = read_lab_folder(spark, tmp_path)
    assert_rows(
        samples_df.select("flight", "ethane_ppb_v"),
        [("K1", 1.0), ("K2", None), ("K3", 3.0)],
    )


def test_every_exported_file_has_one_header_with_its_own_columns(table, tmp_path):
    rows = [(i, "big", i or None) for i in range(30)] + [(99, "bare", None)]
    lab_df = table("id INT, lab STRING, v INT", rows)
    write_csv_by_layout(
        lab_df, str(tmp_path / "out"), "lab", [["v"]], "id", rows_per_file=10
    )
    files = [path.read_text().splitlines() for path in tmp_path.rglob("part-*")]
    assert ["id,lab", "99,bare"] in files
    assert [lines[0] for lines in files].count("id,lab,v") == len(files) - 1 > 1
    assert sum(len(lines) - 1 for lines in files) == len(rows)


def test_lab_reader_infers_species_and_assigns_sample_ids(spark, tmp_path):
    header = b'flight,"iso_butane_ppb_v",iso_butane_flag'
    (tmp_path / "a.csv").write_bytes(header + b"\r\nK1,2,0" * 2)
    (tmp_path / "b.csv").write_text(
        "xylene_flag,flight,xylene_uncertainty_ppb_v\n1,K2,0.5\n"
    )
    samples_df = read_lab_folder(spark, tmp_path)
    assert samples_df.select("sample_id").dropna().distinct().count() == 3
    result_columns = ["flight", "iso_butane_ppb_v", "xylene_ppb_v", "xylene_flag"]
    assert_rows(
        samples_df.selectExpr("right(lab_file, 5)", *result_columns),
        [*[("a.csv", "K1", 2.0, None, None)] * 2, ("b.csv", "K2", None, None, 1)],
    )


def test_published_csv_uses_standard_format_and_round_trips(table, output):
    rows = [(at(i + 0.000001), text, 0.1 * i) for i, text in enumerate(COMMENTS)]
    export = output.csv("notes")
    for _ in range(2):
        export_dir = export.publish(
            table("ts TIMESTAMP, note STRING, v DOUBLE", rows).coalesce(1)
        )
    assert_rows(export.read(line_breaks=True), rows)

    [path] = Path(export_dir).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    assert header == ["ts", "note", "v"]
    assert records[0] == ["2024-03-05T00:00:00.000001Z", "NA", "0.0"]
    assert [record[1] for record in records[1:]] == COMMENTS[1:]


def test_publish_preserves_literal_na_and_updates_current_pointer(table, output):
    rows = list(enumerate(["NA", None, "\\NA", "NAN"]))
    for _ in range(2):
        export_dir = Path(output.csv("notes").publish(table(KEY_VALUE_SCHEMA, rows)))
    assert_rows(output.csv("notes").read(), rows)
    assert (export_dir.parent / "_CURRENT").read_text() == "v000002\n"


def test_file_revision_raises_on_int32_overflow(table):
    with pytest.raises(Exception, match="core_r2147483648.nc is too large"):
        table("path STRING", [("core_r2147483648.nc",)]).select(
            file_revision("path")
        ).collect()


def test_failed_write_preserves_previous_version(table, output):
    target = output.table("t")
    with pytest.raises(FileNotFoundError):
        target.read()
    target.replace(table(KEY_VALUE_SCHEMA, [(1, "old")]), {"try": 1})
    with pytest.raises(Exception, match="disk full"):
        target.replace(
            target.read().selectExpr("k", "string(raise_error('disk full')) AS v")
        )
    assert target.note() == {"try": 1}
    assert_rows(target.read(), [(1, "old")])

    target.replace(table(KEY_VALUE_SCHEMA, [(2, "new")]))
    assert_rows(target.read(), [(2, "new")])
    assert Path(target.superseded()[0]).name == "v000001"


def test_upserts_insert_update_and_delete_across_compactions(
    table, output, monkeypatch
):
    monkeypatch.setattr(tables, "UPDATES_PER_FOLD", 2)
    target, expected = output.table("t"), {}
    steps = [
        ([], {1: "a", 2: "b"}),
        ([1, 2], {2: None}),
        ([], {1: "c"}),
        ([2], {3: "d"}),
        ([3], {}),
    ]
    for deleted_keys, upserts in steps:
        deletes_df = table("k INT", [(key,) for key in deleted_keys])
        target.upsert(
            tables.build_replacement_changes(
                deletes_df, table(KEY_VALUE_SCHEMA, upserts.items()), ["k"]
            ),
            ["k"],
        )
        expected = {
            key: v for key, v in expected.items() if key not in deleted_keys
        } | upserts
        assert_rows(target.read(), list(expected.items()))
    assert_rows(target.read(version=2), [(2, None)])
    version_paths = [
        target.versions.location(number).path for number in target.versions.numbers()
    ]
    assert target.superseded() == version_paths[1:-1]


def test_repeated_upserts_preserve_partitioning_and_rewrite_only_affected_flight(
    table, output
):
    schema = "flight_id STRING, v INT"
    target = output.table("t")
    target.replace_by_flight(table(schema, [("k000101", 0), ("k000201", 0)]))
    for value in range(30):
        target.upsert(table(schema, [("k000101", value)]), ["flight_id"])
    assert_rows(target.read(), [("k000101", 29), ("k000201", 0)])
    file_counts = Counter(
        path.parent.name for path in Path(output.location.path).rglob("*.parquet")
    )
    assert file_counts == {"flight_group=k0001xx": 31, "flight_group=k0002xx": 1}
    assert len(target.read().inputFiles()) == 2


def test_read_flight_prunes_other_partitions(table, output):
    rows = [
        ("k000101", 1),
        ("k000102", 2),
        ("k000201", 3),
        (None, 4),
        ("", 5),
        (" a/b=1 ", 6),
    ]
    target = output.table("t")
    assert_rows(target.replace_by_flight(table("flight_id STRING, v INT", rows)), rows)
    for path in Path(target.versions.require().path).glob(
        "flight_group=k0002xx/*.parquet"
    ):
        path.write_text("deliberately corrupted for this test")
    assert_rows(target.read_flight("k000102"), [("k000102", 2)])
    assert_rows(target.read_flight(" a/b=1 "), [(" a/b=1 ", 6)])
    target.upsert(table("flight_id STRING, v INT", [("k000102", 7)]), ["flight_id"])
    assert_rows(target.read_flight("k000102"), [("k000102", 7)])


def test_timestamp_ntz_is_read_as_utc(spark, tmp_path):
    schema = "file_id BIGINT, flight_id STRING, ts TIMESTAMP_NTZ, airborne BOOLEAN"
    row = (1, "a", at(5).replace(tzinfo=None), True)
    write_rows(tmp_path / "wheel_states.parquet" / "part.parquet", [row], schema)
    archive = Archive(spark, tmp_path)
    archive.check(["wheel_states"])
    assert_rows(archive.table("wheel_states"), [(1, "a", at(5), True)])


def test_input_validation_reports_all_errors_at_once(spark, tmp_path):
    write_rows(
        tmp_path / "flight_list.parquet", [], "flight_id INT, campaign STRING, more INT"
    )
    with pytest.raises(InputError) as exc_info:
        Archive(spark, tmp_path).check(["flight_list", "wheel_states"])
    assert exc_info.value.problems["flight_list"] == [
        "column flight_id is int, not string",
        "column test_flight is missing",
    ]
    assert "cannot be read" in exc_info.value.problems["wheel_states"][0]

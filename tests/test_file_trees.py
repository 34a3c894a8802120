"""Tests for file trees: non-local file systems, hidden files, multi-split files and ingestion."""

import gzip
import uuid
from contextlib import contextmanager

import pytest

from airmerge import jobs
from airmerge.cli import main
from airmerge.sources import file_tree
from airmerge.sources.file_tree import FileTree
from airmerge.sources.lab_exports import read_lab_folder
from airmerge.sources.output import OutputFolder
from airmerge.sources.particle_exports import (
    read_aerosol_exports,
    read_black_carbon_exports,
    read_size_scans,
)
from airmerge.sources.storage import Location
from airmerge.sources.text_tree import TextTree
from tests.awkward_archive import build_edge_case_tables
from tests.support import assert_matches_statement, assert_rows

EDGE_CASE_NAMES = (
    "plain.txt",
    "_late/.deeper/_x.txt",
    "_late/seen/_metadata",
    "_metadata_2/inside",
    "_a=1/b=2/_c=3",
    "100% a+b [1] {x,y} *?.txt",
    "Süd/_É #.TXT",
)


def write_file_tree(folder, files):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


@pytest.fixture
def store(spark, tmp_path):
    """Mount `tmp_path` at a ViewFS URI that resolves only with this session's Hadoop config."""
    mount_table = f"store{uuid.uuid4().hex}"
    config_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark.conf.set(config_key, tmp_path.as_uri())
    yield f"viewfs://{mount_table}/data"
    spark.conf.unset(config_key)


@contextmanager
def splits_of(spark, size):
    config_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, size)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)


def test_edge_case_paths_are_listed_and_read_exactly_once(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(file_tree, "PAGE_FILES", 4)
    files = {name: f"first\r\n{name}" for name in EDGE_CASE_NAMES}
    write_file_tree(
        tmp_path / "in [2]",
        {**files, "_empty": "", "half._COPYING_": "x", ".gone.crc": "x"},
    )
    tree = FileTree(Location(spark, f"{store}/in [2]"))
    lengths = [(name, len(text.encode())) for name, text in files.items()]
    assert_rows(tree.files.select("path", "length"), [*lengths, ("_empty", 0)])
    lines = [line for name in files for line in ((name, 1, "first"), (name, 2, name))]
    assert_rows(TextTree(tree).lines, lines)


def test_folder_listing_makes_few_jvm_calls(spark, tmp_path, store, monkeypatch):
    write_file_tree(tmp_path, {f"{n}\n, é.csv": "x" * n for n in range(2000)})
    (tmp_path / "empty").mkdir()
    assert Location(spark, f"{store}/empty").entries() == []

    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send = client.send_command

    def record_and_send(command, *args, **kwargs):
        commands.append(command)
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", record_and_send)
    entries = Location(spark, store).entries()
    assert 0 < sum(command.startswith("c\n") for command in commands) < 30
    stats = {path: path.stat() for path in tmp_path.iterdir()}
    assert sorted(entries) == sorted(
        (path.name, path.is_dir(), stat.st_size, stat.st_mtime_ns // 10**6)
        for path, stat in stats.items()
    )


def test_jobs_match_reference_sql_on_viewfs_mount(spark, awkward_dir, tmp_path, store):
    exports = {
        path: content or ""
        for path, _, content in build_edge_case_tables()["particle_files"]
    }
    write_file_tree(tmp_path / "_late", exports)
    for job_name in ("particle_file_catalog", "aerosol_file_read", "size_scan_read"):
        actual = getattr(jobs, job_name)(
            spark, "no archive", particle_dir=f"{store}/_late"
        )
        assert_matches_statement(actual, job_name, awkward_dir)
    lab_df = jobs.lab_file_stack(spark, awkward_dir, f"{store}/out")
    assert_matches_statement(lab_df, "lab_file_stack", awkward_dir)


def test_headers_and_line_numbers_are_consistent_across_splits(spark, table, tmp_path):
    body = [f"{n},{n / 4},{-n}" if n % 50 else "" for n in range(1, 900)]
    blocks = [
        "\n".join(["header", *(f"{n},{n + 1},{n * k + 2}" for n in range(k))])
        for k in (300, 320, 310)
    ]
    files = {
        "AMS.csv": "\r\n".join(["so4_k2,secs,org_k1", *body]) + "\r",
        "SP2_K1.csv": "\n".join(["n_bc,other,secs_bc", *body]) + "\n",
        "K1.csv": "\n\n".join(blocks) + "\n\n\n",
        "K2.csv": "\n\n\n".join(blocks),
    }
    tree = FileTree(Location(spark, write_file_tree(tmp_path, files)))
    with splits_of(spark, 4000):
        assert (
            tree.scan(spark.read.format("text")).select("split").distinct().count() >= 4
        )
        text_tree = TextTree(tree)
    whole_files_df = table("path STRING, content STRING", files.items())
    for read in (read_aerosol_exports, read_black_carbon_exports, read_size_scans):
        assert read(whole_files_df).count() >= 300
        assert_rows(read(text_tree), read(whole_files_df))


def test_reading_folders_does_not_use_python_workers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    folder = write_file_tree(tmp_path, {"_AMS.csv": "secs,org_k1,flight\n1,2,K1"})
    assert_rows(read_lab_folder(spark, folder).select("flight"), [("K1",)])
    assert_rows(
        jobs.aerosol_file_read(spark, "no archive", folder).select("org"), [(2.0,)]
    )


def test_parses_quotes_and_newlines_in_lab_comments(spark, tmp_path):
    files = {
        "unix.csv": 'flight,comments\nK1,"a\r\nb\rc\n"\nK2,5" bottle\n#3, padded \\ \n',
        "windows.csv": '"flight","comments"\r\n\r\nK4,"a,\r\n""b"""\r\nK5\r\n',
    }
    actual = read_lab_folder(spark, write_file_tree(tmp_path, files)).select(
        "flight", "comments"
    )
    expected_comments = {
        "K1": "a\r\nb\rc\n",
        "K2": '5" bottle',
        "#3": " padded \\ ",
        "K4": 'a,\n"b"',
        "K5": None,
    }
    assert_rows(actual, list(expected_comments.items()))


def test_intake_reports_every_file_and_rerun_overwrites_output(spark, tmp_path, store):
    black_carbon_csv = "secs_bc,n_bc\n1,2\nNA,3\n"
    lab_header = "start_sample_date_time,stop_sample_date_time\n"
    particle_files = {
        "b/SP2_K1.csv": black_carbon_csv,
        "_late/SP2_K2.csv": black_carbon_csv,
        "SP2_unended.csv": black_carbon_csv[:-1],
        "SP2_windows.csv": black_carbon_csv.replace("\n", "\r\n"),
        "SP2_swapped.csv": "secs_bc,n_bc\nNA,3\n1,2\n",
        "SP2_packed.csv.gz": gzip.compress(black_carbon_csv.encode()),
        "notes.txt": black_carbon_csv,
        "AMS_1.csv": "",
        "AMS_2.csv": "",
        "AMS_latin.csv": "secs,org_k1,µg\n1,2,3".encode("latin-1"),
    }
    lab_csv = (
        lab_header + "2024-03-05 10:00:00,2024-03-05 10:00:30\n2024-03-05 11:00:00,\n"
    )
    write_file_tree(tmp_path / "particles", particle_files)
    write_file_tree(
        tmp_path / "lab", {"a.csv": lab_csv, "b.csv": lab_csv, "c.csv": lab_header}
    )
    command = ["intake", f"{store}/out", "--lab-dir", f"{store}/lab", "--particle-dir"]
    assert main([*command, f"{store}/particles"]) == 0
    output = OutputFolder(spark, tmp_path / "out")
    expected_lab_rows = [
        ("LAB", "a.csv", 2, 1, None, "accepted"),
        ("LAB", "b.csv", 2, 1, "a.csv", "copy"),
        ("LAB", "c.csv", 0, 0, None, "unusable"),
    ]
    assert_rows(
        output.table("intake/files").read(),
        [
            ("SP2", "b/SP2_K1.csv", 2, 1, "_late/SP2_K2.csv", "copy"),
            *(
                ("SP2", path, 2, 1, None, "accepted")
                for path in list(particle_files)[1:6]
            ),
            ("SMPS", "notes.txt", 0, 0, None, "unusable"),
            ("AMS", "AMS_1.csv", 0, 0, None, "empty"),
            ("AMS", "AMS_2.csv", 0, 0, "AMS_1.csv", "empty"),
            ("AMS", "AMS_latin.csv", 1, 1, None, "accepted"),
            *expected_lab_rows,
        ],
    )
    assert output.table("intake/black_carbon").read().count() == 12

    (tmp_path / "none").mkdir()
    assert main([*command, f"{store}/none"]) == 0
    assert_rows(output.table("intake/files").read(), expected_lab_rows)
    assert output.table("intake/black_carbon").read().isEmpty()


def test_many_small_folders_need_few_listing_calls_and_partitions(
    spark, tmp_path, monkeypatch
):
    files = {f"day{n}/batch/{n}.csv": str(n) for n in range(300)}
    listing_calls = []
    original_entries = Location.entries
    monkeypatch.setattr(
        Location,
        "entries",
        lambda *args: listing_calls.append(1) or original_entries(*args),
    )
    original_config = spark.conf.getAll
    tree = FileTree(Location(spark, write_file_tree(tmp_path, files)))
    with splits_of(spark, "256k"):
        lines_df = tree.scan(spark.read.format("text"))
        assert lines_df.rdd.getNumPartitions() <= 3
        assert_rows(
            lines_df.selectExpr(file_tree.path_in_tree("file"), "value"),
            [*files.items()],
        )
    assert len(listing_calls) < 40
    assert spark.conf.getAll == original_config

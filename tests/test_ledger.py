"""Test incremental ingestion of new and modified export files."""

import gzip
import os

import pytest

from airmerge.plans.particles.intake import ingest_exports
from airmerge.sources import ledger
from airmerge.sources.file_tree import FileTree, path_in_tree
from airmerge.sources.output import OutputFolder
from airmerge.sources.storage import Location
from airmerge.sources.text_tree import TextTree
from tests.support import assert_rows, collect_rows, stopping_at
from tests.test_file_trees import EDGE_CASE_NAMES, write_file_tree


def corrupt_preserving_metadata(file):
    """Corrupt a compressed file so that reading it fails, preserving its size and timestamps."""
    original_stat = file.stat()
    file.write_bytes(b"?" * original_stat.st_size)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture
def follow(spark, tmp_path):
    """Incrementally ingest single-line files, verify the table, and return the paths read."""
    output = OutputFolder(spark, tmp_path / "out")
    input_dir = tmp_path / "in"
    file_ledger = ledger.Ledger(output.table("book"), {"lines": output.table("lines")})

    def run(**options):
        ingested_paths = []

        def ingest(tree, save):
            lines_df = tree.scan(spark.read.format("text"))
            saved_df = save(
                "lines", lines_df.selectExpr(f"{path_in_tree('file')} AS path", "value")
            )
            ingested_paths.extend(path for path, _ in collect_rows(saved_df))
            return tree.files

        files_df = file_ledger.follow(
            FileTree(Location(spark, input_dir)), ingest, **options
        )
        expected = [(file.name, file.read_text()) for file in input_dir.iterdir()]
        assert_rows(output.table("lines").read(), expected)
        assert_rows(files_df.select("path"), [(name,) for name, _ in expected])
        return sorted(ingested_paths)

    return run


def test_filtered_file_tree_reads_only_selected_files(spark, tmp_path):
    # The compressed files are deliberately corrupt, so any attempt to read them fails.
    files = {
        **{name: name for name in EDGE_CASE_NAMES},
        "a.gz": "?" * 30,
        "_late/_b.gz": "?" * 30,
    }
    tree = FileTree(Location(spark, write_file_tree(tmp_path, files)))
    assert_rows(
        TextTree(tree.only(EDGE_CASE_NAMES)).lines,
        [(name, 1, name) for name in EDGE_CASE_NAMES],
    )
    assert tree.only([]).scan(spark.read.format("text")).isEmpty()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        tree.scan(spark.read.format("text")).collect()


def test_reads_only_new_files_and_partitions_with_modified_files(
    follow, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "PART_BYTES", 30)
    write_file_tree(tmp_path / "in", {f"old{n}": f"line {n}" for n in range(40)})
    assert len(follow()) == 40
    paths_before = sorted(tmp_path.rglob("*"))
    assert follow() == [] and sorted(tmp_path.rglob("*")) == paths_before

    write_file_tree(tmp_path / "in", {"old7": "corrected"})
    assert "old7" in (reprocessed := follow()) and len(reprocessed) < 10

    monkeypatch.setattr(ledger, "BATCH_FILES", 2)
    write_file_tree(tmp_path / "in", {"a": "1", "b": "2", "c": "3"})
    os.utime(tmp_path / "in" / "a", (1, 1))
    assert follow() == ["a", "b", "c"]
    for name in "abc":
        (tmp_path / "in" / name).unlink()
    assert follow() == []
    assert len(follow(rebuild=True)) == 40


def test_partial_writes_from_failed_run_are_overwritten_when_files_revert(
    follow, tmp_path
):
    def write_input(name, text, mtime):
        write_file_tree(tmp_path / "in", {name: text})
        os.utime(tmp_path / "in" / name, (mtime, mtime))

    for name in "ab":
        write_input(name, "first", 1)
        assert follow() == [name]
    write_input("b", "second", 2)
    with stopping_at("book/"):
        follow()
    write_input("b", "first", 1)
    assert follow() == ["b"]


def test_incremental_ingest_adds_duplicates_and_new_species_without_rereading(
    spark, tmp_path
):
    sp2_csv = b"secs_bc,n_bc\n1,2\n"
    sample_interval = "2024-03-05 10:00:00,2024-03-05 10:00:30"

    def write_and_ingest(name, species):
        lab_csv = f"start_sample_date_time,stop_sample_date_time,{species}_ppb_v\n{sample_interval},4\n"
        input_dirs = (
            write_file_tree(
                tmp_path / "particles", {f"SP2_{name}.csv.gz": gzip.compress(sp2_csv)}
            ),
            write_file_tree(
                tmp_path / "lab", {f"{name}.csv.gz": gzip.compress(lab_csv.encode())}
            ),
        )
        return ingest_exports(spark, str(tmp_path / "out"), *input_dirs)

    write_and_ingest("b", "propane")
    for file in tmp_path.glob("*/*.gz"):
        corrupt_preserving_metadata(file)
    assert_rows(
        write_and_ingest("a", "ethane"),
        [
            ("SP2", "SP2_a.csv.gz", 1, 1, None, "accepted"),
            ("SP2", "SP2_b.csv.gz", 1, 1, "SP2_a.csv.gz", "copy"),
            ("LAB", "a.csv.gz", 1, 1, None, "accepted"),
            ("LAB", "b.csv.gz", 1, 1, None, "accepted"),
        ],
    )
    output = OutputFolder(spark, tmp_path / "out")
    assert_rows(
        output.table("intake/lab_samples")
        .read()
        .select("path", "ethane_ppb_v", "propane_ppb_v"),
        [("a.csv.gz", 4.0, None), ("b.csv.gz", None, 4.0)],
    )
    assert output.table("intake/black_carbon").read().count() == 2

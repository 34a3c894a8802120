"""Tests for reading large CSV files whose split boundaries may fall inside quoted fields."""

import csv
import gzip
import io
import random

from pyspark.sql.types import StructType

from airmerge.sources import csv_tree
from airmerge.sources.csv_splits import assemble_records
from airmerge.sources.csv_tree import CsvTree
from airmerge.sources.file_tree import FileTree
from airmerge.sources.storage import Location
from tests.support import assert_rows
from tests.test_file_trees import write_file_tree, splits_of

CSV_SCHEMA = StructType().add("a", "string").add("b", "string").add("c", "string")


def make_edge_case_csv(seed, newline, n_records=400):
    """Generate CSV text with embedded quotes and newlines, and one field longer than a split."""
    rng = random.Random(seed)
    fragments = ['""', ",", newline, newline, "é", "x y", "\\"]

    def make_field():
        quoted = '"' + "".join(rng.choices(fragments, k=rng.randint(0, 5))) + '"'
        return rng.choice([quoted, quoted, "", " 1.5 ", '5" bottle', "#3"])

    records = [
        ",".join(make_field() for _ in range(rng.randint(2, 4)))
        for _ in range(n_records)
    ]
    records[n_records // 2] = f'long,"{f"a, b{newline}{newline}" * n_records * 2}",end'
    return "a,b,c" + "".join(newline * rng.randint(1, 2) + record for record in records)


def parse_expected_records(path, text):
    records = filter(None, csv.reader(io.StringIO(text.replace("\r\n", "\n"))))
    for record_number, fields in list(enumerate(records))[1:]:
        yield (*(value or None for value in [*fields, ""][:3]), path, record_number)


def test_split_and_streamed_reads_match_stdlib_csv_reader(spark, tmp_path, monkeypatch):
    texts = {
        "unix.csv": make_edge_case_csv(0, "\n") + "\n",
        "_late/windows.csv": make_edge_case_csv(1, "\r\n"),
        "small.csv": make_edge_case_csv(2, "\n", n_records=4),
        "packed.csv.gz": make_edge_case_csv(3, "\n"),
    }
    files = {**texts, "packed.csv.gz": gzip.compress(texts["packed.csv.gz"].encode())}
    tree = FileTree(Location(spark, write_file_tree(tmp_path, files)))
    expected = [
        record
        for path, text in texts.items()
        for record in parse_expected_records(path, text)
    ]
    assert_rows(CsvTree(tree).read(CSV_SCHEMA), expected)

    monkeypatch.setattr(csv_tree, "STREAMED_BYTES", len(texts["small.csv"].encode()))
    with splits_of(spark, 2000):
        assert (
            tree.scan(spark.read.format("text")).select("split").distinct().count() >= 5
        )
        assert_rows(CsvTree(tree).read(CSV_SCHEMA), expected)


def test_records_are_independent_of_split_boundaries(table):
    records = ['"\n"', 'a,"\n\n",b,"\n""\n"', '5","\n,"', '"a"', '"never\nclosed']
    lines = "\n\n".join(records).split("\n")
    split_sizes = range(1, len(lines) + 1)
    rows = [
        (str(size), n // size, n, line)
        for size in split_sizes
        for n, line in enumerate(lines)
    ]
    lines_df = table("file STRING, split BIGINT, place BIGINT, value STRING", rows)
    expected = [
        (str(size), n, text)
        for size in split_sizes
        for n, text in enumerate(records, 1)
    ]
    assert_rows(assemble_records(lines_df), expected)


def test_scan_does_not_open_files_above_size_limit(spark, tmp_path):
    files = {"short.txt": "a", "long.txt.gz": "deliberately corrupted for this test"}
    tree = FileTree(Location(spark, write_file_tree(tmp_path, files)))
    assert_rows(tree.scan(spark.read.format("text"), up_to=1).select("value"), [("a",)])

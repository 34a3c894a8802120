"""Recursive file listing and scanning on any file system configured for the session.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and exports
contain both. The tree is therefore listed through Hadoop, and hidden entries are mounted under
non-hidden names in ViewFs. Spark's built-in sources can then read all of it on the executors.
"""

from __future__ import annotations

import hashlib
import re
import threading
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from copy import copy
from itertools import chain, islice
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from airmerge.functions.sql import literal, literals
from airmerge.operators.reshape import union_by_name
from airmerge.session import get_task_count
from airmerge.sources.storage import DirectoryEntry, Location
from airmerge.sources.tables import literal_table, materialize_temp_table

LISTING_THREADS = 16

# Maximum number of directories a thread lists in one call.
FOLDERS_PER_CALL = 200

# Spark's file open cost counts each small file as megabytes. Scans are therefore coalesced to about
# TASK_BYTES per task, with each file counted as at least MIN_FILE_BYTES.
TASK_BYTES = 32 << 20
MIN_FILE_BYTES = 32 << 10

# Listings are materialized in pages of this many files to bound driver memory.
PAGE_FILES = 100_000

# Hadoop's internal files: checksums and in-progress uploads.
_IGNORED_FILE_PATTERN = re.compile(r"\..+\.crc|.*\._COPYING_", re.DOTALL)

# A mount name is the hex-encoded path plus the extension, which may identify a compression codec.
_VIEWFS_PATH_PATTERN = literal("^viewfs://[^/]+/x([0-9a-f]*)[^/]*(.*)")
_EXTENSION_PATTERN = re.compile(r"(\.[a-z0-9]+)?\Z")

_LISTING_LOCK = threading.Lock()


def _walk(root: Location) -> Iterator[tuple[str, DirectoryEntry]]:
    """Yield every file and subdirectory with its relative path, listing directories in parallel."""
    level = [""]
    with ThreadPoolExecutor(LISTING_THREADS) as pool:
        while level:
            next_level, step = [], LISTING_THREADS * FOLDERS_PER_CALL
            for start in range(0, len(level), step):
                parents = level[start : start + step]
                n_calls = min(LISTING_THREADS, 1 + len(parents) // 8)
                batches = (parents[i::n_calls] for i in range(n_calls))
                for entry in chain.from_iterable(pool.map(root.entries, batches)):
                    name = entry.name.rpartition("/")[2]
                    if entry.is_folder:
                        next_level.append(f"{entry.name}/")
                    if not _IGNORED_FILE_PATTERN.fullmatch(name):
                        yield entry.name, entry._replace(name=name)
            level = next_level


@contextmanager
def _bulk_listing_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap listing parallelism and disable block location lookups.

    Otherwise Spark starts a task per directory and, on a local or mounted disk, Hadoop spawns a
    process for each file it locates through ViewFs.
    """
    overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_task_count(
            spark
        ),
        "spark.sql.sources.ignoreDataLocality": True,
    }
    with _LISTING_LOCK:
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


class FileTree:
    """A directory tree, listed once at construction.

    ``files`` holds each file's relative ``path``, ``length`` and ``modified`` time in epoch
    milliseconds. As with any file scan, only file metadata passes through the driver.
    """

    def __init__(self, root: Location):
        if not root.exists():
            raise FileNotFoundError(f"{root.path} does not exist")
        self.spark = root.spark
        self.uri = root.uri()
        self._mounts = {"/x": self.uri}
        self._choices: list[str] = []
        self._weight = 0

        listing, pages = self._list_and_mount(root), []
        schema = "path STRING, length BIGINT, modified BIGINT"
        while len(page := list(islice(listing, PAGE_FILES))) == PAGE_FILES:
            pages.append(
                materialize_temp_table(literal_table(self.spark, page, schema))
            )
        self.files = union_by_name([*pages, literal_table(self.spark, page, schema)])

    def _list_and_mount(self, root: Location) -> Iterator[tuple[str, int, int]]:
        for path, entry in _walk(root):
            if entry.name.startswith(("_", ".")):
                mount = (
                    f"/x{path.encode().hex()}{_EXTENSION_PATTERN.search(entry.name)[0]}"
                )
                self._mounts[mount] = f"{self.uri}/{quote(path)}"
            if not entry.is_folder:
                self._weight += max(entry.length, MIN_FILE_BYTES)
                yield path, entry.length, entry.modified

    def only(self, paths: Sequence[str]) -> FileTree:
        """Return a copy of the tree filtered to ``paths``. Its scans open no other files."""
        subset = copy(self)
        in_clause = f"IN ({literals(paths) or 'NULL'})"
        subset.files = self.files.filter(f"path {in_clause}")
        subset._choices = [
            *self._choices,
            f"{path_in_tree('_metadata.file_path')} {in_clause}",
        ]
        return subset

    def scan(
        self,
        reader: DataFrameReader,
        above: int | None = None,
        up_to: int | None = None,
    ) -> DataFrame:
        """Read all files with ``reader``, or only those ``above`` or ``up_to`` a size in bytes.

        Adds ``file`` (see :func:`path_in_tree` for its relative path), ``split`` (the start offset
        of the row's input split) and ``place`` (an ID that is consecutive within a split). Splits
        can differ between runs of the scan, so materialize the result before reusing it.
        """
        view = (
            "tree"
            + hashlib.sha256(repr(sorted(self._mounts.items())).encode()).hexdigest()[
                :32
            ]
        )
        links = {
            f"fs.viewfs.mounttable.{view}.link.{mount}": uri
            for mount, uri in self._mounts.items()
        }
        # Disable the inner cache so that ViewFs reuses the session's storage connections.
        reader = reader.options(**links, **{"fs.viewfs.enable.inner.cache": False})
        roots = [f"viewfs://{view}{mount}" for mount in self._mounts]
        with _bulk_listing_settings(self.spark):
            df = reader.load(roots, recursiveFileLookup=True)
        for predicate in self._choices:
            df = df.filter(predicate)
        if above is not None:
            df = df.filter(f"_metadata.file_size > {above}")
        if up_to is not None:
            df = df.filter(f"_metadata.file_size <= {up_to}")
        # Spark does read some hidden names, such as _a=1. Exclude those to avoid duplicates.
        indexed_df = df.filter("NOT _metadata.file_path RLIKE '/[_.]'").selectExpr(
            "*",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
        )
        return indexed_df.coalesce(
            max(get_task_count(self.spark), self._weight // TASK_BYTES)
        )

    def fingerprint(self) -> dict:
        """Return a fingerprint of the listing, to detect added, deleted or modified files."""
        return fingerprint(self.files)


def path_in_tree(file: str) -> str:
    """Return a SQL expression for the relative path of a ``file`` from :meth:`FileTree.scan`."""
    mount, subpath = (
        f"regexp_extract({file}, {_VIEWFS_PATH_PATTERN}, {group})" for group in (1, 2)
    )
    path = f"string(unhex({mount})) || url_decode(replace({subpath}, '+', '%2B'))"
    return f"trim(LEADING '/' FROM {path})"


def fingerprint(files_df: DataFrame) -> dict:
    """Return a ``digest`` of all paths, sizes and modification times, and the ``newest`` time."""
    digest = "count(*) || ' files, ' || coalesce(bit_xor(xxhash64(path, length, modified)), 0)"
    summary_df = files_df.selectExpr(
        f"{digest} AS digest", "coalesce(max(modified), 0) AS newest"
    )
    return summary_df.head().asDict()

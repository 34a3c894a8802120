"""Directory and marker file operations through the same Hadoop FileSystem API that Spark uses."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession

from airmerge.session import get_checkpoint_dir

COMMIT_MARKER = "_FINISHED.json"


class DirectoryEntry(NamedTuple):
    """A file or subdirectory, with its modification time in epoch milliseconds."""

    name: str
    is_folder: bool
    length: int
    modified: int


@cache
def _status_getter(jvm, name: str):
    """Wrap a Hadoop ``FileStatus`` getter as a JVM function that can be mapped over a listing."""
    invoke = jvm.java.lang.invoke
    load_class = jvm.java.lang.Class.forName
    method = load_class("org.apache.hadoop.fs.FileStatus").getMethod(name, None)
    handle = invoke.MethodHandles.publicLookup().unreflect(method)
    return invoke.MethodHandleProxies.asInterfaceInstance(
        load_class("scala.Function1"), handle
    )


class Location:
    """A file or directory on any file system configured for the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._is_scratch = False

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.path}/{name}")
        # Reuse the cached file system, since resolving one copies the whole session configuration.
        if "_system" in vars(self):
            child._system = self._system
        return child

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._hadoop_path.getFileSystem(hadoop_conf)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._hadoop_path)

    def qualified(self) -> Location:
        """Return the fully qualified location, independent of the working directory."""
        return Location(
            self.spark, self._system.makeQualified(self._hadoop_path).toString()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, with its scheme and a percent-encoded path."""
        uri = self._system.makeQualified(self._hadoop_path).toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}{quote(uri.getPath())}"

    def names(self) -> list[str]:
        """Return the names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._system.listStatus(self._hadoop_path)
        return sorted(
            path.rpartition("/")[2] for (path,) in self._described(statuses, "getPath")
        )

    def entries(self, subdirs: Sequence[str] = ("",)) -> list[DirectoryEntry]:
        """List the direct children of this directory, or of the given ``subdirs``.

        All ``subdirs`` must have the same depth and end in ``/``. Entry names are paths relative to
        this directory.
        """
        jvm = self.spark._jvm
        depth = subdirs[0].count("/") + 1
        joined_paths = "\0".join(f"{self.path}/{subdir}" for subdir in subdirs)
        path_strings = (
            getattr(jvm, "java.util.regex.Pattern").compile("\0").split(joined_paths)
        )
        paths = getattr(jvm, "org.apache.hadoop.util.StringUtils").stringToPath(
            path_strings
        )
        getters = "getPath", "isDirectory", "getLen", "getModificationTime"
        listing = self._described(self._system.listStatus(paths), *getters)
        return [
            DirectoryEntry(
                "/".join(path.split("/")[-depth:]),
                is_dir == "true",
                int(length),
                int(mtime),
            )
            for path, is_dir, length, mtime in listing
        ]

    def _described(self, statuses, *getters: str) -> Iterable[tuple[str, ...]]:
        """Fetch ``FileStatus`` properties as strings in bulk, avoiding a JVM call per entry."""
        jvm = self.spark._jvm
        status_seq = getattr(
            jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(statuses)
        columns = (
            status_seq.map(_status_getter(jvm, name)).mkString("\0") for name in getters
        )
        return zip(*(column.split("\0") for column in columns if column), strict=True)

    def size_bytes(self) -> int:
        """Return the total size of all files under this path."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def file_status(self) -> tuple[int, int] | None:
        """Return a file's size and modification time (epoch ms), or ``None`` for a directory."""
        status = self._system.getFileStatus(self._hadoop_path)
        return (
            (status.getLen(), status.getModificationTime()) if status.isFile() else None
        )

    def make_folder(self) -> Location:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._hadoop_path)
        return self

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if not self._system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small text file."""
        stream = self._system.open(self._hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def read_json(self) -> dict:
        """Read a file written by :meth:`write_json`."""
        return json.loads(self.read_text())

    def write_text(self, text: str) -> None:
        """Write ``text`` to a small file, overwriting any existing content."""
        stream = self._system.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        """Create a small JSON file atomically by renaming a temporary file."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        temp_file.write_text(json.dumps(content))
        temp_file.move_to(self)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Location:
        """Create a scratch directory in the shared checkpoint directory, deleted on exit."""
        location = cls(
            spark, f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
        ).make_folder()
        location._system.deleteOnExit(location._hadoop_path)
        location._is_scratch = True
        return location

    def release(self) -> None:
        """Delete a directory created by :meth:`scratch` without waiting for application exit."""
        if not self._is_scratch:
            raise ValueError(f"{self.path} is not a scratch folder of this run")
        self._system.delete(self._hadoop_path, True)


@dataclass(frozen=True)
class Version:
    """A committed write and its metadata."""

    number: int
    path: str
    details: dict

    @property
    def layers(self) -> list[int]:
        """The numbers of the earlier versions this one builds on, followed by its own."""
        return [*self.details.get("earlier", []), self.number]

    @property
    def parts(self) -> dict[str, int] | None:
        """For a partitioned output, a map from partition directory to the version storing it."""
        return self.details.get("parts")


class VersionedFolder:
    """An output that resolves to its latest committed subdirectory: ``v000001``, ``v000002``, ...

    Every write goes to a new subdirectory and becomes visible only once its commit marker exists. A
    failed write therefore leaves the previous version intact, readers are isolated from writes, and
    nothing is ever deleted. Assumes a single writer at a time.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def location(self, number: int) -> Location:
        """Return a version's subdirectory."""
        return self.folder / f"v{number:06d}"

    def numbers(self) -> list[int]:
        """List all version numbers, including uncommitted ones."""
        return sorted(
            int(name[1:]) for name in self.folder.names() if re.fullmatch(r"v\d+", name)
        )

    def next_number(self) -> int:
        """Return the version number for the next write."""
        return max(self.numbers(), default=0) + 1

    def get(self, number: int) -> Version | None:
        """Return the given version, or ``None`` if it is not committed."""
        location = self.location(number)
        marker = location / COMMIT_MARKER
        return (
            Version(number, location.path, marker.read_json())
            if marker.exists()
            else None
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(filter(None, map(self.get, reversed(self.numbers()))), None)

    def require(self, number: int | None = None) -> Version:
        """Return the given version (the latest by default), raising if it is not committed."""
        version = self.latest() if number is None else self.get(number)
        if version is None:
            location = self.folder if number is None else self.location(number)
            raise FileNotFoundError(
                f"{location.path} has not been written, or not to the end"
            )
        return version

    def base_parts(self) -> dict[str, int] | None:
        """Return the partitions of the latest version, or of the base version it builds on."""
        return self.require(self.require().layers[0]).parts

    def publish(self, write_fn: Callable[[str], None], **details) -> Version:
        """Call ``write_fn`` with the path of a new version, then commit that version."""
        number = self.next_number()
        write_fn(self.location(number).path)
        return self._finish(number, details)

    def publish_parts(
        self,
        write_fn: Callable[[str], None],
        replaced: Iterable[str] | None = None,
        **details,
    ) -> Version:
        """Commit partitions such as ``key=a``, replacing all partitions or only ``replaced``.

        Other partitions stay in place. A replaced partition that is not rewritten is dropped.
        """
        number, partitions = self.next_number(), {}
        location = self.location(number)
        if replaced is not None:
            replaced = set(replaced)
            partitions = {
                name: version
                for name, version in self.base_parts().items()
                if name not in replaced
            }
        if replaced != set():
            write_fn(location.path)
        partitions |= {name: number for name in location.names() if "=" in name}
        return self._finish(number, {**details, "parts": partitions})

    def part_paths(
        self, version: Version, names: Iterable[str] | None = None
    ) -> list[str]:
        """Return a version's partition paths, optionally filtered to ``names``."""
        partitions = (
            version.parts.keys() if names is None else version.parts.keys() & names
        )
        return [
            (self.location(version.parts[name]) / name).path
            for name in sorted(partitions)
        ]

    def parts_changed_since(self, number: int) -> list[str] | None:
        """List added, dropped or replaced partitions; ``None`` if either version is unpartitioned."""
        previous = self.require(number).parts
        current = self.require().parts
        return (
            None
            if previous is None or current is None
            else differing_parts(previous, current)
        )

    def superseded(self) -> list[str]:
        """List the version and partition paths that the latest version no longer references."""
        latest, unreferenced = self.require(), []
        partitions = self.base_parts() or {}
        referenced_versions = set(partitions.values())
        for number in (
            n for n in self.numbers() if n < latest.number and n not in latest.layers
        ):
            location = self.location(number)
            if number in referenced_versions:
                stale = (
                    name
                    for name in location.names()
                    if "=" in name and partitions.get(name) != number
                )
                unreferenced += [(location / name).path for name in stale]
            else:
                unreferenced.append(location.path)
        return unreferenced

    def _finish(self, number: int, details: dict) -> Version:
        (self.location(number) / COMMIT_MARKER).write_json(details)
        return Version(number, self.location(number).path, details)


def differing_parts(left: dict[str, int], right: dict[str, int]) -> list[str]:
    """Return the names of the partitions that differ between two versions."""
    return sorted({name for name, _ in left.items() ^ right.items()})

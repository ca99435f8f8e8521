"""Path utilities for any file system that Spark can write to."""

import json
import time
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import cached_property, partial
from typing import Any

from pyspark.sql import SparkSession

_MAX_CONCURRENT_CALLS = 32
_CALLS_PER_THREAD = 16


def for_each_path[Result](
    func: Callable[[str], Result], paths: Sequence[str]
) -> list[Result]:
    """Apply `func` to each path, using threads for large inputs. Calls mostly wait on a NameNode or object store."""
    num_threads = min(_MAX_CONCURRENT_CALLS, len(paths) // _CALLS_PER_THREAD)
    if num_threads < 2:
        return [func(path) for path in paths]
    with ThreadPoolExecutor(num_threads) as pool:
        return list(pool.map(func, paths))


class _FileSystem:
    """A wrapper around a Hadoop FileSystem. Every JVM call is a Py4J round trip, so handles are cached."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.java = self.path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._jvm = spark._jvm

    @cached_property
    def _listing_calls(self) -> tuple[Any, Any]:
        return (
            self._jvm.scala.Predef.genericWrapArray,
            self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths,
        )

    def entries(self, directory: Any) -> list[str]:
        """List the names in a directory. They are fetched as one string to keep the number of JVM calls constant."""
        wrap_array, statuses_to_paths = self._listing_calls
        listing = wrap_array(
            statuses_to_paths(self.java.listStatus(directory))
        ).mkString("\0")
        return [path.rpartition("/")[2] for path in listing.split("\0") if path]


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(
        self, spark: SparkSession, path: str, system: _FileSystem | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._system = system or _FileSystem(spark, self.path)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}", self._system)

    @cached_property
    def _java(self) -> Any:
        return self._system.path(self.path)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark,
            self._system.java.makeQualified(self._java).getParent().toString(),
            self._system,
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme, which resolves the same way on every node."""
        return self._system.java.makeQualified(self._java).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path with special characters percent-encoded."""
        return self._system.java.makeQualified(self._java).toUri().toString()

    def on_local_disk(self) -> bool:
        return self._system.java.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._system.java.exists(self._java)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return (
            self._system.java.getContentSummary(self._java).getLength()
            if self.exists()
            else 0
        )

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden. A missing directory counts as empty."""
        entries = self._system.entries(self._java) if self.exists() else []
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def is_empty(self) -> bool:
        return not self.names()

    def descendants(self, depth: int) -> list[str]:
        """Return the relative paths of the entries exactly `depth` levels below this directory."""
        paths = self.names()
        for _ in range(depth - 1):
            paths = self._entries_of(paths)
        return paths

    def _entries_of(self, subdirs: Sequence[str]) -> list[str]:
        listings = for_each_path(
            lambda subdir: [f"{subdir}/{name}" for name in (self / subdir).names()],
            subdirs,
        )
        return [entry for listing in listings for entry in listing]

    def create_folder(self) -> None:
        self._system.java.mkdirs(self._java)

    def stamp(self, modified_ms: int) -> None:
        """Set this file's modification time, which streaming file sources use to order their input."""
        self._system.java.setTimes(self._java, modified_ms, -1)

    def rename(self, target: "Location") -> None:
        """Rename to `target`. The caller must ensure that it does not exist and that its parent does."""
        if not self._system.java.rename(self._java, target._java):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def rename_folder(self, target: "Location") -> None:
        """Rename a directory of files to a target that another writer may create concurrently.

        In that case Hadoop nests this directory inside the target, so its files are then moved up a level.
        """
        self.rename(target)
        (target / self.name).merge_into(target)

    def move_to(self, target: "Location") -> None:
        """Move to `target`, which must not exist, creating parent directories as needed."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.java.mkdirs(target._java.getParent())
        self.rename(target)

    def merge_into(self, target: "Location", depth: int = 0) -> None:
        """Move uniquely named files nested `depth` directories deep to the same relative paths in an existing target.

        A directory missing from the target is moved with a single rename. An interrupted merge is safe to retry.
        """

        def move_if_absent(
            entry: str, move: Callable[[Location, Location], None]
        ) -> bool:
            destination = target / entry
            exists = destination.exists()
            if not exists:
                move(self / entry, destination)
            return exists

        entries = self.names()
        for _ in range(depth):
            exists_flags = for_each_path(
                partial(move_if_absent, move=Location.rename_folder), entries
            )
            entries = self._entries_of(
                [
                    entry
                    for entry, exists in zip(entries, exists_flags, strict=True)
                    if exists
                ]
            )
        for_each_path(partial(move_if_absent, move=Location.rename), entries)

    def staging(self, prefix: str = "write") -> "OwnFolder":
        """Return a unique staging path inside this directory, hidden from its readers."""
        return OwnFolder(self / "_staging", prefix)

    def create_once(self, write_fn: Callable[["Location"], None]) -> None:
        """If this path does not exist, call `write_fn` on a staging path and rename the result into place."""
        if not self.exists():
            staged = self.parent.staging()
            write_fn(staged.location)
            staged.move_to(self)

    def read_json(self) -> Any:
        stream = self._system.java.open(self._java)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Write `value` to a new JSON file. If there may be concurrent readers, use `remember`, which is atomic."""
        self.write_bytes(json.dumps(value).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to this file, which must not already exist."""
        stream = self._system.java.create(self._java, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remember(self, compute_fn: Callable[[], Any]) -> Any:
        """Return the JSON value in this file, computing and storing it first if the file does not exist."""
        self.create_once(lambda staged: staged.write_json(compute_fn()))
        return self.read_json()


class OwnFolder:
    """A randomly named directory owned by this process and tracked across renames.

    Only owned directories can be deleted, so a job can never delete a path that was merely passed to it.
    """

    def __init__(self, parent: Location, prefix: str):
        self.location = parent / f"{prefix}-{uuid.uuid4().hex}"

    def move_to(self, target: Location) -> None:
        self.location.move_to(target)
        self.location = target

    def claim(self, target: Location) -> bool:
        """Try to move to `target`, returning False if another writer created it first.

        On conflict the directory stays hidden, and the caller can retry with a different target.
        """
        staging_name = self.location.name
        try:
            self.move_to(target)
        except FileExistsError:
            return False
        # If another writer created the target after the existence check, Hadoop nests this directory inside it.
        if (target / staging_name).exists():
            self.location = target / staging_name
        return self.location is target

    def discard(self, subpath: str = "") -> None:
        """Delete the directory, or only `subpath` within it."""
        self.location._system.java.delete((self.location / subpath)._java, True)

    def discard_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self.location._system.java.deleteOnExit(self.location._java)


class DeferredCleanup:
    """Deletes a writer's own superseded output after a retention period that lets in-flight reads finish."""

    def __init__(self, retention: timedelta):
        self._seconds = retention.total_seconds()
        self._waiting: deque[tuple[float, OwnFolder, str]] = deque()

    def retire(self, directory: OwnFolder, subpath: str = "") -> None:
        now = time.monotonic()
        self._waiting.append((now + self._seconds, directory, subpath))
        while self._waiting and self._waiting[0][0] <= now:
            _, expired_dir, expired_subpath = self._waiting.popleft()
            expired_dir.discard(expired_subpath)

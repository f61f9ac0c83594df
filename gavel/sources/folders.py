"""Folder operations and versioned writes on any Hadoop-compatible file system."""

from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"
VERSION_PATTERN = "v" + "[0-9]" * 8


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store folder, which may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        fs, path = self._locate()
        return fs.exists(path)

    def make(self) -> None:
        """Create the folder and its parents, if they are missing."""
        fs, path = self._locate()
        fs.mkdirs(path)

    def make_temporary(self) -> Callable[[], None]:
        """Create a folder that is deleted on application exit; return a callback to delete it early."""
        fs, path = self._locate()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

        def delete_folder() -> None:
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

        return delete_folder

    def move_to(self, target: "Folder") -> None:
        """Move the folder to ``target`` on the same file system."""
        fs, path = self._locate()
        if not fs.rename(path, target._locate()[1]):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def touch(self, name: str) -> None:
        """Create an empty file if it does not already exist."""
        fs, path = (self / name)._locate()
        fs.createNewFile(path)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        fs, path = (self / name)._locate()
        with closing(fs.create(path, False)) as stream:
            stream.write(content)

    def read_text(self, name: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        content = self.read_bytes(name)
        return None if content is None else content.decode()

    def read_bytes(self, name: str) -> bytes | None:
        """Read a small binary file, or return None if it does not exist."""
        fs, path = (self / name)._locate()
        if not fs.exists(path):
            return None
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this folder."""
        fs, path = (self / pattern)._locate()
        depth = pattern.count("/") + 1
        matches = (status.getPath().toString() for status in fs.globStatus(path) or ())
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def empty_files(self) -> list[str]:
        """Return the names of non-hidden, zero-byte files. The folder path may be a glob.

        The listing is filtered in the JVM to avoid transferring every file name to Python.
        """
        fs, path = self._locate()
        collections4 = self.spark.sparkContext._jvm.org.apache.commons.collections4
        predicates = collections4.PredicateUtils
        transformers = collections4.TransformerUtils
        iterators = collections4.IteratorUtils
        is_empty = predicates.equalPredicate("0")
        for transformer in (
            transformers.stringValueTransformer(),
            transformers.invokerTransformer("getLen"),
        ):
            is_empty = predicates.transformedPredicate(transformer, is_empty)
        names = []
        for pattern in (path, (self / "*")._locate()[1]):
            statuses = iterators.getIterator(fs.globStatus(pattern))
            empty_statuses = iterators.toList(
                iterators.filteredIterator(statuses, is_empty)
            )
            names += [
                status.getPath().getName()
                for status in empty_statuses
                if status.isFile()
            ]
        return [name for name in names if not name.startswith((".", "_"))]

    def versions(self) -> list["Folder"]:
        """Return the versions in this folder that have a completion marker, oldest first."""
        markers = self.glob(f"{VERSION_PATTERN}/{COMPLETE_MARKER}")
        return [self / marker.split("/")[0] for marker in markers]

    def add_version(self, write_fn: Callable[["Folder"], None]) -> "Folder":
        """Call ``write_fn`` on the next numbered subfolder, then add its completion marker.

        Nothing is overwritten: readers use the previous version until the marker exists, so a
        failed write is never visible.
        """
        version_number = (
            max((int(name[1:]) for name in self.glob(VERSION_PATTERN)), default=0) + 1
        )
        version = self / f"v{version_number:08d}"
        write_fn(version)
        version.touch(COMPLETE_MARKER)
        return version

    def _locate(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

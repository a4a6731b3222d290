"""Path and file metadata utilities for any file system that Spark can access."""

import posixpath
import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyarrow import fs
from pyspark.sql import SparkSession

from proteotally.functions.kernels import register_pickle_by_value

register_pickle_by_value(__name__)

OWNERSHIP_MARKER = "_proteotally"


class HadoopPath:
    """A path resolved with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has_content(self) -> bool:
        return self.exists() and len(self._files.listStatus(self._path)) > 0

    def subfolders(self) -> list[str]:
        children = self._files.listStatus(self._path) if self.exists() else []
        return [child.getPath().getName() for child in children if child.isDirectory()]

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or []
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        self._files.createNewFile(self._path)

    def create_with(self, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"another job has written {self}")

    def first_line(self) -> str | None:
        """Read the first line of an uncompressed text file."""
        io = self._jvm.java.io
        reader = io.BufferedReader(
            io.InputStreamReader(self._files.open(self._path), "UTF-8")
        )
        try:
            return reader.readLine()
        finally:
            reader.close()

    def remove_at_exit(self) -> None:
        """Mark a scratch directory that this application just created for deletion on exit."""
        self._files.deleteOnExit(self._path)

    def remove_scratch(self) -> None:
        """Delete this path immediately, but only if :meth:`remove_at_exit` has marked it."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)


@dataclass(frozen=True)
class SourceFile:
    """Input file metadata. ``uri`` is the path as reported by Spark's ``_metadata.file_path``."""

    path: str
    uri: str
    size: int
    modified_at: int

    @property
    def name(self) -> str:
        """The file name, with ``%XX`` escapes decoded as in partition directory names."""
        return unquote(posixpath.basename(self.path))

    @property
    def version(self) -> str:
        """A version string that changes when the file is redelivered."""
        return f"{self.path} {self.size} {self.modified_at}"


def list_files(spark: SparkSession, location: str) -> list[SourceFile]:
    """Recursively list non-hidden, non-empty files in a directory or glob, without reading them.

    A glob may have no matches yet, but its base directory must exist.
    """
    roots = HadoopPath(spark, location).matches()
    if not roots:
        base_path = re.sub(r"[^/]*[*?].*", "", location) or "."
        if not HadoopPath(spark, base_path).matches():
            raise FileNotFoundError(f"{base_path} does not exist")
        return []
    listing = (
        spark.read.format("binaryFile")
        .load([escape_glob(root) for root in roots], recursiveFileLookup=True)
        .selectExpr(
            "path", "_metadata.file_path", "length", "unix_millis(modificationTime)"
        )
    )
    return [SourceFile(*row) for row in sorted(listing.collect())]


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Map a qualified Hadoop path to a PyArrow file system and path, as tasks have no session."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(path, safe="/:@").replace("s3a://", "s3://", 1))


def create_task_dir(spark: SparkSession, path: str) -> str:
    """Create a directory for :func:`resolve_arrow_path`, failing fast if PyArrow lacks access."""
    folder = HadoopPath(spark, path)
    folder.make_folder()
    try:
        arrow_fs, arrow_path = resolve_arrow_path(str(folder))
        arrow_fs.get_file_info(fs.FileSelector(arrow_path))
    except (OSError, ValueError) as error:
        raise ValueError(
            f"tasks write to {folder} through PyArrow, which does not use Spark's Hadoop settings"
            f" and needs its own endpoint and credentials: {error}"
        ) from error
    return str(folder)


def escape_file_name(name: str) -> str:
    """Percent-encode unsafe characters, and a leading ``.`` or ``_`` that would hide the file."""
    return re.sub(r"^[._]", lambda match: f"%{ord(match[0]):02X}", quote(name, safe=""))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark reads ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return HadoopPath(spark, f"{folder}/_SUCCESS").exists()


def claim_output_dir(spark: SparkSession, folder: str) -> None:
    """Add an ownership marker to a new or empty directory, and reject a non-empty unmarked one.

    Every write that overwrites earlier results calls this first, so a mistyped path cannot
    destroy unrelated files.
    """
    marker = HadoopPath(spark, f"{folder}/{OWNERSHIP_MARKER}")
    if marker.exists():
        return
    if HadoopPath(spark, folder).has_content():
        raise FileExistsError(f"{folder} holds files that this library did not write")
    marker.touch()

"""File listing, renaming and small text file I/O on any file system accessible to Spark.

Only file names and small marker files go through the driver; Spark jobs read and write all data.
The library never overwrites files and only deletes directories created by the current run.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadlake.tasks import shard_files

# Reader options for files that may have been edited manually. On local mounts Hadoop writes a
# checksum sidecar for each file, and would reject an edited file before it could be audited.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Matches Hadoop's S3 URI schemes; PyArrow expects "s3:" instead.
HADOOP_S3_SCHEME_PATTERN = r"\As3[an]:"


class Folder:
    """A directory on HDFS, an object store or a shared mount. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._made: set[str] = set()
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically in every application."""
        return self._system.makeQualified(self._entry("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._entry(name))

    def is_file(self, name: str = "") -> bool:
        return self._system.isFile(self._entry(name))

    def size(self, name: str = "") -> int:
        return self._system.getFileStatus(self._entry(name)).getLen()

    def make(self, subfolder: str = "") -> None:
        self._system.mkdirs(self._entry(subfolder))

    def names(self, subfolder: str = "") -> list[str]:
        """List a directory's entry names, sorted, excluding those Spark treats as hidden."""
        if not self.exists(subfolder):
            return []
        paths = self._paths(self._system.listStatus(self._entry(subfolder)))
        return sorted(
            name for path in paths if (name := path.split("/")[-1])[0] not in "._"
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted, non-hidden top-level names of paths matching the glob ``pattern``."""
        depth = pattern.count("/") + 1
        names = {path.split("/")[-depth] for path in self._paths(self._glob(pattern))}
        return sorted(name for name in names if name[0] not in "._")

    def has_any(self, pattern: str) -> bool:
        """Return whether the glob ``pattern`` has matches, without fetching them from the JVM."""
        return bool(self._glob(pattern))

    def _glob(self, pattern: str):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        return self._system.globStatus(self._new_path(f"{escaped_path}/{pattern}"))

    def _paths(self, statuses) -> list[str]:
        """Return the paths of a FileStatus array, fetching them from the JVM in a single call."""
        if not statuses:
            return []
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        )
        return path_seq.mkString("\0").split("\0")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if the target already exists."""
        target = self._entry(new_name)
        if self._system.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._system.rename(self._entry(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def create_from(self, files_df: DataFrame, sort_col: str | None = None) -> None:
        """Create this directory and write files from rows of ``file_name`` and ``file_bytes``.

        A file may span multiple rows, which are ordered by ``sort_col``.
        """
        if self.exists():
            raise FileExistsError(self.path)
        self.make()
        if sort_col:
            files_df = files_df.repartition("file_name").sortWithinPartitions(
                "file_name", sort_col
            )
        write_partition = partial(shard_files.write_parts, address=self.address())
        files_df.select("file_name", "file_bytes").foreachPartition(write_partition)

    def address(self) -> str:
        """Return a PyArrow-compatible URI, since Python tasks cannot use Hadoop file systems."""
        qualified_uri = (
            self._system.makeQualified(self._entry("")).toUri().toASCIIString()
        )
        return re.sub(HADOOP_S3_SCHEME_PATTERN, "s3:", qualified_uri)

    def new_subfolder(self, prefix: str) -> str:
        """Generate and register a unique subdirectory name. Only registered ones can be removed."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def remove_subfolder(self, name: str) -> None:
        if name not in self._made:
            raise PermissionError(f"{self.path}/{name} was not made by this run")
        self._system.delete(self._entry(name), True)
        self._made.remove(name)

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete only that directory on exit."""
        name = self.new_subfolder(prefix)
        self.make(name)
        try:
            yield f"{self.path}/{name}"
        finally:
            self.remove_subfolder(name)

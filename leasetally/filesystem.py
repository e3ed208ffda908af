"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

from leasetally.errors import MissingInputError

COPY_BUFFER_BYTES = 2**20


class Location:
    """A file or directory path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def require(self, description: str) -> "Location":
        """Return this location if it exists; otherwise raise `MissingInputError` with `description`."""
        if not self.exists():
            raise MissingInputError(f"The {description} is missing: {self}")
        return self

    def matching(self, pattern: str) -> list["Location"]:
        """List the directory entries that match a glob pattern, sorted by name."""
        statuses = self._files.globStatus((self / pattern)._path) or []
        return [
            self / name
            for name in sorted(status.getPath().getName() for status in statuses)
        ]

    def remove(self) -> None:
        """Delete this path recursively. Use only on uniquely named directories created by the current run."""
        self._files.delete(self._path, True)

    def read_note(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        with closing(self._plain_files().open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, text: str) -> None:
        self.publish(text, [])

    def publish(self, header: str, part_files: Iterable["Location"]) -> None:
        """Write `header` followed by the concatenated contents of `part_files` to this file.

        Output goes to a hidden temporary file that is then renamed, so an interrupted write leaves any
        existing file intact.
        """
        hadoop = self._spark._jvm.org.apache.hadoop
        fs = self._plain_files()
        temp_path = hadoop.fs.Path(
            self._path.getParent(), f".{self._path.getName()}.draft"
        )
        with closing(fs.create(temp_path, True)) as stream:
            stream.write(header.encode())
            for part_file in part_files:
                with closing(part_file._files.open(part_file._path)) as source:
                    hadoop.io.IOUtils.copyBytes(source, stream, COPY_BUFFER_BYTES)
        # Some file systems, such as HDFS, only rename over an existing file with an explicit OVERWRITE option.
        if not fs.rename(temp_path, self._path):
            rename_options = self._spark.sparkContext._gateway.new_array(
                hadoop.fs.Options.Rename, 1
            )
            rename_options[0] = hadoop.fs.Options.Rename.OVERWRITE
            hadoop.fs.FileContext.getFileContext(
                temp_path.toUri(), fs.getConf()
            ).rename(temp_path, self._path, rename_options)

    def _plain_files(self):
        """Return the file system, bypassing Hadoop's local checksum files, which a rename cannot move atomically."""
        return (
            self._files.getRawFileSystem()
            if self._files.getUri().getScheme() == "file"
            else self._files
        )

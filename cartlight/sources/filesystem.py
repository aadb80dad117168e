"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import re
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop FileSystem wrapper for local paths and any URI scheme configured in the session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path_class = self._hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file rather than a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return a qualified path as an encoded URI, matching Spark's `_metadata.file_path`."""
        return self._path_class(path).toUri().toString()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def children(self, path: str) -> list[str]:
        """List a directory, excluding the hidden entries Spark skips. A file lists only itself."""
        return list(self.versions(path))

    def versions(self, path: str) -> dict[str, tuple[int, int]]:
        """Return the size and modification time of each path listed by `children`."""
        fs, hadoop_path = self._locate(path)
        stats = {
            status.getPath().toString(): (status.getLen(), status.getModificationTime())
            for status in fs.listStatus(hadoop_path)
        }
        qualified_path = fs.makeQualified(hadoop_path).toString()
        return {
            p: stats[p]
            for p in sorted(stats)
            if p == qualified_path or not is_hidden(p)
        }

    def hidden_children(self, directory: str) -> list[str]:
        """List the directory entries that Spark skips because they start with `_` or `.`."""
        fs, pattern = self._locate(f"{literal_pattern(directory)}/[_.]*")
        return sorted(status.getPath().toString() for status in fs.globStatus(pattern))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, raising `FileExistsError` if the target exists."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        if not fs.rename(self._path_class(source), target_path):
            raise OSError(f"Could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write text to a new UTF-8 file using `create_bytes`."""
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file, without overwriting an existing one."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def first_line(self, path: str, max_bytes: int) -> str:
        """Read up to `max_bytes` of the first line of a plain or compressed text file."""
        fs, hadoop_path = self._locate(path)
        codec = self._hadoop.io.compress.CompressionCodecFactory(
            self._settings
        ).getCodec(hadoop_path)
        line = self._hadoop.io.Text()
        stream = fs.open(hadoop_path)
        try:
            text_stream = stream if codec is None else codec.createInputStream(stream)
            reader = self._hadoop.util.LineReader(text_stream)
            reader.readLine(line, max_bytes, max_bytes)
        finally:
            stream.close()
        return line.toString()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rsplit("/", 1)[-1]


def is_hidden(path: str) -> bool:
    """Return whether Spark's file sources skip a file or directory with this name."""
    return base_name(path).startswith(("_", "."))


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)

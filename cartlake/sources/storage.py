"""File operations via the Hadoop FileSystem API, so paths and credentials resolve as they do in Spark."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cartlake.sources.task_files import SETTING_PREFIXES, TaskFileSystem


def join_path(root: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([root.rstrip("/"), *segments])


def is_hidden(name: str) -> bool:
    """Return whether Spark ignores files and directories with this name."""
    return name.startswith(("_", "."))


class Storage:
    """Hadoop FileSystem wrapper for listings, marker files and renames. Not used to read or write table rows."""

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop
        self._to_path = self._hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _open(self, path: str):
        hadoop_path = self._to_path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI, as reported by Spark scans."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def is_file(self, path: str) -> bool:
        """Return whether `path` is a file."""
        fs, hadoop_path = self._open(path)
        return fs.isFile(hadoop_path)

    def modified(self, path: str) -> int:
        """Return the modification time of a file or directory, in epoch milliseconds."""
        fs, hadoop_path = self._open(path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def holds_files(self, path: str) -> bool:
        """Return whether `path` is a file or contains a file at any depth."""
        fs, hadoop_path = self._open(path)
        return (
            fs.exists(hadoop_path)
            and fs.getContentSummary(hadoop_path).getFileCount() > 0
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the names of a directory's immediate children, or an empty list if it does not exist."""
        fs, hadoop_path = self._open(directory)
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the fully qualified paths under a directory that match a glob pattern."""
        fs, hadoop_path = self._open(
            join_path(
                re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.qualify(directory)), pattern
            )
        )
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]

    def head(self, path: str, length: int) -> bytes:
        """Read up to `length` bytes from a file or a directory's first data file, decompressing by extension."""
        fs, hadoop_path = self._open(path)
        is_file = fs.isFile(hadoop_path)
        for status in fs.listStatus(hadoop_path):
            if (
                status.isFile()
                and status.getLen()
                and (is_file or not is_hidden(status.getPath().getName()))
            ):
                codec = self._hadoop.io.compress.CompressionCodecFactory(
                    self._conf
                ).getCodec(status.getPath())
                stream = fs.open(status.getPath())
                try:
                    return bytes(
                        (
                            codec.createInputStream(stream) if codec else stream
                        ).readNBytes(length)
                    )
                finally:
                    stream.close()
        return b""

    def read_text(self, path: str) -> str | None:
        """Read a small text file, such as a marker. Return None if it does not exist."""
        return self.head(path, self.size(path)).decode() if self.exists(path) else None

    def write_text(self, path: str, text: str = "") -> None:
        """Write a small text file, such as a marker, creating parent directories as needed."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small binary file, creating parent directories as needed."""
        fs, hadoop_path = self._open(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        fs, target_path = self._open(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._to_path(source), target_path):
            raise OSError(f"could not rename {source} to {target}")

    @contextmanager
    def temporary_folder(
        self, parent: str, *, keep_after_failure: bool = False
    ) -> Iterator[str]:
        """Create a temporary directory under `parent` and delete it recursively when the `with` block exits."""
        temp_dir = join_path(parent, f"_temporary-{uuid.uuid4().hex}")
        fs, hadoop_path = self._open(temp_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_dir
        except BaseException:
            if not keep_after_failure:
                fs.delete(hadoop_path, True)
            raise
        fs.delete(hadoop_path, True)

    def for_tasks(self) -> TaskFileSystem:
        """Return a file system with the same settings for executor-side Python code, which cannot call Hadoop."""
        props_by_prefix = {
            prefix: self._conf.getPropsWithPrefix(prefix) for prefix in SETTING_PREFIXES
        }
        return TaskFileSystem(
            {
                prefix + key: props[key]
                for prefix, props in props_by_prefix.items()
                for key in props
            }
        )

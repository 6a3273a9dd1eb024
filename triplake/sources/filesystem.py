"""File-system calls that Spark's readers and writers do not offer.

All of them go through Hadoop's file systems, so they reach every store that
Spark reads.  They touch names or the first bytes of a file, never its whole
content, which only executors read.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

UTF8_MARK = [0xEF, 0xBB, 0xBF]


class FileSystem:
    """The store that holds ``root``, and its neighbours under the same configuration."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        path = self.jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.conf), path

    def exists(self, path: str) -> bool:
        store, path = self._at(path)
        return store.exists(path)

    def names(self, folder: str) -> list[str]:
        """Full paths directly under a folder, in order of name; none when it does not exist."""
        store, folder = self._at(folder)
        return sorted(str(s.getPath()) for s in store.listStatus(folder)) if store.exists(folder) else []

    def versions(self, path: str) -> dict[str, str]:
        """The data files of a table (a file, or a folder with any depth), each with its size and time of change."""
        store, path = self._at(path)
        found, files = {}, store.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            if status.getPath().getName()[0] not in "._":
                found[str(status.getPath())] = f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"
        return found

    def starts_with_mark(self, path: str) -> bool:
        """Whether the text of a file, unpacked if its name says so, begins with a byte-order mark."""
        store, path = self._at(path)
        stream = store.open(path)
        try:
            codec = self.jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(self.conf).getCodec(path)
            text = stream if codec is None else codec.createInputStream(stream)
            return all(text.read() == byte for byte in UTF8_MARK)
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "EOFException":  # an empty file
                return False
            raise
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Give a file its final name in one step; an existing target is an error."""
        store, target = self._at(target)
        store.mkdirs(target.getParent())
        if store.exists(target) or not store.rename(self._at(source)[1], target):
            raise FileExistsError(f"cannot move {source} to {target}")

    def remove(self, path: str) -> None:
        """Remove a folder that the caller made itself."""
        store, path = self._at(path)
        store.delete(path, True)

"""A streaming source that follows text files while they grow.

Feeds often arrive as files that another process appends to. Spark's own file source reads a file once, when it first sees
it; this one remembers how many bytes of each file it has read and goes on from there. Offsets are kept in the stream's
checkpoint, so each line arrives exactly once, also after a restart. A line is what a line feed ends; an unfinished one waits.

Files only grow, and lie in a folder that the whole cluster can read through PyArrow's file systems (local or shared paths,
HDFS, S3). Long backlogs are split at about ``split_bytes`` and read in parallel::

    spark.dataSource.register(GrowingFiles)
    lines = spark.readStream.format("growing_files").load("hdfs:///feeds")   # file, byte_offset, line
"""

from __future__ import annotations

import io
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

SPLIT_BYTES = 64 << 20
_CHUNK = 1 << 20


class Stretch(InputPartition):
    """Lines of a file that begin from ``start`` on and before ``end``."""

    def __init__(self, path: str, start: int, end: int):
        self.path, self.start, self.end = path, start, end


class GrowingFiles(DataSource):
    """``file`` (its name), ``byte_offset`` (of the line's first byte) and ``line`` (without its line feed)."""

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return "file string, byte_offset long, line string"

    def streamReader(self, schema: StructType) -> "GrowingFilesReader":
        return GrowingFilesReader(self.options["path"], int(self.options.get("split_bytes", SPLIT_BYTES)))


class GrowingFilesReader(DataSourceStreamReader):
    def __init__(self, folder: str, split_bytes: int):
        self.folder, self.split_bytes = folder, split_bytes
        self.ends: dict[str, tuple[int, int]] = {}  # size when last looked at, and where its last whole line ended

    def _open(self) -> tuple[fs.FileSystem, str]:
        if self.folder.startswith("file:"):  # with one slash or three
            return fs.LocalFileSystem(), "/" + self.folder.removeprefix("file:").lstrip("/")
        return fs.FileSystem.from_uri(self.folder)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """Per file, where its last whole line ends."""
        files, folder = self._open()
        found = {}
        for item in files.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
            if item.type == fs.FileType.File and not item.base_name.startswith((".", "_")):
                size, end = self.ends.get(item.base_name, (0, 0))
                if item.size > size:
                    end = self._last_end(files, item.path, item.size, end)
                    self.ends[item.base_name] = item.size, end
                if end:
                    found[item.base_name] = end
        return found

    @staticmethod
    def _last_end(files: fs.FileSystem, path: str, size: int, known: int) -> int:
        with files.open_input_file(path) as stream:
            while size > known:
                start = max(known, size - _CHUNK)
                place = stream.read_at(size - start, start).rfind(b"\n")
                if place >= 0:
                    return start + place + 1
                size = start
        return known

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        return [Stretch(name, k, min(k + self.split_bytes, end[name])) for name in sorted(end)
                for k in range(start.get(name, 0), end[name], self.split_bytes)]

    def read(self, partition: Stretch) -> Iterator[tuple[str, int, str]]:
        files, folder = self._open()
        with io.BufferedReader(files.open_input_file(f"{folder}/{partition.path}"), _CHUNK) as stream:
            at = partition.start
            if at:  # the line that begins before this stretch belongs to the one before
                stream.seek(at - 1)
                at += len(stream.readline()) - 1
            while at < partition.end:
                line = stream.readline()
                yield partition.path, at, line[:-1].decode("utf-8", "replace")
                at += len(line)

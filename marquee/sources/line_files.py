"""Writing text files whose names come from the data, one file for each name.

Spark names the files it writes itself.  Here each task puts its files in their final
place, so that nothing has to be renamed afterwards, however many files there are.
Folders may lie on any storage that Arrow can open: shared local folders, S3, Google
Cloud, Azure or HDFS.
"""

from __future__ import annotations

import os
import posixpath
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKED_BYTES = 512


def safe_relative(name: str) -> str:
    relative = name.lstrip("/")
    if not relative or ".." in relative.split("/"):
        raise ValueError(f"not a safe relative path: {name!r}")
    return relative


class _OpenFile:
    """A file that appears under its name only when it is whole."""

    def __init__(self, fs: FileSystem, root: str, name: str):
        self.fs, self.name, self.lines, self.modified_us = fs, name, 0, None
        self.folder, self.leaf = posixpath.split(f"{root}/{safe_relative(name)}")
        self.hidden = f"{self.folder}/.{uuid.uuid4().hex}"
        fs.create_dir(self.folder, recursive=True)
        self.out = fs.open_output_stream(self.hidden)
        self.sums, self.unchecked = [], b""

    def add(self, lines: pa.Array, modified_us: int | None) -> None:
        text = b"\n".join(lines.to_pylist()) + b"\n"
        self.out.write(text)
        self.lines += len(lines)
        self.modified_us = max((t for t in (self.modified_us, modified_us) if t is not None), default=None)
        if isinstance(self.fs, LocalFileSystem):
            text = self.unchecked + text
            whole = len(text) - len(text) % CHECKED_BYTES
            self.sums += [zlib.crc32(text[k : k + CHECKED_BYTES]) for k in range(0, whole, CHECKED_BYTES)]
            self.unchecked = text[whole:]

    def close(self) -> tuple[str, int]:
        self.out.close()
        if isinstance(self.fs, LocalFileSystem):
            # Hadoop's readers verify a local file by the checksums beside it.
            sums = self.sums + [zlib.crc32(self.unchecked)] * bool(self.unchecked)
            with open(f"{self.hidden}.crc", "wb") as beside:
                beside.write(b"crc\0" + struct.pack(f">{len(sums) + 1}I", CHECKED_BYTES, *sums))
            os.replace(f"{self.hidden}.crc", f"{self.folder}/.{self.leaf}.crc")
            if self.modified_us is not None:
                ns = self.modified_us // 1000 * 1_000_000
                os.utime(self.hidden, ns=(ns, ns))
        self.fs.move(self.hidden, f"{self.folder}/{self.leaf}")
        return self.name, self.lines


def _writer(folder: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        current, done = None, []
        for batch in batches:
            runs, begin = pc.run_end_encode(batch["source_file"]), 0
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if current is None or current.name != name:
                    done += [current.close()] if current else []
                    current = _OpenFile(fs, root, name)
                current.add(batch["line"].slice(begin, end - begin), pc.max(batch["modified_us"].slice(begin, end - begin)).as_py())
                begin = end
        done += [current.close()] if current else []
        yield pa.RecordBatch.from_pydict({"source_file": [d[0] for d in done], "lines": [d[1] for d in done]}, pa.schema([("source_file", pa.string()), ("lines", pa.int64())]))

    return write


def write_line_files(lines: DataFrame, folder: str) -> tuple[int, int]:
    """Write each ``line`` (binary) into the file ``source_file`` under ``folder``, a URI; returns the files and lines written.

    Each file is written by one task.  On local storage its modification time becomes the
    greatest ``modified_us`` of its lines, unless that is null.
    """
    rows = lines.select("source_file", "line", "modified_us").repartition("source_file").sortWithinPartitions("source_file")
    written = rows.mapInArrow(_writer(folder), "source_file string, lines long")
    return tuple(written.agg(F.count(F.lit(1)), F.coalesce(F.sum("lines"), F.lit(0))).first())

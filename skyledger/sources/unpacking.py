"""Executor-side code that opens ZIP and CSV files and splits their text into records.

Files are streamed, so any size is supported. Field parsing is left to Spark. This module is pickled
by value for the executors, so it must not import anything from the package.
"""

import io
import itertools
import lzma
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs

OK = "ok"
BAD_ZIP = "bad_zip"
NO_CSV = "no_csv"
UNREADABLE = "unreadable"
OPEN_QUOTE = "open_quote"

_ROWS_PER_BATCH = 64

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

# Matches text with no unclosed quoted field. A quote is an opening quote only at a field's start.
_BALANCED_QUOTES_PATTERN = re.compile(
    r'(?:[^"]++|(?<![^,])"(?:[^"]++|"")*+"|(?<=[^,])")*+'
)


class StorageError(Exception):
    """A read from storage failed. This fails the task and does not imply the file is corrupt."""


class StorageFileReader(io.BufferedReader):
    """Wraps I/O errors, such as a lost connection, so they are not mistaken for corruption."""

    def read(self, size: int | None = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise StorageError(error) from error


class CsvRecordReader:
    """Iterates over a UTF-8 CSV stream, yielding (ending line number, record) pairs.

    Empty lines are skipped. Invalid UTF-8 bytes are replaced and counted in ``replaced``.
    """

    def __init__(self, content: BinaryIO):
        self._text = io.TextIOWrapper(
            content, "utf-8-sig", errors="replace", newline=""
        )
        self.lines = self.replaced = 0
        self.unclosed: list[str] = []

    def __iter__(self) -> Iterator[tuple[int, str]]:
        for line in self._text:
            self.lines += 1
            self.replaced += line.count("\N{REPLACEMENT CHARACTER}")
            if self.unclosed or '"' in line:
                quotes_balanced = _BALANCED_QUOTES_PATTERN.fullmatch(
                    '"' + line if self.unclosed else line
                )
                self.unclosed.append(line)
                if not quotes_balanced:
                    continue
                line, self.unclosed = "".join(self.unclosed), []
            if record := line.rstrip("\r\n"):
                yield self.lines, record

    def header(self) -> str | None:
        """Consume and return the first record, or None if there is none."""
        return next((record for _, record in self), None)


def expand_files(
    expand_fn: Callable[..., Iterable[dict]],
    schema: pa.Schema,
    files: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``expand_fn`` to each file, given by ``content`` or ``path``, and yield row batches."""

    def generate_rows() -> Iterator[dict]:
        for file in (row.as_py() for batch in files for row in batch.to_struct_array()):
            source = file.pop("source")
            with _open_binary(
                file.pop("path", None), file.pop("content", None)
            ) as content:
                yield from (
                    {"source": source} | row for row in expand_fn(content, **file)
                )

    row_iter = generate_rows()
    while chunk := list(itertools.islice(row_iter, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def archive_members(sample_size: int, content: BinaryIO) -> Iterator[dict]:
    """Yield each CSV member's header and sample records. Its status depends only on the header."""
    try:
        archive = zipfile.ZipFile(content)
    except _CORRUPT_FILE_ERRORS:
        yield {"member_position": 0, "status": BAD_ZIP}
        return
    members = [
        member
        for member in archive.infolist()
        if member.filename.lower().endswith(".csv")
    ]
    if not members:
        yield {"member_position": 0, "status": NO_CSV}
    for position, member in enumerate(members, start=1):
        head = []
        with suppress(*_CORRUPT_FILE_ERRORS):
            for _, record in itertools.islice(
                CsvRecordReader(archive.open(member)), sample_size + 1
            ):
                head.append(record)
        row = {
            "member_position": position,
            "member_name": member.filename,
            "status": UNREADABLE,
        }
        yield (
            row | {"status": OK, "header": head[0], "sample": head[1:]} if head else row
        )


def archive_blocks(records_per_block: int, content: BinaryIO) -> Iterator[dict]:
    """Yield the record blocks of an archive's first ``.csv`` member, then a summary row."""
    try:
        archive = zipfile.ZipFile(content)
        member = next(
            (m for m in archive.infolist() if m.filename.endswith(".csv")), None
        )
        if member is None:
            yield {"part": 0, "status": NO_CSV}
        else:
            records = CsvRecordReader(archive.open(member))
            yield from _blocks(records_per_block, records, records.header(), part=0)
    except _CORRUPT_FILE_ERRORS:
        yield {"part": 0, "status": BAD_ZIP}


def text_blocks(
    records_per_block: int,
    content: BinaryIO,
    part: int = 0,
    part_bytes: int | None = None,
) -> Iterator[dict]:
    """Yield the record blocks of a CSV file, then a summary row.

    If ``part_bytes`` is set, only split number ``part`` is read. A split is a byte range whose
    boundaries are both advanced to just after the next line feed.
    """
    if part_bytes is None:
        records = CsvRecordReader(content)
    else:
        start = _find_next_line_offset(content, part * part_bytes) if part else 0
        size = _find_next_line_offset(content, (part + 1) * part_bytes) - start
        content.seek(start)
        records = CsvRecordReader(io.BytesIO(content.read(size)))
        content.seek(0)
    header = (CsvRecordReader(content) if part else records).header()
    return _blocks(records_per_block, records, header, part)


def _blocks(
    records_per_block: int, records: CsvRecordReader, header: str | None, part: int
) -> Iterator[dict]:
    """Yield record blocks, then a separate ``status`` row, as corruption may only show at EOF."""
    record_count, record_iter = 0, iter(records)
    while block := list(itertools.islice(record_iter, records_per_block)):
        record_count += len(block)
        yield {"part": part, "header": header, "block": block}
    yield {
        "part": part,
        "header": header,
        "status": (
            OPEN_QUOTE if records.unclosed else UNREADABLE if header is None else OK
        ),
        "lines": records.lines,
        "records": record_count,
        "replaced_chars": records.replaced,
    }


def _find_next_line_offset(content: BinaryIO, position: int) -> int:
    start = content.seek(min(position, content.seek(0, io.SEEK_END)))
    return start + len(content.readline())


def _open_binary(path: str | None, content: bytes | None) -> BinaryIO:
    if path is None:
        return io.BytesIO(content or b"")
    filesystem, file_path = pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
    return StorageFileReader(filesystem.open_input_file(file_path), 1 << 20)

"""Decode a source file into chunks of string-valued rows, or convert it to CSV.

Spark's built-in readers expect one format and one schema per folder. Files in a landing folder
vary in format and schema and may be malformed, so each is decoded here, inside a task, using the
same rules regardless of size. Operations that span chunks or files are left to Spark.
"""

from __future__ import annotations

import csv
import errno
import io
import json
import posixpath
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import islice
from typing import BinaryIO, NamedTuple

import pyarrow.fs
import pyarrow.parquet
from pyspark import cloudpickle

from starloom.functions.text import WHITE_SPACE

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECODED_TABLE_SCHEMA = "header array<string>, labels array<string>, rows array<array<string>>, error string"

# Files in these formats can be split into parts, each decoded by a separate task.
SPLITTABLE_FORMATS = ("csv", "text", "parquet")

# Reported when a split ends inside a quoted field; the file must then be decoded unsplit.
SPLIT_RECORD_ERROR = "EOFError: a quoted line break crosses the end of the part"

CHUNK_ROWS = 10_000

_WHITE_SPACE_RUN = re.compile(f"[{WHITE_SPACE}]+")

# Mask bare carriage returns from the CSV parser with a surrogate that can't occur in valid UTF-8.
_LONE_RETURN, _HIDDEN_RETURN = re.compile(r"\r(?!\n)"), "\udc0d"

# Error codes that indicate an unusable path rather than a file system failure.
_PATH_ERRNOS = (
    errno.ENAMETOOLONG,
    errno.EEXIST,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.ENOTEMPTY,
)


class DecodedTable(NamedTuple):
    """A chunk of consecutive rows from a file, or a decode error. Only JSON has row `labels`."""

    header: list | None = None
    labels: list | None = None
    rows: Iterable | None = None
    error: str | None = None


class StorageError(Exception):
    """A storage failure, as opposed to a malformed file. Fails the task so that Spark retries it."""


def open_file(content: bytes | None, location: str | None = None) -> BinaryIO | None:
    """Open `content` as a binary stream, falling back to `location`; return None if neither is set."""
    if content is not None:
        return io.BytesIO(content)
    return location and io.BufferedReader(_StorageReader(location), 1 << 20)


def decode(
    file_format: str,
    file: BinaryIO | None,
    as_csv: bool = False,
    part_index: int = 0,
    num_parts: int = 1,
) -> Iterator[DecodedTable]:
    """Yield one or more chunks from an HTML, JSON, Parquet, CSV or text file, or from one split.

    For a malformed file, the last chunk has an `error` that invalidates all earlier chunks. With
    `as_csv`, short HTML rows are padded with nulls to match the converted CSV.
    """
    decoders = {
        "html": lambda: _decode_html(file.read().decode(), as_csv),
        "json": lambda: _decode_json(file.read().decode()),
        "parquet": lambda: _decode_parquet(file, part_index, num_parts),
        "csv": lambda: _decode_csv(file, part_index, num_parts),
        "text": lambda: _decode_lines(file, part_index, num_parts),
    }
    try:
        if file_format not in decoders:
            raise ValueError(
                f"{file_format} files aren't supported; deliver it as CSV or Parquet"
            )
        if file is None:
            raise ValueError("the file could not be fetched")
        header, labels, rows, _ = decoders[file_format]()
        labels, rows = iter(labels or []), iter(rows)
        while len(chunk := list(islice(rows, CHUNK_ROWS))) == CHUNK_ROWS:
            yield DecodedTable(header, list(islice(labels, CHUNK_ROWS)), chunk)
        yield DecodedTable(header, list(labels), chunk)
    except (StorageError, MemoryError):
        raise
    except Exception as exc:
        yield DecodedTable(error=f"{type(exc).__name__}: {exc}")


def convert_to_csv(
    file_format: str, file: BinaryIO | None, folder: str, csv_path: str
) -> tuple[int | None, str | None]:
    """Write a file as CSV under `folder`; return `(row_count, None)` or `(None, error)`.

    The row count excludes the header. Output goes to a temporary file that is renamed once
    complete, so task retries are safe.
    """
    if ".." in csv_path.split("/") or "\0" in csv_path:
        return None, "the path names no file in the output folder"
    fs, root = resolve_filesystem(folder)
    path = f"{root}/{csv_path}"
    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
    row_count = 0
    fs.create_dir(root)
    with io.TextIOWrapper(
        fs.open_output_stream(temp_path), "utf-8", newline=""
    ) as stream:
        for chunk_index, (header, _, rows, error) in enumerate(
            decode(file_format, file, as_csv=True)
        ):
            if not error:
                csv.writer(stream).writerows(rows if chunk_index else [header, *rows])
                row_count += len(rows)
    try:
        if not error:
            fs.create_dir(posixpath.dirname(path))
            fs.move(temp_path, path)
            return row_count, None
    except OSError as exc:
        if exc.errno not in _PATH_ERRNOS:
            raise
        error = f"{type(exc).__name__}: {exc}"
    fs.delete_file(temp_path)
    return None, error


def resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark file URI to a PyArrow file system and path for use inside a task."""
    # Translate Hadoop's `s3a:` and `file:` schemes to the forms Arrow expects.
    return pyarrow.fs.FileSystem.from_uri(
        re.sub(r"\As3a:", "s3:", location.removeprefix("file:"))
    )


class _StorageReader(io.RawIOBase):
    """File reader that raises read failures as `StorageError`, distinct from decode errors."""

    def __init__(self, location: str):
        fs, path = resolve_filesystem(location)
        self._file = fs.open_input_file(path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as exc:
            raise StorageError(str(exc)) from exc


class _FirstTableParser(HTMLParser):
    """Collects the text fragments of each cell in the first table of an HTML page."""

    def __init__(self):
        super().__init__()
        self.rows = None
        self._depth = 0
        self._cell = None

    def handle_starttag(self, tag, attrs):
        if tag == "table" and (self.rows is None or self._depth):
            self.rows = self.rows or []
            self._depth += 1
        elif self._depth == 1 and tag == "tr":
            self.rows.append([])
            self._cell = None
        elif self._depth == 1 and tag in ("th", "td") and self.rows:
            self._cell = []
            self.rows[-1].append(self._cell)

    def handle_endtag(self, tag):
        if self._depth == 1 and tag in ("table", "tr", "th", "td"):
            self._cell = None
        if self._depth and tag == "table":
            self._depth -= 1

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)


def _decode_html(text: str, pad_rows: bool) -> DecodedTable:
    parser = _FirstTableParser()
    parser.feed(text)
    parser.close()
    if parser.rows is None:
        raise ValueError("the page has no table")
    rows = [[_cell_text(fragments) for fragments in row] for row in parser.rows]
    if pad_rows:
        width = max(map(len, rows), default=0)
        rows = [row + [None] * (width - len(row)) for row in rows]
    return DecodedTable(header=rows[0] if rows else [], rows=rows[1:])


def _cell_text(fragments: list[str]) -> str | None:
    return _WHITE_SPACE_RUN.sub(" ", "".join(fragments)).strip(" ") or None


def _decode_json(text: str) -> DecodedTable:
    # Parse numbers as strings to preserve their original formatting.
    document = json.loads(
        text, parse_int=str, parse_float=str, parse_constant=_reject_constant
    )
    if isinstance(document, list) and all(
        isinstance(record, dict) for record in document
    ):
        header = list(dict.fromkeys(name for record in document for name in record))
        labels = [str(index) for index in range(len(document))]
        rows = [[record.get(name) for name in header] for record in document]
    elif isinstance(document, dict) and all(
        isinstance(column, dict) for column in document.values()
    ):
        header = list(document)
        labels = list(
            dict.fromkeys(label for column in document.values() for label in column)
        )
        rows = [[column.get(label) for column in document.values()] for label in labels]
    else:
        raise ValueError("neither an array of records nor an object of columns")
    return DecodedTable(_texts(header), _texts(labels), [_texts(row) for row in rows])


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _decode_parquet(file: BinaryIO, part_index: int, num_parts: int) -> DecodedTable:
    parquet = pyarrow.parquet.ParquetFile(file)
    row_groups = range(
        *(
            parquet.num_row_groups * bound // num_parts
            for bound in (part_index, part_index + 1)
        )
    )
    batches = parquet.iter_batches(CHUNK_ROWS, list(row_groups), use_threads=False)
    text_batches = (
        [_texts(column.to_pylist()) for column in batch.columns] for batch in batches
    )
    return DecodedTable(
        parquet.schema_arrow.names,
        rows=(row for columns in text_batches for row in zip(*columns)),
    )


def _decode_csv(file: BinaryIO, part_index: int, num_parts: int) -> DecodedTable:
    header = next(_records(_iter_split_lines(file, 0, 1), is_last_part=True), [])
    return DecodedTable(
        header,
        rows=_records(
            _iter_split_lines(file, part_index, num_parts),
            is_last_part=part_index == num_parts - 1,
        ),
    )


def _records(lines: Iterator[str], is_last_part: bool) -> Iterator[list[str]]:
    in_record = has_masked_cr = False

    def preprocess_lines() -> Iterator[str]:
        nonlocal in_record, has_masked_cr
        for line in lines:
            line, masked_count = _LONE_RETURN.subn(_HIDDEN_RETURN, line)
            in_record, has_masked_cr = True, has_masked_cr or masked_count
            yield line
        if in_record and not is_last_part:
            raise EOFError(SPLIT_RECORD_ERROR.removeprefix("EOFError: "))

    csv.field_size_limit(2**31 - 1)
    for record in csv.reader(preprocess_lines()):
        if has_masked_cr:
            record = [field.replace(_HIDDEN_RETURN, "\r") for field in record]
        in_record = has_masked_cr = False
        if record:
            yield record


def _decode_lines(file: BinaryIO, part_index: int, num_parts: int) -> DecodedTable:
    lines = (
        re.sub(r"\r?\n", "", line)
        for line in _iter_split_lines(file, part_index, num_parts)
    )
    return DecodedTable(["line_text"], rows=([line] for line in lines))


def _iter_split_lines(file: BinaryIO, part_index: int, num_parts: int) -> Iterator[str]:
    """Yield the unread lines that start in the given split, one of `num_parts` equal byte ranges."""
    offset = file.tell()
    size = file.seek(0, io.SEEK_END)
    start, end = (size * bound // num_parts for bound in (part_index, part_index + 1))
    if start > offset:
        offset = file.seek(start - 1) + len(file.readline())
    file.seek(offset)
    while offset < end and (line := file.readline()):
        yield line.decode("utf-8" if offset else "utf-8-sig")
        offset += len(line)


def _texts(values: list) -> list:
    return [None if value is None else _to_text(value) for value in values]


def _to_text(value) -> str:
    if isinstance(value, (bool, list, dict)):
        return json.dumps(value, default=str)
    text = str(value)
    # JSON escapes can produce unpaired surrogates, which are invalid in a UTF-8 column.
    return text if text.isascii() else text.encode(errors="replace").decode()

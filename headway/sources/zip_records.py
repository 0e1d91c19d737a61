"""Plain-Python reader of zipped feed archives, run inside Spark tasks.

It imports nothing from Spark so that it travels with the task (pickled by
value).  Each member is read twice, first to see that it is sound, then line by
line; beside the archive itself nothing larger than one batch of records is held.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from itertools import islice
from typing import Iterator

import pandas as pd

# Schedule tables the loader reads from an archive.
LOADED_MEMBERS = ("routes", "calendar", "calendar_dates", "stops", "trips", "stop_times", "shapes")
# Members present in feeds that the loader deliberately leaves out.
SKIPPED_MEMBERS = ("agency", "feed_info", "fare_attributes")

COLUMNS = ["path", "member", "table_name", "status", "record_no", "record", "data_lines"]
BATCH_ROWS = 10_000


def _row(path, member, table, status, record_no=None, record=None, lines=None) -> tuple:
    return (path, member, table, status, record_no, record, lines)


def _strip_end(line: str) -> str:
    if line.endswith("\r\n"):
        return line[:-2]
    if line.endswith("\n") or line.endswith("\r"):
        return line[:-1]
    return line


def member_records(text: io.TextIOBase) -> Iterator[tuple[int, str] | int]:
    """Yield (record_no, record) for a member's text, then its data line count.

    The first line (the header) is dropped, and so are lines that are empty
    or white space only.  A quoted field holding a line break keeps its
    record whole: lines join until the quotes balance.
    """
    first = True
    pending: list[str] = []
    quotes = 0
    record_no = 0
    data_lines = 0
    for line in text:
        if first:
            first = False
            continue
        blank = line.strip() == ""
        if not blank:
            data_lines += 1
        if not pending:
            if blank:
                continue
            pending = [line]
            quotes = line.count('"')
        else:
            pending.append(line)
            quotes += line.count('"')
        if quotes % 2 == 0:
            record_no += 1
            yield record_no, _strip_end("".join(pending))
            pending = []
    if pending:
        record_no += 1
        yield record_no, _strip_end("".join(pending))
    yield data_lines


def member_status(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> str:
    """Read a member to its end: 'ok', or what is wrong with its text or its bytes."""
    try:
        with archive.open(info) as raw, io.TextIOWrapper(raw, encoding="utf-8", newline="") as text:
            while text.read(1 << 20):
                pass
        return "ok"
    except UnicodeDecodeError:
        return "bad_encoding"
    except (zipfile.BadZipFile, zlib.error, OSError, EOFError, RuntimeError, NotImplementedError):
        return "bad_archive"


def _expanded(path: str, content: bytes, table: str | None) -> Iterator[tuple]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, OSError, ValueError):
        if table is None:
            yield _row(path, None, None, "bad_archive")
        return
    for info in archive.infolist():
        name = info.filename.rsplit("/", 1)[-1].split(".", 1)[0]
        if info.is_dir() or (name if name in LOADED_MEMBERS else None) != table:
            continue
        if table is None:
            yield _row(path, info.filename, name, "skipped" if name in SKIPPED_MEMBERS else "unknown")
            continue
        # Records leave only when the whole member is known to be sound, so a damaged one loads no rows.
        status = member_status(archive, info)
        if status != "ok":
            yield _row(path, info.filename, name, status)
            continue
        with archive.open(info) as raw:
            for item in member_records(io.TextIOWrapper(raw, encoding="utf-8", newline="")):
                if isinstance(item, int):
                    yield _row(path, info.filename, name, "ok", lines=item)
                else:
                    yield _row(path, info.filename, name, "record", *item)


def archive_rows(table: str | None):
    """A function that expands (path, content) rows of zip archives to the rows of one table's members.

    Per member one row with status 'ok', 'bad_encoding' or 'bad_archive' and
    its data line count; per record one row with status 'record'.  Without a
    table: one row, 'skipped' or 'unknown', per member that isn't loaded, and
    a 'bad_archive' row for each unreadable archive instead of a failed task.
    """
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = _expanded(path, content, table)
                while part := list(islice(rows, BATCH_ROWS)):
                    yield pd.DataFrame(part, columns=COLUMNS)

    return expand

"""CSV text split into records by its quotes, whatever the files' headers look like.

Spark's CSV reader applies one header to all files of a read and turns a CR LF inside a cell into LF.
Here each file arrives as text, and a small splitter follows its quotes, so cells keep every
character. Columns are matched by the header's names.

Format: commas separate cells. A cell in double quotes may hold commas, line breaks and doubled quotes
(each meaning one); a backslash is an ordinary character. A record ends at a line break (LF, CR LF or
CR) outside quotes, and empty lines are no records. A leading byte-order mark is ignored.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's code with the jobs, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTE_ORDER_MARK = "﻿"
#: One cell and what ends it: a comma, a line break or the end of the text.
CELL = re.compile(r'(?:"((?:[^"]|"")*+)"([^,\r\n]*+)|([^,\r\n]*+))(,|\r\n|\r|\n|\Z)')
#: Records that are handed back to Spark at once, and about so many characters.
BATCH_RECORDS = 5_000
BATCH_CHARS = 8_000_000


def split_records(text: str) -> Iterator[list[str]]:
    """The cells of each record of a CSV text, empty lines left out.

    A quote that isn't closed makes the rest of the text ordinary characters up to the next comma
    or line break, so no later record is lost.
    """
    at, size = len(BYTE_ORDER_MARK) if text.startswith(BYTE_ORDER_MARK) else 0, len(text)
    cells: list[str] = []
    quoted = False
    while at < size or cells:
        found = CELL.match(text, at)
        inner, rest, plain, end = found.groups()
        quoted = quoted or inner is not None
        cells.append(plain if inner is None else inner.replace('""', '"') + rest)
        at = found.end()
        if end != ",":
            if len(cells) > 1 or cells[0] or quoted:
                yield cells
            cells, quoted = [], False


def _batches(
    name: str, text: str, names: dict[str, str], file_col: str, number_col: str
) -> Iterator[pd.DataFrame]:
    """Tables of a file's records, each of bounded size."""
    records = split_records(text)
    header = {column: place for place, column in reversed(list(enumerate(next(records, []))))}
    places = [header.get(source, sys.maxsize) for source in names]
    rows, chars, number = [], 0, 0
    for number, cells in enumerate(records, 1):
        width = len(cells)
        rows.append((name, number, *(cells[place] if place < width else "" for place in places)))
        chars += sum(map(len, cells))
        if len(rows) >= BATCH_RECORDS or chars >= BATCH_CHARS:
            yield pd.DataFrame(rows, columns=[file_col, number_col, *names.values()])
            rows, chars = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=[file_col, number_col, *names.values()])


def parse_csv_files(
    files: DataFrame,
    names: dict[str, str],
    name_col: str = "file_name",
    text_col: str = "content",
    file_col: str = "source_file",
    number_col: str = "source_row_number",
) -> DataFrame:
    """One row per record of some CSV files, given as one row per file.

    ``names`` maps header names to the columns of the result. Columns that a file lacks, cells missing
    at the end of a record and empty cells are all ``''``; further columns are ignored. Of header names
    that repeat, the first counts. Records are numbered from 1 after the header.

    The text column holds strings or UTF-8 bytes; bytes that aren't UTF-8 become U+FFFD. A file is parsed
    by one task, since only its start tells which quotes open a cell. Files without text have no records.
    """
    columns = ", ".join(f"`{c}` string" for c in names.values())

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, text in zip(batch[name_col], batch[text_col], strict=True):
                if isinstance(text, bytes):
                    text = text.decode("utf-8", "replace")
                yield from _batches(name, text or "", names, file_col, number_col)

    return files.select(name_col, text_col).mapInPandas(
        parsed, f"`{file_col}` string, `{number_col}` long, {columns}"
    )

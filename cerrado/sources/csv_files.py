"""Records of downloaded CSV files held in a binary column, each file with a header of its own."""

from __future__ import annotations

import csv
import io
import itertools
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = 20_000


def records_of(content: bytes, delimiter: str) -> Iterator[list[str]]:
    """The records of one file, its header first; blank lines are none."""
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="")
    return (cells for cells in csv.reader(text, delimiter=delimiter) if cells)


def csv_records(files: DataFrame, delimiter: str = ";") -> DataFrame:
    """One row per record: ``file_id, record_no`` (from 1), ``header, cells``.

    Takes ``file_id, content`` (UTF-8, with or without a byte-order mark).
    Quoted cells may hold delimiters and line breaks, and a doubled quote
    stands for one. Short and long records are kept as they are. Files that
    are null, empty, not UTF-8 or without records give nothing. A file is read
    by one task and streamed in batches, so only its bytes are held at once.
    """
    readable = files.where(F.is_valid_utf8(F.col("content").cast("string"))).select("file_id", "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"], strict=True):
                records = records_of(content.as_py(), delimiter)
                header, done = next(records, None), 0
                while part := list(itertools.islice(records, BATCH)):
                    yield pa.record_batch(
                        [pa.array([file_id.as_py()] * len(part), pa.int64()), pa.array(range(done + 1, done + len(part) + 1), pa.int64()),
                         pa.array([header] * len(part), pa.list_(pa.string())), pa.array(part, pa.list_(pa.string()))],
                        ["file_id", "record_no", "header", "cells"])
                    done += len(part)

    return readable.mapInArrow(read, "file_id bigint, record_no bigint, header array<string>, cells array<string>")

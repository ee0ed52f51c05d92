"""Document files (PDF bulletins, spreadsheets) decoded into page text on the executors.

The decoder is not part of the library: callers pass ``decoder(bytes) -> list
of page texts`` (a PDF text extractor, OCR, ...). Files are read with the
``binaryFile`` source, so Spark lists and splits the corpus; each task decodes
its files and isolates failures per file: a file that raises, or that yields
no page, becomes an error row instead of stopping the run.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGES_SCHEMA = "url string, page_no int, text string, error string"


def read_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    r = spark.read.format("binaryFile")
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.load(path)


def extract_pages(files: DataFrame, decoder: Callable[[bytes], list[str]]) -> DataFrame:
    """(url, page_no from 1, text, error) per decoded page; one error row per failing file."""
    def run(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    pages = list(decoder(bytes(content)))
                    if not pages:
                        out.append((path, None, None, "no pages"))
                    out.extend((path, i, text, None) for i, text in enumerate(pages, 1))
                except Exception as exc:  # a bad file is recorded, the others go on
                    out.append((path, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["url", "page_no", "text", "error"]).astype({"page_no": "Int32"})

    return files.select("path", "content").mapInPandas(run, PAGES_SCHEMA)


def pages_with_ids(pages: DataFrame) -> DataFrame:
    """Decoded pages in the layout of the bulletin page table, with a document id per file."""
    ok = pages.where(F.col("error").isNull())
    return ok.select(F.xxhash64("url").alias("doc_id"), "page_no", "url", "text")

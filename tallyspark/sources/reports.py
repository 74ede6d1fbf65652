"""Decode report files into pages: text and tables per page.

Report files are read as binary files and each is decoded on an executor by
a decoder function from bytes to pages; a page is ``(text, tables)`` where a
table is a list of rows of cell strings.  ``json_pages`` reads reports that
were already decoded to JSON; ``pdf_pages`` uses pdfplumber when it is
installed.
"""

from __future__ import annotations

import io
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

PAGE_SCHEMA = "src string, page_idx int, text string, tables array<array<array<string>>>, ingested_at timestamp"
Page = tuple[str | None, list[list[list[str | None]]] | None]
Decoder = Callable[[bytes], list[Page]]


def json_pages(data: bytes) -> list[Page]:
    """Pages from a JSON list of {"text": ..., "tables": [...]} objects."""
    return [(p.get("text"), p.get("tables")) for p in json.loads(data.decode("utf-8"))]


def pdf_pages(data: bytes) -> list[Page]:
    """Pages of a PDF with pdfplumber's text and table extraction."""
    try:
        import pdfplumber
    except ImportError as err:
        raise RuntimeError("pdf_pages needs the pdfplumber package on the executors") from err
    with pdfplumber.open(io.BytesIO(data)) as pdf:
        return [(page.extract_text(), page.extract_tables()) for page in pdf.pages]


def read_reports(spark: SparkSession, root: str, decoder: Decoder = pdf_pages, glob: str = "*.pdf") -> DataFrame:
    """Pages of every report file under ``root``; ``src`` is the path below ``root``."""
    prefix = root.rstrip("/") + "/"

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, modified, content in zip(batch["path"], batch["modificationTime"], batch["content"], strict=True):
                src = path.split(prefix, 1)[1] if prefix in path else path
                pages = decoder(bytes(content))
                if pages:
                    yield pd.DataFrame(
                        {
                            "src": src,
                            "page_idx": list(range(len(pages))),
                            "text": [p[0] for p in pages],
                            "tables": [p[1] for p in pages],
                            "ingested_at": modified,
                        }
                    )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return files.mapInPandas(decode, PAGE_SCHEMA)

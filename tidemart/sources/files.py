"""File drops and table sinks: CSV and JSON drops, spreadsheet workbooks, path keys, writes and exports."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.sources.schemas import GRID_ROWS


def read_csv_drop(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files with a header row; only the empty string is NULL, so text such as 'NA' stays text."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("nullValue", "").option("emptyValue", "")
            .option("mode", "PERMISSIVE").csv(path))


def read_json_drop(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Files each holding one JSON array of records; missing fields become NULL."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def with_path_key(df: DataFrame, pattern: str, name: str, group: int = 1) -> DataFrame:
    """Adds ``name`` taken from the source file path (for example the account folder of a drop)."""
    return df.withColumn(name, F.regexp_extract(F.col("_metadata.file_path"), pattern, group))


# Workbook cells. An .xlsx file is a zip of XML parts; the reader below turns
# the first (or every) worksheet into grid rows of text cells, the shape that
# hand-kept sheets and crawler exports are stored in.

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def workbook_rows(content: bytes, first_sheet_only: bool = True) -> list[tuple[str, int, list[str]]]:
    """(sheet name, 0-based row number, cell texts) for the rows of a workbook's sheets."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        out = []
        for sheet in book.find("m:sheets", _NS):
            target = targets[sheet.get(_REL)].lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            data = ElementTree.fromstring(z.read(part))
            for row in data.iter(f"{{{_NS['m']}}}row"):
                cells: dict[int, str] = {}
                for c in row.findall("m:c", _NS):
                    kind, v = c.get("t"), c.find("m:v", _NS)
                    if kind == "inlineStr":
                        text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                    elif v is None:
                        text = ""
                    elif kind == "s":
                        text = shared[int(v.text)]
                    else:
                        text = v.text or ""
                    cells[_column_index(c.get("r"))] = text
                width = max(cells) + 1 if cells else 0
                out.append((sheet.get("name"), int(row.get("r")) - 1, [cells.get(i, "") for i in range(width)]))
            if first_sheet_only:
                break
        return out


def read_workbook_drops(spark: SparkSession, path_glob: str, first_sheet_only: bool = True) -> DataFrame:
    """Every workbook matching ``path_glob`` as grid rows ``(file_path, sheet, row_no, cells)``.

    Files are read by Spark's binary file source and parsed one file at a
    time inside ``mapInPandas``, so parsing spreads over the cluster with the
    files; no file passes through the driver.
    """
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                for sheet, row_no, cells in workbook_rows(bytes(content), first_sheet_only):
                    rows.append((path, sheet, row_no, cells))
            yield pd.DataFrame(rows, columns=["file_path", "sheet", "row_no", "cells"])

    return files.mapInPandas(parse, GRID_ROWS)


def relative_paths(grid: DataFrame, root: str) -> DataFrame:
    """Grid rows with file paths made relative to the drop root (as the grid tables store them)."""
    prefix = root.rstrip("/") + "/"
    return grid.withColumn("file_path", F.regexp_replace("file_path", "^(file:)?" + re.escape(prefix), ""))


def full_refresh(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Plain append to the table at ``path``."""
    df.write.mode("append").parquet(path)


def export_report(tables: dict[str, DataFrame], root: str, labels: dict[str, str] | None = None) -> None:
    """Write named report tables as CSV with display headers; NULL is written as an empty cell."""
    labels = labels or {}
    for name, df in tables.items():
        renamed = df.withColumnsRenamed({c: labels[c] for c in df.columns if c in labels})
        text = renamed.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in renamed.columns])
        text.coalesce(1).write.mode("overwrite").option("header", True).option("nullValue", "").csv(f"{root}/{name}")

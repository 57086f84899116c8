"""File drops, workbooks, paging and sinks."""

from __future__ import annotations

import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.operators import relational
from tidemart.operators.aggregates import join_totals
from tidemart.sources import files, grids, paging


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_workbook(path: str, rows: list[list[str]], sheet: str = "Sheet1") -> None:
    """A minimal .xlsx with shared strings (contents made up for the test)."""
    strings = sorted({c for r in rows for c in r if c != ""})
    index = {s: i for i, s in enumerate(strings)}

    def col(i: int) -> str:
        return chr(65 + i)

    body = "".join(
        f'<row r="{n + 1}">' + "".join(
            f'<c r="{col(i)}{n + 1}" t="s"><v>{index[v]}</v></c>' for i, v in enumerate(r) if v != "") + "</row>"
        for n, r in enumerate(rows))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="{sheet}" sheetId="1" '
                                      f'r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")


def test_workbook_drops_become_grid_rows_and_exports(spark):
    root = fresh_dir()
    folder = f"{root}/drops/commission/3001/2024-06-01"
    os.makedirs(folder)
    # Made-up export: one order with a blank author name.
    write_workbook(f"{folder}/export.xlsx", [
        ["Order ID", "Author ID", "Author Name", "Estimated Income", "Order Created"],
        ["901", "77", "", "2.50", "2024-05-31 10:00:00"],
    ])
    grid = files.relative_paths(files.read_workbook_drops(spark, f"{root}/drops/*/*/*/*.xlsx"), root)
    rows = grid.orderBy("row_no").collect()
    assert [r.row_no for r in rows] == [0, 1] and rows[1].cells[0] == "901" and rows[1].cells[2] == ""
    e = grids.conform_exports(grid).first()
    assert (e.export_kind, e.o_id, e.account_id, e.author_name, str(e.amount)) == \
        ("commission", "901", "3001", None, "2.50000")


def test_fetch_pages_drains_every_cursor_and_fails_loudly(spark):
    schema = T.StructType([T.StructField("account", T.StringType()), T.StructField("n", T.IntegerType())])

    def fetch(request, cursor):
        page = cursor or 0
        records = [{"account": request["account"], "n": page * 10 + i} for i in range(2)]
        return records, (page + 1 if page < 2 else None)

    reqs = spark.createDataFrame([("a",), ("b",)], "account string")
    got = paging.fetch_pages(reqs, fetch, schema, partitions=2)
    assert got.count() == 12

    def broken(request, cursor):
        raise ValueError("throttled")

    with pytest.raises(Exception, match="page request failed"):
        paging.fetch_pages(reqs, broken, schema).collect()


def test_csv_and_json_drops_keep_text_and_nulls(spark):
    root = fresh_dir()
    with open(f"{root}/a.csv", "w") as f:
        f.write('id,name,note\n1,NA,"multi\nline"\n2,,x\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("note", T.StringType())])
    got = {r.id: (r.name, r.note) for r in files.read_csv_drop(spark, f"{root}/a.csv", schema).collect()}
    assert got == {1: ("NA", "multi\nline"), 2: (None, "x")}
    with open(f"{root}/b.json", "w") as f:
        json.dump([{"id": 1, "name": "x"}, {"id": 2}], f)
    got = {r.id: r.name for r in files.read_json_drop(spark, f"{root}/b.json", schema).collect()}
    assert got == {1: "x", 2: None}
    keyed = files.with_path_key(files.read_json_drop(spark, f"{root}/b.json", schema), r"/(run-[^/]+)/", "folder")
    assert keyed.first().folder.startswith("run-")


def test_export_report_writes_display_headers_and_blank_nulls(spark):
    root = fresh_dir()
    df = spark.createDataFrame([("A", None)], "anchor_name string, final_gmv decimal(20,5)")
    files.export_report({"summary": df}, root, {"anchor_name": "Anchor", "final_gmv": "Final GMV"})
    text = "".join(open(os.path.join(f"{root}/summary", p)).read() for p in os.listdir(f"{root}/summary")
                   if p.endswith(".csv"))
    assert text.splitlines() == ["Anchor,Final GMV", "A,"]


def test_relational_helpers(spark):
    df = spark.createDataFrame([("1", "-", float("nan")), ("x", "b", 1.0)], "a string, group string, d double")
    clean = relational.normalize_nulls(df)
    assert [tuple(r) for r in clean.collect()] == [("1", None, None), ("x", "b", 1.0)]
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("group_s", T.StringType()),
                           T.StructField("missing", T.IntegerType())])
    conformed = relational.conform(clean, {}, schema).collect()
    assert [tuple(r) for r in conformed] == [(1, None, None), (None, "b", None)]
    tiers = relational.classify([(F.col("a") == "1", "A"), (F.col("a").isNotNull(), "B")], "C")
    assert [r[0] for r in df.select(tiers).collect()] == ["A", "B"]
    pinned = relational.sort_pinned(spark.createDataFrame([("x", 1), ("total", 9), ("y", 5), ("z", 3)], "n string, v int"),
                                    "n", first=["z"], last=["total"], then=[F.col("v").desc()])
    assert [r.n for r in pinned.orderBy("position").collect()] == ["z", "y", "x", "total"]
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "y int")
    assert tuple(join_totals(a, b).first()) == (1, 2)

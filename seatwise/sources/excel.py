"""Cross-reference workbooks (``.xlsx``) decoded on the executors.

Workbooks are read as binary files and decoded inside ``mapInPandas`` with
the standard library (``zipfile`` and ``xml.etree``), so each task decodes
its own files and no workbook passes through the driver. Shared strings,
inline strings, plain values and sparse rows (cells left out) are handled.
The first row of each sheet names the columns; each later row becomes one
output row with ``source_file``, ``sheet_name`` and ``row_number``.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)([0-9]+)")

#: Columns of a cross-reference sheet.
CROSSREF_COLUMNS = ("position_id", "position_title", "department_id", "cost_center", "notes")


def column_index(letters: str) -> int:
    """0-based index of a spreadsheet column name (A=0, Z=25, AA=26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def decode_workbook(content: bytes) -> Iterator[tuple[str, int, dict[int, str]]]:
    """Yield ``(sheet name, row number, {column index: text})`` per row."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("p:Relationship", _NS):
                rels[rel.get("Id")] = rel.get("Target").lstrip("/").removeprefix("xl/")
        workbook = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in workbook.findall("m:sheets/m:sheet", _NS):
            target = rels.get(sheet.get(f"{{{_NS['r']}}}id"), "")
            member = f"xl/{target}"
            if member not in names:
                continue
            data = ET.fromstring(z.read(member))
            for row in data.findall("m:sheetData/m:row", _NS):
                cells: dict[int, str] = {}
                row_no = int(row.get("r")) if row.get("r") else None
                for i, c in enumerate(row.findall("m:c", _NS)):
                    ref = c.get("r")
                    m = _REF.match(ref) if ref else None
                    col = column_index(m.group(1)) if m else i
                    if row_no is None and m:
                        row_no = int(m.group(2))
                    kind = c.get("t")
                    if kind == "inlineStr":
                        is_el = c.find("m:is", _NS)
                        value = _text(is_el) if is_el is not None else None
                    else:
                        v = c.find("m:v", _NS)
                        value = v.text if v is not None else None
                        if kind == "s" and value is not None:
                            value = shared[int(value)]
                    cells[col] = value
                yield sheet.get("name"), row_no, cells


def decode_rows(content: bytes, columns: Sequence[str]) -> Iterator[tuple]:
    """Rows of every sheet as tuples ``(sheet, row number, *columns)``; the
    first row of a sheet is its header and maps names to positions."""
    header: dict[str, dict[str, int]] = {}
    for sheet, row_no, cells in decode_workbook(content):
        if sheet not in header:
            header[sheet] = {(v or "").strip(): k for k, v in cells.items()}
            continue
        pos = header[sheet]
        yield (sheet, row_no, *[cells.get(pos[c]) if c in pos else None for c in columns])


def read_workbooks(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] = CROSSREF_COLUMNS) -> DataFrame:
    """Decode the workbooks at ``paths`` (files, folders or globs) into rows."""
    schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("sheet_name", T.StringType()),
         T.StructField("row_number", T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )
    names = [f.name for f in schema.fields]
    cols = list(columns)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                for row in decode_rows(bytes(content), cols):
                    out.append((path, *row))
            yield pd.DataFrame(out, columns=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths)
    return files.select("path", "content").mapInPandas(decode, schema)


def relative_to(df: DataFrame, root: str, column: str = "source_file") -> DataFrame:
    """``column`` made relative to ``root`` (as the inbox listing names files)."""
    prefix = root.rstrip("/") + "/"
    c = F.regexp_replace(F.col(column), r"^file:", "")
    return df.withColumn(column, F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c))

"""Spreadsheet workbooks (``.xlsx``) read into cell grids on the executors.

A folder of delivered workbooks is scanned with Spark's ``binaryFile``
source; each task decodes the workbooks of its own files with
``mapInArrow`` and emits one row per sheet row: the file's path below the folder, the row's
position (from 0) and its cell texts, left to right, with empty cells null
and trailing empty cells cut. That is the layout of ``sheet_rows``, so the
header checks and typed-line jobs of :mod:`holdwise.sources.sheets` apply
unchanged once the file name is matched to its export.

Only the first worksheet is read. An ``.xlsx`` file is a zip archive of XML
parts; cell values come from the worksheet part, with shared strings and
inline strings resolved. A file that is not such an archive (for example a
binary ``.xls`` workbook) fails the job with a message naming the file.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

GRID_SCHEMA = "file_name string, row_ord bigint, cells array<string>"
_ARROW_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("row_ord", pa.int64()), ("cells", pa.list_(pa.string()))]
)
# Rows emitted per Arrow batch, so a large workbook streams out in pieces.
ROWS_PER_BATCH = 10_000
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


class UnreadableWorkbook(ValueError):
    """A delivered file that is not a readable ``.xlsx`` workbook."""


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text_of(element: ElementTree.Element) -> str:
    """All ``<t>`` texts under an element, joined (plain and rich text runs).

    Characters that XML can't hold are written as ``_x000D_`` and the like.
    """
    text = "".join(t.text or "" for t in element.iter(f"{MAIN_NS}t"))
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def _first_sheet_part(archive: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    first = workbook.find(f"{MAIN_NS}sheets/{MAIN_NS}sheet")
    if first is None:
        raise UnreadableWorkbook("workbook has no worksheet")
    rel_id = first.get(f"{DOC_REL_NS}id")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target", "")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise UnreadableWorkbook(f"worksheet relation {rel_id} not found")


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{MAIN_NS}si")]


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{MAIN_NS}is")
        return None if inline is None else _text_of(inline)
    value = cell.find(f"{MAIN_NS}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return value.text


def workbook_rows(name: str, content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """``(row_ord, cells)`` of the first worksheet of one ``.xlsx`` workbook."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile as exc:
        raise UnreadableWorkbook(f"{name}: not an .xlsx workbook ({exc})") from exc
    with archive:
        try:
            shared = _shared_strings(archive)
            part = _first_sheet_part(archive)
            row_ord = -1
            with archive.open(part) as sheet:
                for _, element in ElementTree.iterparse(sheet):
                    if element.tag != f"{MAIN_NS}row":
                        continue
                    cells: dict[int, str | None] = {}
                    for position, cell in enumerate(element.iter(f"{MAIN_NS}c")):
                        ref = _CELL_REF.match(cell.get("r", ""))
                        col = _column_index(ref.group(1)) if ref else position
                        text = _cell_text(cell, shared)
                        if text is not None and text != "":
                            cells[col] = text
                    # The row number is optional; without it the row follows the one before.
                    row_ord = int(element.get("r", row_ord + 2)) - 1
                    width = max(cells) + 1 if cells else 0
                    yield row_ord, [cells.get(i) for i in range(width)]
                    element.clear()
        except (KeyError, IndexError, ValueError, zipfile.BadZipFile, zlib.error, ElementTree.ParseError) as exc:
            raise UnreadableWorkbook(f"{name}: unreadable workbook ({exc})") from exc


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column("file_name").to_pylist()
        contents = batch.column("content").to_pylist()
        for name, content in zip(names, contents):
            yield from _grid_batches(name, workbook_rows(name, content))


def _grid_batches(name: str, rows: Iterator[tuple[int, list[str | None]]]) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, ROWS_PER_BATCH)):
        row_ords, cells = zip(*part)
        yield pa.record_batch([pa.array([name] * len(part)), pa.array(row_ords, pa.int64()), pa.array(cells, pa.list_(pa.string()))], schema=_ARROW_SCHEMA)


def _decode_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The grids of all files, and at the end of each a row without a number that says what was wrong with it."""
    schema = _ARROW_SCHEMA.append(pa.field("problem", pa.string()))
    for batch in batches:
        for name, content in zip(batch.column("file_name").to_pylist(), batch.column("content").to_pylist()):
            problem = None
            try:
                for rows in _grid_batches(name, workbook_rows(name, content)):
                    yield rows.append_column("problem", pa.nulls(len(rows), pa.string()))
            except UnreadableWorkbook as exc:
                problem = str(exc)
            yield pa.record_batch([[name], pa.array([None], pa.int64()), pa.array([None], pa.list_(pa.string())), pa.array([problem], pa.string())], schema=schema)


def _workbook_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """``file_name, content`` of every workbook file under the folder ``path``.

    ``file_name`` is the file's path below that folder, so files of one name
    in different subfolders stay apart.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString().rstrip("/") + "/"
    below = F.when(F.col("path").startswith(root), F.col("path").substr(len(root) + 1, 1 << 20))
    name = F.coalesce(below, F.substring_index("path", "/", -1))
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(name.alias("file_name"), "content")
    )


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xls*") -> DataFrame:
    """``file_name, row_ord, cells`` for every workbook under ``path``; an unreadable file fails the job by name."""
    return _workbook_files(spark, path, glob).mapInArrow(_decode, GRID_SCHEMA)


def scan_workbooks(spark: SparkSession, path: str, glob: str = "*.xls*") -> DataFrame:
    """As :func:`read_workbooks`, but an unreadable file is reported instead.

    Every file has one more row without ``row_ord``; its ``problem`` tells why the file can't be
    read, in which case its other rows, if any, are incomplete.
    """
    return _workbook_files(spark, path, glob).mapInArrow(_decode_each, f"{GRID_SCHEMA}, problem string")


def _listed(exports: DataFrame) -> DataFrame:
    """Each file name of the delivery log with its export, null if several exports share the name."""
    only = F.when(F.min("export_id") == F.max("export_id"), F.min("export_id"))
    return exports.groupBy("file_name").agg(only.alias("export_id"))


def workbook_sheet_rows(workbooks: DataFrame, exports: DataFrame) -> DataFrame:
    """Workbook grids as ``sheet_rows``: each file matched to its export by its delivered path.

    A file delivered twice matches once. Files that match no single export
    are left out here and listed by :func:`unmatched_workbooks`.
    """
    named = _listed(exports).where(F.col("export_id").isNotNull())
    return workbooks.join(named, "file_name").select("export_id", "row_ord", "cells")


def unmatched_workbooks(workbooks: DataFrame, exports: DataFrame) -> DataFrame:
    """``file_name, reason`` of workbooks that are ``unlisted`` in the delivery log or ``ambiguous`` there."""
    listed = _listed(exports).withColumn("reason", F.when(F.col("export_id").isNull(), "ambiguous").otherwise("matched"))
    files = workbooks.select("file_name").distinct().join(listed, "file_name", "left")
    return files.select("file_name", F.coalesce("reason", F.lit("unlisted")).alias("reason")).where("reason != 'matched'")

"""Decoding ``.xlsx`` workbooks on executors.

A workbook is a zip archive of XML parts: ``xl/workbook.xml`` names the sheets, ``xl/_rels`` maps them
to ``xl/worksheets/sheetN.xml``, and cell text is inline or in ``xl/sharedStrings.xml``. Each file is
decoded by the task that reads it (files are the unit of parallelism); nothing passes through the
Spark driver. Legacy ``.xls`` workbooks are not supported.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _sheet_paths(zf: zipfile.ZipFile) -> dict[str, str]:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
    out = {}
    for sheet in book.iter(f"{{{_NS['m']}}}sheet"):
        target = targets[sheet.get(f"{{{_NS['r']}}}id")]
        out[sheet.get("name")] = target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    return out


def _elements(zf: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """Elements named ``tag`` of an XML part, each gone from memory when the next is asked for."""
    wanted, parents = f"{{{_NS['m']}}}{tag}", []
    with zf.open(part) as stream:
        for event, element in ET.iterparse(stream, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == wanted:
                yield element
                parents[-1].remove(element)


def xlsx_rows(content: bytes, sheet: str) -> Iterator[tuple[int, list[str | None]]]:
    """``(row number, cell texts)`` of one sheet; empty cells are NULL. No sheet, no rows."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        paths = _sheet_paths(zf)
        if sheet not in paths:
            return
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text(si) for si in _elements(zf, "xl/sharedStrings.xml", "si")]
        for row in _elements(zf, paths[sheet], "row"):
            cells: dict[int, str | None] = {}
            for c in row.findall("m:c", _NS):
                ref = _CELL_REF.match(c.get("r", ""))
                col = _column_index(ref.group(1)) if ref else len(cells)
                kind = c.get("t")
                if kind == "inlineStr":
                    is_node = c.find("m:is", _NS)
                    value = _text(is_node) if is_node is not None else None
                else:
                    v = c.find("m:v", _NS)
                    value = v.text if v is not None else None
                    if kind == "s" and value is not None:
                        value = shared[int(value)]
                cells[col] = value if value != "" else None
            width = max(cells) + 1 if cells else 0
            yield int(row.get("r")), [cells.get(i) for i in range(width)]


def sheet_rows(path: str, content: bytes, sheet: str) -> Iterator[tuple[int, list[str | None]]]:
    """Rows of ``sheet`` in the ``.xlsx`` workbook at ``path``; a legacy ``.xls`` workbook fails."""
    if path.lower().endswith(".xls"):
        raise ValueError(f"{path}: only .xlsx workbooks can be read")
    return xlsx_rows(content, sheet)

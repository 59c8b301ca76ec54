"""Lines of spreadsheet workbooks (.xlsx) that lie in a table, one file per row."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree

#: A character that XML cannot hold is stored as its code, such as ``_x000D_``.
STORED_CODE = re.compile(r"_x([0-9A-Fa-f]{4})_")


class Cell(NamedTuple):
    """A cell's text as stored, and whether it is a number cell."""

    text: str
    is_number: bool


def joined_text(item: ElementTree.Element) -> str:
    """Text of a string item, which is one piece or several with their own formats."""
    pieces = item.findall("{*}t") or item.findall("{*}r/{*}t")
    return STORED_CODE.sub(lambda code: chr(int(code[1], 16)), "".join(piece.text or "" for piece in pieces))


def column_number(reference: str | None, before: int) -> int:
    """Column of a cell such as ``AB12``, from 1; a cell without a reference follows the one before it."""
    number = 0
    for letter in re.match(r"[A-Z]*", reference or "")[0]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number or before + 1


def sheet_rows(book: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[dict[int, Cell]]:
    """Filled cells of each line of a sheet by column, in sheet order."""
    with book.open(part) as stream:
        for _, row in ElementTree.iterparse(stream):
            if not row.tag.endswith("}row"):
                continue
            cells, column = {}, 0
            for cell in row.findall("{*}c"):
                column = column_number(cell.get("r"), column)
                kind, value, inline = cell.get("t", "n"), cell.find("{*}v"), cell.find("{*}is")
                if inline is not None:
                    cells[column] = Cell(joined_text(inline), False)
                elif value is not None and value.text is not None:
                    text = shared[int(value.text)] if kind == "s" else value.text
                    if kind == "b":
                        text = "TRUE" if text == "1" else "FALSE"
                    cells[column] = Cell(text, kind == "n")
            row.clear()
            yield cells


def first_sheet(content: bytes) -> Iterator[dict[str, Cell]]:
    """Lines of the sheet that the workbook lists first, as cells by column name.

    The sheet's first line names the columns; of equal names the first counts. Empty cells are left out.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        links = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        parts = {link.get("Id"): posixpath.join("/xl", link.get("Target")).lstrip("/") for link in links}
        texts = next((parts[link.get("Id")] for link in links if link.get("Type").endswith("/sharedStrings")), None)
        shared = [joined_text(item) for item in ElementTree.fromstring(book.read(texts))] if texts else []
        sheet = ElementTree.fromstring(book.read("xl/workbook.xml")).find("{*}sheets/{*}sheet")
        part = next(parts[value] for name, value in sheet.attrib.items() if name.endswith("}id"))
        lines = sheet_rows(book, part, shared)
        names: dict[str, int] = {}
        for column, cell in next(lines, {}).items():
            names.setdefault(cell.text, column)
        for cells in lines:
            yield {name: cells[column] for name, column in names.items() if column in cells}

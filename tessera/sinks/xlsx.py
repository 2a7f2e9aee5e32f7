"""Single-sheet XLSX workbooks written on the executors.

Each (tenant, part) becomes one workbook with one sheet named ``Sheet``. The
rows of a part arrive in one task, sorted, and are streamed into the zip
entry of the sheet in chunks, so a task holds one chunk of XML at a time,
never a whole sheet. A workbook is written under a temporary name and
renamed when complete, so a retried task replaces it whole and a reader
never sees a partial file. The output folder must be shared storage that
every executor mounts.

Cells are inline strings, except Number-tagged texts that are finite once
commas and spaces are removed, which are stored as numbers. Characters XML
cannot carry are written with the ``_xHHHH_`` escape of the format.
"""

from __future__ import annotations

import math
import os
import re
import uuid
import zipfile
from xml.sax.saxutils import escape as _xml_escape

# Sheet limits: rows per sheet (one is the header), columns, characters per cell.
MAX_SHEET_ROWS = 1_048_576
MAX_DATA_ROWS = MAX_SHEET_ROWS - 1
MAX_COLUMNS = 16_384
MAX_CELL_CHARS = 32_767

SHEET_NAME = "Sheet"
SHEET_PATH = "xl/worksheets/sheet1.xml"

# Fixed parts of the package; together with the sheet they form a workbook.
CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '</Types>')
ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/>'
    '</Relationships>')
WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    f'<sheets><sheet name="{SHEET_NAME}" sheetId="1" r:id="rId1"/></sheets>'
    '</workbook>')
WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/>'
    '</Relationships>')
SHEET_HEAD = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
SHEET_TAIL = '</sheetData></worksheet>'

# Text that already looks like an escape must itself be escaped.
_LOOKS_ESCAPED = re.compile(r"_(?=x[0-9A-Fa-f]{4}_)")
# Characters XML 1.0 cannot carry (and carriage return, which parsers fold).
_UNSAFE = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CHUNK_CHARS = 1 << 20


def encode_text(text: str) -> str:
    """Text as XML element content of a shared or inline string."""
    text = _LOOKS_ESCAPED.sub("_x005F_", text)
    text = _UNSAFE.sub(lambda m: "_x%04X_" % ord(m.group()), text)
    return _xml_escape(text).replace("\r", "&#13;")


def decode_text(text: str) -> str:
    """Inverse of the ``_xHHHH_`` escape, for reading a sheet back."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def numeric_value(text: str) -> str | None:
    """The number to store for a Number-tagged text, or None to keep text."""
    cleaned = "".join(ch for ch in text if ch not in ", \t\n\x0b\f\r")
    try:
        value = float(cleaned)
    except ValueError:
        return None
    return cleaned if math.isfinite(value) else None


def column_letters(index: int) -> str:
    """Spreadsheet column name of a 1-based column index (1 -> A, 27 -> AA)."""
    letters = ""
    while index > 0:
        index, rem = divmod(index - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


def row_xml(row: int, texts, types) -> str:
    """One ``<row>`` of the sheet."""
    cells = []
    for j, text in enumerate(texts, start=1):
        ref = f"{column_letters(j)}{row}"
        text = "" if text is None else text
        number = numeric_value(text) if types[j - 1] == "Number" else None
        if number is not None:
            cells.append(f'<c r="{ref}"><v>{number}</v></c>')
        else:
            cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">'
                         f'{encode_text(text)}</t></is></c>')
    return f'<row r="{row}">{"".join(cells)}</row>'


class WorkbookWriter:
    """Streams one workbook to ``<folder>/<file_name>`` via a temporary file."""

    def __init__(self, folder: str, file_name: str):
        os.makedirs(folder, exist_ok=True)
        self.final = os.path.join(folder, file_name)
        self.tmp = os.path.join(folder, f".{file_name}.{uuid.uuid4().hex}.tmp")
        self.zip = zipfile.ZipFile(self.tmp, "w", compression=zipfile.ZIP_DEFLATED)
        self.zip.writestr("[Content_Types].xml", CONTENT_TYPES)
        self.zip.writestr("_rels/.rels", ROOT_RELS)
        self.zip.writestr("xl/workbook.xml", WORKBOOK)
        self.zip.writestr("xl/_rels/workbook.xml.rels", WORKBOOK_RELS)
        self.sheet = self.zip.open(SHEET_PATH, "w", force_zip64=True)
        self.buffer: list[str] = [SHEET_HEAD]
        self.buffered = len(SHEET_HEAD)
        self.rows = 0
        self.columns = 0

    def add_row(self, row: int, texts, types) -> None:
        """Append sheet row ``row``; XML is flushed to the zip in chunks."""
        xml = row_xml(row, texts, types)
        self.buffer.append(xml)
        self.buffered += len(xml)
        self.rows += 1
        self.columns = max(self.columns, len(texts))
        if self.buffered >= _CHUNK_CHARS:
            self._flush()

    def _flush(self) -> None:
        self.sheet.write("".join(self.buffer).encode("utf-8"))
        self.buffer, self.buffered = [], 0

    def close(self) -> tuple[int, int]:
        """Finish the file and move it into place; returns (rows, columns)."""
        self.buffer.append(SHEET_TAIL)
        self._flush()
        self.sheet.close()
        self.zip.close()
        os.replace(self.tmp, self.final)
        return self.rows, self.columns


def read_sheet(path: str) -> list[list[str]]:
    """Read a workbook's sheet back as rows of texts (numbers as stored)."""
    import xml.etree.ElementTree as ET
    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
    with zipfile.ZipFile(path) as zf:
        root = ET.fromstring(zf.read(SHEET_PATH))
    rows = []
    for row in root.iter(f"{{{ns['m']}}}row"):
        texts = []
        for cell in row.findall("m:c", ns):
            if cell.get("t") == "inlineStr":
                texts.append(decode_text("".join(t.text or "" for t in cell.iter(f"{{{ns['m']}}}t"))))
            else:
                v = cell.find("m:v", ns)
                texts.append("" if v is None else (v.text or ""))
        rows.append(texts)
    return rows


def write_parts(batches, folder: str):
    """``mapInArrow`` body: rows sorted by (tenant, part, row) in, one
    artifact row per finished workbook out."""
    import pyarrow as pa

    schema = pa.schema([("tenant", pa.string()), ("part", pa.int32()),
                        ("file_name", pa.string()), ("n_rows", pa.int64()),
                        ("n_cols", pa.int32())])
    current = None
    writer = None
    done = []

    def finish():
        rows, cols = writer.close()
        done.append({"tenant": current[0], "part": current[1], "file_name": current[2],
                     "n_rows": rows - 1, "n_cols": cols})

    for batch in batches:
        cols = batch.to_pydict()
        for i in range(batch.num_rows):
            key = (cols["tenant"][i], cols["part"][i], cols["file_name"][i])
            if key != current:
                if writer is not None:
                    finish()
                current = key
                writer = WorkbookWriter(folder, key[2])
            writer.add_row(cols["sheet_row"][i], cols["texts"][i], cols["types"][i])
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=schema)
            done = []
    if writer is not None:
        finish()
    if done:
        yield pa.RecordBatch.from_pylist(done, schema=schema)

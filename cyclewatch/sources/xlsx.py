"""Read and write the zip archive of a single xlsx file, streaming row by row."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from xml.etree import ElementTree
from xml.sax.saxutils import quoteattr

# Number formats for report cells, and the style indexes that reference them.
_NUMBER_FORMATS = ("[$$-409]#,##0.00", "0.00%")
PLAIN_STYLE, DOLLAR_STYLE, PERCENT_STYLE = range(3)

# The default column width is too narrow for a formatted amount.
_SHEET_FORMAT_XML = '<sheetFormatPr defaultColWidth="18" defaultRowHeight="15"/>'

# Office Open XML namespaces and content types.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Characters that are invalid in XML are escaped as _xHHHH_ in cell text.
_ESCAPED_CHAR_PATTERN = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")

_CHUNK_BYTES = 2**16

Rows = Iterator[tuple[int, dict[str, str]]]


def read_sheets(content: bytes) -> Iterator[tuple[str, Rows]]:
    """Yield each sheet's name and its non-empty rows as ``(row number, {column letter: text})`` pairs."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_path = dict(_read_relationships(archive, "").values()).get(
        "officeDocument", "xl/workbook.xml"
    )
    rels = _read_relationships(archive, workbook_path)
    strings_path = dict(rels.values()).get("sharedStrings", "xl/sharedStrings.xml")
    has_strings = strings_path in archive.namelist()
    shared_strings = (
        [_rich_text(item) for item in _iter_children(archive, strings_path, "*")]
        if has_strings
        else []
    )
    for sheet in _iter_children(archive, workbook_path, "*/{*}sheets"):
        (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
        yield sheet.attrib["name"], _iter_rows(archive, rels[rel_id][1], shared_strings)


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each of a part's relationship ids to its type and target archive member."""
    folder, name = posixpath.split(part)
    member = posixpath.join(folder, "_rels", f"{name}.rels")
    rels = _iter_children(archive, member, "*") if member in archive.namelist() else ()
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/"),
        )
        for rel in rels
    }


def _iter_children(
    archive: zipfile.ZipFile, member: str, path: str
) -> Iterator[ElementTree.Element]:
    """Yield the children of the element at ``path``, parsing the member in chunks to bound memory use."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(member) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            if (parent := document.find(path)) is not None:
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{path}/*")


def _iter_rows(
    archive: zipfile.ZipFile, member: str, shared_strings: list[str]
) -> Rows:
    row_no = 0
    for row in _iter_children(archive, member, "*/{*}sheetData"):
        row_no = int(row.get("r", row_no + 1))
        value_tag = row.tag.removesuffix("row") + "v"
        cells, column = {}, ""
        for cell in row:
            column = cell.get("r", "").rstrip("0123456789") or next_column(column)
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(value_tag)
            if text := (
                raw_value
                if cell_type == "n"
                else _cell_text(cell, cell_type, raw_value, shared_strings)
            ):
                cells[column] = text
        if cells:
            yield row_no, cells


def _cell_text(
    cell: ElementTree.Element,
    cell_type: str,
    raw_value: str | None,
    shared_strings: list[str],
) -> str | None:
    if cell_type == "inlineStr":
        return "".join(_rich_text(item) for item in cell if item.tag.endswith("}is"))
    if cell_type == "e" or not raw_value:
        return None
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return shared_strings[int(raw_value)] if cell_type == "s" else _unescape(raw_value)


def _rich_text(item: ElementTree.Element) -> str:
    """Concatenate rich text runs, skipping phonetic hints."""
    runs = (run for run in item if not run.tag.endswith("}rPh"))
    return _unescape(
        "".join(
            node.text or ""
            for run in runs
            for node in run.iter()
            if node.tag.endswith("}t")
        )
    )


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def next_column(column: str) -> str:
    """Return the next column letter, e.g. 'A' after '' and 'AA' after 'Z'."""
    if not column:
        return "A"
    return (
        next_column(column[:-1]) + "A"
        if column[-1] == "Z"
        else column[:-1] + chr(ord(column[-1]) + 1)
    )


def pack_workbook(sheets: Iterable[tuple[str, Iterable[str]]]) -> bytes:
    """Build an xlsx archive from ``(sheet name, row XML strings)`` pairs."""
    buffer, sheet_names = io.BytesIO(), []
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, rows in sheets:
            sheet_names.append(name)
            xml = chain(
                [f'<worksheet xmlns="{_MAIN_NS}">{_SHEET_FORMAT_XML}<sheetData>'],
                rows,
                ["</sheetData></worksheet>"],
            )
            _add_member(archive, f"xl/worksheets/sheet{len(sheet_names)}.xml", xml)
        for member, xml in _build_package_parts(sheet_names).items():
            _add_member(archive, member, [xml])
    return buffer.getvalue()


def _add_member(archive: zipfile.ZipFile, member: str, xml: Iterable[str]) -> None:
    with io.TextIOWrapper(
        archive.open(member, "w"), encoding="utf-8", newline=""
    ) as part:
        part.write('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n')
        part.writelines(xml)


def _build_package_parts(sheet_names: Sequence[str]) -> dict[str, str]:
    """Build the content types, relationships, workbook and styles XML, keyed by archive member."""
    numbered_sheets = list(enumerate(sheet_names, start=1))
    rel_targets = [
        ("worksheet", f"worksheets/sheet{n}.xml") for n, _ in numbered_sheets
    ] + [("styles", "styles.xml")]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in numbered_sheets
    )
    overrides_xml = "".join(
        f'<Override PartName="/xl/{member}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for part_type, member in [("sheet.main", "workbook.xml"), *rel_targets]
    )
    custom_formats = dict(enumerate(_NUMBER_FORMATS, start=164))
    formats_xml = "".join(
        f'<numFmt numFmtId="{n}" formatCode={quoteattr(code)}/>'
        for n, code in custom_formats.items()
    )
    styles_xml = "".join(
        f'<xf numFmtId="{n}" xfId="0" applyNumberFormat="1"/>'
        for n in [0, *custom_formats]
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="xml" ContentType="application/xml"/>'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f"{overrides_xml}</Types>"
        ),
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _relationships_xml(rel_targets),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/styles.xml": (
            f'<styleSheet xmlns="{_MAIN_NS}"><numFmts>{formats_xml}</numFmts><fonts><font/></fonts>'
            '<fills><fill><patternFill patternType="none"/></fill></fills><borders><border/></borders>'
            f"<cellStyleXfs><xf/></cellStyleXfs><cellXfs>{styles_xml}</cellXfs></styleSheet>"
        ),
    }


def _relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    rels_xml = "".join(
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{member}"/>'
        for n, (rel_type, member) in enumerate(targets, start=1)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{rels_xml}</Relationships>'
    )

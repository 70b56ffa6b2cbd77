"""A small workbook of synthetic shipments, with the same structure as a file saved by Excel."""

from __future__ import annotations

import io
import zipfile

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

_SHARED_STRINGS_XML = """
    <si><t>shipment_id</t></si><si><t>order_id</t></si><si><t>shipped_date</t></si>
    <si><t>shipment_status</t></si><si><t>remark</t></si>
    <si><r><t>IN_</t></r><r><t>TRANSIT</t></r><rPh><t>ignored</t></rPh></si>"""

_STYLES_XML = """
    <numFmts>
        <numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>
        <numFmt numFmtId="165" formatCode="[Red]0.00 &quot;days&quot;"/>
    </numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""

_FIRST_SHEET_XML = """
    <row r="1">
        <c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>
        <c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>4</v></c>
    </row>
    <row r="2">
        <c t="inlineStr"><is><t>SH1</t></is></c><c t="str"><f>"O"&amp;1</f><v>O1</v></c>
        <c s="1"><v>45658</v></c><c t="s"><v>5</v></c>
    </row>
    <row r="3"><c r="A3" s="1"/></row>
    <row r="5">
        <c r="A5"><v>17</v></c><c r="B5" s="3"><v>0.30000000000000004</v></c>
        <c r="C5" s="2"><v>45658.75</v></c><c r="E5" t="inlineStr"><is><t>wet,&#10;"torn"</t></is></c>
    </row>"""

_SECOND_SHEET_XML = """
    <row><c t="s"><v>1</v></c><c t="s"><v>0</v></c><c t="s"><v>3</v></c><c t="s"><v>2</v></c></row>
    <row><c t="str"><v>O1</v></c><c><v>9007199254740993</v></c><c t="s"><v>5</v></c><c s="1"><v>45659</v></c></row>"""

_HEADER = "shipment_id,order_id,shipped_date,shipment_status,remark"

# (line number, header, text) for each data line.
EXPECTED_LINES = [
    (2, _HEADER, "SH1,O1,2025-01-01,IN_TRANSIT,"),
    (5, _HEADER, '17,0.30000000000000004,2025-01-01 18:00:00,,"wet,\n""torn"""'),
    (
        7,
        "order_id,shipment_id,shipment_status,shipped_date",
        "O1,9007199254740993,IN_TRANSIT,2025-01-02",
    ),
]


def build_workbook(use_1904_epoch: bool = False) -> bytes:
    parts = {
        "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">
            <workbookPr date1904="{int(use_1904_epoch)}"/>
            <sheets><sheet name="Today" r:id="rId7"/><sheet name="Old" r:id="rId1"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": """<Relationships>
            <Relationship Id="rId1" Target="worksheets/sheet1.xml"/>
            <Relationship Id="rId7" Target="/xl/worksheets/sheet2.xml"/></Relationships>""",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{_SHARED_STRINGS_XML}</sst>",
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{_STYLES_XML}</styleSheet>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{_SECOND_SHEET_XML}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{_FIRST_SHEET_XML}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()

"""Row numbering, the workbook codec and workbook folders as sources and sinks."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from roadscope.operators.numbering import number_rows

from .conftest import rows_of


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_numbering_is_dense_whatever_the_partitioning(spark, parts):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("row_id"), (F.col("id") % 3).alias("k"))
    df = df.repartition(parts)
    got = sorted((r.row_id, r.row_no) for r in number_rows(df, "row_id", num_partitions=parts).collect())
    assert [n for _, n in got] == list(range(1, 5001))
    per_key = number_rows(df.withColumn("k", F.when(F.col("k") == 0, "hot").otherwise("cold")), "row_id", ("k",))
    for key in ("hot", "cold"):
        rows = sorted((r.row_id, r.row_no) for r in per_key.where(F.col("k") == key).collect())
        assert [n for _, n in rows] == list(range(1, len(rows) + 1))


def _handwritten_workbook() -> bytes:
    """A workbook written by hand: shared strings, gaps, an error, a formula, two sheets."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    prel = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
    sheet_type = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"
    files = {
        "[Content_Types].xml": '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": f'<workbook {ns} {rns}><sheets><sheet name="Jalan" sheetId="7" r:id="rId9"/>'
        '<sheet name="Catatan" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships {prel}>'
        f'<Relationship Id="rId1" Type="{sheet_type}" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId9" Type="{sheet_type}" Target="/xl/worksheets/data.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst {ns}><si><t>KABUPATEN</t></si><si><t>DESA</t></si>'
        '<si><r><t>BAIK </t></r><r><t>(meter)</t></r></si><si><t>ALPHA</t></si></sst>',
        "xl/worksheets/data.xml": f'<worksheet {ns}><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="C2"><f>1+1</f><v>2</v></c></row>'
        '<row r="4"><c r="B4" t="inlineStr"><is><t>OAK</t></is></c><c r="C4" t="e"><v>#VALUE!</v></c></row>'
        "</sheetData></worksheet>",
        "xl/worksheets/sheet1.xml": f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>9</v></c></row>'
        "</sheetData></worksheet>",
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)
    return buf.getvalue()

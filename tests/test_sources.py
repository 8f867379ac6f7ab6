"""Export archives and budget files built by the test, read back by the file sources.

All file contents here are made up for the test.
"""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

import pytest

from tenderlake.sources.budget_csv import scan_budget_csv
from tenderlake.sources.workbooks import scan_export_workbooks
from tenderlake.sources.workbooks import extract_workbooks, scan_xlsx_lines

HEADERS = ["Numero Adquisición", "Tipo Adquisición", "", "Nombre Adquisición", "Descripción", "Organismo",
           "Región Compradora", "", "Fecha Publicación", "Fecha Cierre", "Descripción del producto/servicio",
           "Código ONU", "Unidad de Medida", "Cantidad"]
NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def letters(i):
    out = ""
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def workbook(rows, shared=False):
    """A minimal workbook; rows are (row number, {column index: text}); text cells inline or shared."""
    strings = []
    body = []
    for r, cells in rows:
        cs = []
        for c, v in sorted(cells.items()):
            ref = f"{letters(c)}{r}"
            if isinstance(v, (int, float)):
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif shared:
                strings.append(v)
                cs.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cs.append(f'<c r="{ref}" t="inlineStr"><is><r><t>{v[:2]}</t></r><r><t>{v[2:]}</t></r></is></c>')
        body.append(f'<row r="{r}">{"".join(cs)}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="A" sheetId="1" r:id="rId3"/><sheet name="B" sheetId="2" r:id="rId4"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId4" Target="worksheets/other.xml"/><Relationship Id="rId3" Target="worksheets/first.xml"/></Relationships>')
        z.writestr("xl/worksheets/first.xml", f'<worksheet {NS}><sheetData>{"".join(body)}</sheetData></worksheet>')
        z.writestr("xl/worksheets/other.xml", f'<worksheet {NS}><sheetData></sheetData></worksheet>')
        if shared:
            z.writestr("xl/sharedStrings.xml", f'<sst {NS}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    return buf.getvalue()


def header_row():
    return (8, {2 + i: h for i, h in enumerate(HEADERS) if h})


def archive(path, members):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        for name, data in members:
            z.writestr(name, data)


def test_workbooks_bind_by_header_and_keep_text(spark):
    root = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    rows = [(1, {2: "Listado"}), header_row(),
            (9, {2: "1-1-LE26", 5: "Compra", 10: "2026-03-01", 11: 46082.5, 15: 12}),
            (10, {2: "NA", 5: "N/A", 13: "x"}),
            (12, {2: "2-1-LP26", 12: "Papel"})]
    archive(f"{root}/feed=a/run_date=2026-03-02/e1.zip",
            [("notes.txt", b"x"), ("first.xlsx", workbook(rows, shared=True)), ("second.xlsx", workbook([header_row()]))])
    archive(f"{root}/feed=a/run_date=2026-03-03/e2.zip", [("only.xlsx", workbook(rows[:3]))])
    got = {(r["source_file"], r["row_ord"]): r for r in scan_export_workbooks(spark, root).collect()}
    assert sorted(got) == [("feed=a/run_date=2026-03-02/e1.zip", 9), ("feed=a/run_date=2026-03-02/e1.zip", 10),
                           ("feed=a/run_date=2026-03-02/e1.zip", 12), ("feed=a/run_date=2026-03-03/e2.zip", 9)]
    first = got[("feed=a/run_date=2026-03-02/e1.zip", 9)]
    assert (first["id"], first["name"], first["publishDate"], first["qty"], first["desc"]) == ("1-1-LE26", "Compra", "2026-03-01", "12", None)
    assert first["closeDate"] == "2026-03-01 12:00:00"
    assert got[("feed=a/run_date=2026-03-02/e1.zip", 10)]["id"] is None
    assert got[("feed=a/run_date=2026-03-02/e1.zip", 10)]["name"] is None
    assert got[("feed=a/run_date=2026-03-02/e1.zip", 12)]["unit"] is None
    assert got[("feed=a/run_date=2026-03-02/e1.zip", 12)]["desc"] == "Papel"
    inline = got[("feed=a/run_date=2026-03-03/e2.zip", 9)]
    assert inline["name"] == "Compra"


def test_archive_without_workbook_fails_naming_it(spark):
    root = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    archive(f"{root}/bad/empty.zip", [("readme.txt", b"nothing here")])
    with pytest.raises(Exception, match="empty.zip"):
        scan_export_workbooks(spark, root).collect()


def write(path, text, bom=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(("﻿" if bom else "") + text)


def test_budget_files_by_header_name(spark):
    root = tempfile.mkdtemp(prefix="budgets-", dir="/tmp")
    write(f"{root}/r1/b.csv", 'IDLicitacion;Moneda;MontoLicitacion;Estado\r\n1-1-LE26;CLP;1.500;"Cerrada; ""final"""\r\n'
          '2-1-LE26;;"12\n5";x\r\nNA;USD;N/A;y\r\n')
    write(f"{root}/r2/b.csv", 'Extra;MontoLicitacion;IDLicitacion;Moneda\n"a;b";10;3-1-LP26;UF\n', bom=True)
    got = sorted(tuple(r) for r in scan_budget_csv(spark, root).collect())
    assert got == [("r1/b.csv", 1, "1-1-LE26", "CLP", "1.500"), ("r1/b.csv", 2, "2-1-LE26", None, "12\n5"),
                   ("r1/b.csv", 3, None, "USD", None), ("r2/b.csv", 1, "3-1-LP26", "UF", "10")]


def test_budget_file_missing_header_fails(spark):
    root = tempfile.mkdtemp(prefix="budgets-", dir="/tmp")
    write(f"{root}/r1/b.csv", "IDLicitacion;Moneda\n1;CLP\n")
    with pytest.raises(Exception, match="MontoLicitacion"):
        scan_budget_csv(spark, root).collect()


def test_two_step_scan_equals_fused_scan(spark):
    root = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    rows = [header_row(), (9, {2: "1-1-LE26", 5: "Compra", 10: "2026-03-01"}), (10, {2: "2-1-LP26", 12: "Papel"})]
    archive(f"{root}/r1/e1.zip", [("a.txt", b"x"), ("one.xlsx", workbook(rows)), ("two.xlsx", workbook(rows[:1]))])
    archive(f"{root}/r2/e2.zip", [("only.xlsx", workbook(rows, shared=True))])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    members = extract_workbooks(files, root)
    assert sorted((r["path"], r["member"]) for r in members.select("path", "member").collect()) == [
        ("r1/e1.zip", "one.xlsx"), ("r2/e2.zip", "only.xlsx")]
    two_step = scan_xlsx_lines(members)
    fused = scan_export_workbooks(spark, root)
    assert sorted(map(tuple, two_step.collect())) == sorted(map(tuple, fused.collect()))

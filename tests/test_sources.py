import os
import tempfile
from cyclescope.sources.html import table_rows

# Made-up pages for the test.
PAGE = """<html><body>
<div class="tablet"><table><tr><th>decoy</th></tr><tr><td>x</td></tr></table></div>
<table class="table summary"><tr><th>Series</th><td>S</td></tr></table>
<table class="striped table">
<tr><th>DATE</th><th>VALUE</th></tr>
<tr><td> 2020-01-01 </td><td>
  1.5
</td></tr>
<tr><th>2020-02-01</th><td>&amp;2</td></tr>
<tr><td colspan="2">note only</td></tr>
<tr><td></td><td>3</td></tr>
</table><br></body></html>"""


def test_second_class_table_rows():
    rows = table_rows(PAGE)
    assert rows[0] == (1, ["DATE", "VALUE"], ["2020-01-01", "1.5"])
    assert rows[1][2] == ["2020-02-01", "&2"]
    assert rows[2][2] == ["note only"] and rows[3][2] == ["", "3"]


def test_pages_with_too_few_tables_give_nothing():
    assert table_rows('<table class="table"><tr><th>A</th></tr></table>') == []
    assert table_rows("") == [] and table_rows("<p>no tables</p>") == []


def test_html_series_extract_reports_bad_rows(spark):
    from cyclescope.plans.web import observation_rows
    from cyclescope.sources.html import html_table_rows

    pages = spark.createDataFrame([(1, PAGE), (2, "<p>none</p>")], "page_id bigint, html string")
    cleaned = observation_rows(html_table_rows(pages))
    assert [(r.row_idx, str(r.date), r.value) for r in cleaned.rows.collect()] == [(1, "2020-01-01", 1.5)]
    assert {r.row_idx: r.reason for r in cleaned.rejects.collect()} == {2: "non-numeric value"}


def _write_xlsx(path, sheets):
    """A minimal workbook with inline strings, numbers and a date-styled cell."""
    import zipfile

    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
            + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>'
                             for i in range(len(sheets))) + "</Relationships>")
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{ns}"><cellXfs count="2"><xf numFmtId="0"/>'
                                    '<xf numFmtId="14"/></cellXfs></styleSheet>')
        for i, rows in enumerate(sheets.values()):
            body = "".join(f'<row r="{r}">{cells}</row>' for r, cells in rows)
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f'<worksheet xmlns="{ns}"><sheetData>{body}'
                       "</sheetData></worksheet>")


def test_workbook_rows_keep_blank_rows_and_dates(spark):
    from cyclescope.sources.workbook import workbook_rows

    folder = tempfile.mkdtemp()
    _write_xlsx(os.path.join(folder, "market_balance_a.xlsx"), {
        "Sheet 1": [(1, '<c r="A1" s="1"><v>45716</v></c><c r="B1" t="inlineStr"><is><t>Buyers</t></is></c>'
                       '<c r="C1"><v>3696</v></c>'),
                    (3, '<c r="D3"><v>-1.25</v></c>')],
        "Notes": [(1, '<c r="A1" t="inlineStr"><is><t>text</t></is></c>')],
    })
    grid = workbook_rows(spark, os.path.join(folder, "*.xlsx"), sheet="Sheet 1")
    rows = sorted((r.row_idx, list(r.cells)) for r in grid.collect())
    assert rows == [(0, ["2025-02-28 00:00:00", "Buyers", "3696", None]),
                    (1, [None, None, None, None]),
                    (2, [None, None, None, "-1.25"])]


def test_pages_reach_a_task_few_at_a_time(spark, monkeypatch):
    import pandas as pd

    from cyclescope.sources import html

    def sizes(css_class, index):
        def run(batches):
            for pdf in batches:
                yield pd.DataFrame({"page_id": [0], "row_idx": [len(pdf)], "headers": [[]], "cells": [[]]})
        return run

    pages = spark.range(400, numPartitions=1).selectExpr("id AS page_id", "repeat('x', 100000) AS html")
    monkeypatch.setattr(html, "_extract", sizes)
    got = [r.row_idx for r in html.html_table_rows(pages).collect()]
    assert sum(got) == 400 and max(got) * 100_000 <= 2 * html.BATCH_BYTES


def test_table_rows_are_handed_back_in_parts():
    import pandas as pd

    from cyclescope.sources import html

    page = "<p class=table></p><table class=table><tr><th>a</th></tr>" + "<tr><td>1</td></tr>" * 7000 + "</table>"
    parts = list(html._extract("table", 1)(iter([pd.DataFrame({"page_id": [1, 2, 3], "html": [page, None, page]})])))
    assert [len(p) for p in parts] == [html.BATCH_ROWS, 14_000 - html.BATCH_ROWS]
    assert pd.concat(parts)["row_idx"].tolist() == [*range(1, 7001)] * 2

"""Which lines of a post dump count as one element, and where the others go."""

import pytest

from velotags.plans import reports
from velotags.plans.loads import read_post_quarantine
from velotags.sources.posts import classify_post_lines

# Invented lines; the second half is deliberately corrupted.
GOOD = [
    '  <row Id="1" />', '<row Id="1"/>\t', "<row Id='1' Title='a > b' />", '<row Id="1"></row>', '<row Id="1" Body="' + "x y " * 50_000 + '" />',
    '<row Id="1"><note>x</note></row>', '<row Id="1"><!-- a comment --></row>', '<row Id="1">text <b>and</b> more</row>', '<row Id="1"><row Id="2" /></row>',
]
BAD = [
    '<row Id="1" /><row Id="2" />', '<row Id="1" /></posts>', '<row Id="1" /> junk >', '<row Id="1" Body="cut', '<row Id="1" junk />',
    '<row Id="1" /><note>x</note>', '<row Id="1" /></dump-line><dump-line>', '<row Id="1" Id="2" />',
]


@pytest.mark.parametrize(("lines", "expected"), [(GOOD, True), (BAD, False)])
def test_single_elements(spark, lines, expected):
    rows = spark.createDataFrame([("p.xml", i, x) for i, x in enumerate(lines)], "file STRING, line_no LONG, value STRING")
    assert {r.malformed for r in classify_post_lines(rows).collect()} == {not expected}


def test_the_yearly_report_keeps_malformed_rows_aside(spark, tmp_path):
    day = 'CreationDate="2015-01-01T00:00:00.000"'
    posts = [f'<row Id="{i}" {day} Tags="&lt;java&gt;" />' for i in range(3)] + BAD
    rows = [("p.xml", i, v) for i, v in enumerate(posts)]
    spark.createDataFrame(rows, "file STRING, line_no LONG, value STRING").write.parquet(str(tmp_path / "post_lines.parquet"))
    names = [("l.csv", 0, "name,link"), ("l.csv", 1, "Java,x"), ("l.csv", 2, "C,x"), ("l.csv", 3, "Java,y")]
    spark.createDataFrame(names, "file STRING, line_no LONG, value STRING").write.parquet(str(tmp_path / "language_lines.parquet"))
    out = str(tmp_path / "out")
    assert [tuple(r) for r in reports.top_languages(spark, str(tmp_path), out).collect()] == [(2015, "java", 3)]
    assert sorted(r.value for r in read_post_quarantine(spark, f"{out}/posts").collect()) == sorted(BAD)

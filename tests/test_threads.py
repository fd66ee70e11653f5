"""Questions with their answers, and the reports built on them."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET

import pytest

from tests.helpers import assert_same_rows
from tests.lines import write_tables
from velotags.plans import threads
from velotags.plans.loads import read_post_quarantine
from velotags.sources.lines import read_lines

REPORTS = [
    (threads.answer_times_by_language, threads.ANSWER_TIMES_BY_LANGUAGE_SQL),
    (threads.language_switches_by_year, threads.LANGUAGE_SWITCHES_BY_YEAR_SQL),
    (threads.language_experts, threads.LANGUAGE_EXPERTS_SQL),
]


@pytest.mark.parametrize(("job", "sql"), REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_reports_match_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def plain_threads(lines):
    """Threads, answers without a question and malformed lines, from (file, line_no, value) rows."""

    def integer(text, bits):
        ok = text is not None and text.removeprefix("-").isascii() and text.removeprefix("-").isdigit()
        return int(text) if ok and -(2**bits) <= int(text) < 2**bits else None

    posts, malformed = {}, []
    for _, _, value in sorted(lines):
        if value.lstrip().startswith("<row "):
            try:
                row = ET.fromstring(value.strip()).attrib
            except ET.ParseError:
                malformed.append(value)
                continue
            if (post := integer(row.get("Id"), 63)) is not None:
                posts[post] = row
    found, unasked = {}, []
    for post, row in posts.items():
        if row.get("PostTypeId") == "1":
            tags = [t for t in row.get("Tags", "").removeprefix("<").removesuffix(">").split("><") if t]
            found[post] = (row.get("CreationDate"), integer(row.get("OwnerUserId"), 63), integer(row.get("Score"), 31), row.get("Title"), row.get("Body"), tags, [])
    for post, row in posts.items():
        if row.get("PostTypeId") == "2":
            answer = (post, row.get("CreationDate"), integer(row.get("OwnerUserId"), 63), integer(row.get("Score"), 31), row.get("Body"))
            question = integer(row.get("ParentId"), 63)
            (found[question][-1] if question in found else unasked).append(answer)
    for *_, answers in found.values():
        answers.sort(key=lambda a: (a[1] is None, a[1] or "", a[0]))
    return found, sorted(unasked), sorted(malformed)


def check_threads(spark, folder, out):
    rows = [tuple(r) for r in read_lines(spark, folder, "post_lines").select("file", "line_no", "value").collect()]
    found, unasked, malformed = plain_threads(rows)
    got = threads.export_question_threads(spark, folder, out).collect()
    assert len(got) == len(found)
    assert {r.question_id: (*tuple(r)[1:-1], [tuple(a) for a in r.answers]) for r in got} == found
    side = threads.read_answers_without_question(spark, out).drop("parent_id").collect()
    assert sorted(map(tuple, side)) == unasked
    assert sorted(r.value for r in read_post_quarantine(spark, os.path.join(out, "posts")).collect()) == malformed
    return found, unasked, malformed


def test_threads_match_plain_python(spark, sf001, tmp_path):
    found, _, _ = check_threads(spark, sf001, str(tmp_path / "out"))
    assert found


def post(number, kind, date=None, parent=None, owner=None, tags="", **more):
    values = {"Id": number, "PostTypeId": kind, "CreationDate": date, "ParentId": parent, "OwnerUserId": owner, "Tags": tags or None, **more}
    written = (f'{k}="{str(v).replace("&", "&amp;").replace("<", "&lt;")}"' for k, v in values.items() if v is not None)
    return f"  <row {' '.join(written)} />"


LANGUAGES = {"language_lines": {"l.csv": "name,link\nskipped,x\nJava,x\nC,x\nC#,x"}}


def write_posts(spark, tmp_path, *files):
    return write_tables(spark, str(tmp_path), LANGUAGES | {"post_lines": {f"p{i}.xml": "\n".join(f) for i, f in enumerate(files)}})


def test_threads_of_odd_posts(spark, tmp_path):
    day = "2015-01-0{}T00:00:00.000".format
    first = [
        post(1, 1, day(1), owner=7, tags="<java><c#><java>", Title="A & B", Body="<p>é</p>\t", Score=3), post(2, 2, day(3), 1, Score="x"),
        post(3, 2, None, 1), post(4, 2, day(2), 1, owner="99999999999999999999"), post(5, 2, day(2), 77), post(6, 2, day(2)), post(6, 2, day(2)),
        post(8, 3, day(1)), post("x", 1, day(1)), post(9, 1), post(11, 2, day(1), 9), '  <row Id="12" PostTypeId="1', post(13, 1, day(1)),
    ]
    # A later file resends three posts: an answer moves to another question, and a question becomes something else.
    second = [post(4, 2, day(2), 9, Score=-4), post(13, 5, day(1)), post(11, 2, day(4), 9)]
    found, unasked, malformed = check_threads(spark, write_posts(spark, tmp_path, first, second), str(tmp_path / "out"))
    assert {q: [a[0] for a in row[-1]] for q, row in found.items()} == {1: [2, 3], 9: [4, 11]}
    assert [a[0] for a in unasked] == [5, 6] and len(malformed) == 1


def test_median_waits_and_answers_that_do_not_count(spark, tmp_path):
    at = "2015-01-01T{}:00.000".format
    posts = [post(i, 1, at("10:00"), tags="<java>") for i in range(1, 6)] + [post(6, 1, "2015-01-01", tags="<java>"), post(7, 1, at("10:00"), tags="<c><c>")]
    waits = {1: ["10:30", "10:05"], 2: ["10:07", "09:00"], 3: ["11:00"], 4: ["12:00"], 5: ["09:59"], 6: ["10:30"]}
    answers = [post(100 + 10 * q + i, 2, at(t), q) for q, times in waits.items() for i, t in enumerate(times)]
    folder = write_posts(spark, tmp_path, posts + answers + [post(900, 2, "2015-13-01T10:00:00.000", 7)])
    # Five questions count for Java; four are answered after 5, 7, 60 and 120 minutes.
    assert {tuple(r) for r in threads.answer_times_by_language(spark, folder).collect()} == {(2015, "java", 5, 4, 7), (2015, "c", 1, 0, None)}


def test_users_move_between_languages(spark, tmp_path):
    posts = [
        post(1, 1, "2014", owner=1, tags="<java>"), post(2, 1, "2014", owner=1, tags="<c#>"), post(3, 1, "2015", owner=1, tags="<java>"),  # a tie goes to c#
        post(4, 1, "2014", owner=2, tags="<c>"), post(5, 1, "2016", owner=2, tags="<java>"),  # a gap year
        post(6, 2, "2014", 1, owner=3), post(7, 2, "2015", 3, owner=3),  # stays with java, by answers alone
        post(8, 1, "2015", tags="<c>"), post(9, 1, None, owner=3, tags="<c>"), post(10, 1, "2013", owner=1, tags="<php>"),
    ]
    found = threads.language_switches_by_year(spark, write_posts(spark, tmp_path, posts))
    assert {tuple(r) for r in found.collect()} == {(2015, "c#", "java", 1), (2015, "java", "java", 1)}


def test_experts_are_ranked_by_their_scores(spark, tmp_path):
    posts = [post(1, 1, owner=1, tags="<java><c>"), post(2, 1, tags="<c>")]
    answers = [(1, 5, 4), (2, 5, -1), (1, 6, None), (2, 6, 3), (1, None, 9)]
    posts += [post(10 + i, 2, None, question, owner, Score=score) for i, (question, owner, score) in enumerate(answers)]
    found = threads.language_experts(spark, write_posts(spark, tmp_path, posts))
    assert {tuple(r) for r in found.collect()} == {("java", 1, 5, 1, 4), ("java", 2, 6, 1, 0), ("c", 1, 5, 2, 3), ("c", 2, 6, 2, 3)}

"""The word index of posts, against a plain reading of the dump."""

from __future__ import annotations

import os
import unicodedata
import xml.etree.ElementTree as ET
from collections import defaultdict

import regex

from tests.lines import write_tables
from velotags.plans import search
from velotags.plans.loads import read_post_quarantine
from velotags.sources.lines import read_lines


def plain_index(lines):
    posts = {}
    for _, _, value in sorted(lines):
        if value.lstrip().startswith("<row "):
            try:
                row = ET.fromstring(value.strip()).attrib
            except ET.ParseError:
                continue
            if regex.fullmatch("-?[0-9]+", row.get("Id", "")):
                posts[int(row["Id"])] = row
    index = defaultdict(list)
    for post, row in posts.items():
        if row.get("PostTypeId") in ("1", "2"):
            body = regex.sub("&#?[A-Za-z0-9]+;", " ", regex.sub("<[^>]*>", " ", row.get("Body", "")))
            for i, word in enumerate(regex.findall(r"[\p{L}\p{M}\p{N}]+", row.get("Title", "") + " " + body), 1):
                index[unicodedata.normalize("NFC", word.lower()), post].append(i)
    return index


def test_index_of_the_sample_data(spark, sf001):
    lines = [tuple(r) for r in read_lines(spark, sf001, "post_lines").select("file", "line_no", "value").collect()]
    found = [(r.word, r.post_id, r.positions) for r in search.post_search_index(spark, sf001).collect()]
    expected = plain_index(lines)
    assert len(found) == len(expected)
    assert {(word, post): positions for word, post, positions in found} == expected


def test_markup_accents_and_phrases(spark, tmp_path):
    """Invented posts: an accent written in two ways, code that looks like markup, an answer without a question."""
    rows = [
        '<row Id="1" PostTypeId="1" Title="Sort a LIST" Body="&lt;p class=&quot;x&quot;&gt;café&amp;nbsp;2 &lt; 3&lt;/p&gt;" />',
        '<row Id="2" PostTypeId="2" ParentId="77" Body="Café list: sort a list, sort a list" />',
        '<row Id="3" PostTypeId="4" Body="sort a list" />',
        '<row Id="4" PostTypeId="1" />',
        '<row Id="5" PostTypeId="1" Body="broken',
    ]
    folder = write_tables(spark, str(tmp_path), {"post_lines": {"Posts.xml": "\n".join([rows[0], rows[0], *rows[1:]])}})
    out = os.path.join(folder, "out")
    index = search.post_search_index(spark, folder, out)
    found = {(r.word, r.post_id): r.positions for r in index.collect()}
    assert found == {
        **{("sort", 1): [1], ("a", 1): [2], ("list", 1): [3], ("café", 1): [4], ("2", 1): [5]},
        **{("café", 2): [1], ("list", 2): [2, 5, 8], ("sort", 2): [3, 6], ("a", 2): [4, 7]},
    }
    assert [r.value for r in read_post_quarantine(spark, os.path.join(out, "posts")).collect()] == [rows[4]]

    def posts_with(*words):
        return sorted(map(tuple, search.find_phrase(index, words).collect()))

    assert posts_with("Sort", "a", "list") == [(1, 1), (2, 2)]
    assert posts_with("list", "sort", "a", "list") == [(2, 2)]
    assert posts_with("CAFÉ") == [(1, 1), (2, 1)]
    assert posts_with("a", "sort") == posts_with("missing") == []

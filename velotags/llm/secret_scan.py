"""Find credentials in texts: by their known shapes, and by how random their characters are.

Long strings without blanks are candidates. A window slides over each of them, and
the counts of the characters inside change by the one that enters and the one
that leaves, which gives the window's Shannon entropy at once. Each class of
characters has its own limit, as random digits and letters from a to f have less entropy
than random letters. Strings on the allow-list are no secrets however random they look.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from velotags.llm.words import text_slices

# Kind, shape, and the group that must have so many characters at least.
SHAPES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]{32,}"), 0, 32),
)
RANDOM = "entropy"
KINDS = (*(kind for kind, *_ in SHAPES), RANDOM)

WINDOW = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
# Characters that a candidate consists of, and the least entropy in bits of a random window of them.
CLASSES = (
    (re.compile("[0-9=/+_-]+"), math.inf),  # numbers and rulers
    (re.compile("[0-9a-f]+|[0-9A-F]+"), 3.0),
    (re.compile("[a-z_-]+|[A-Z_-]+"), 4.1),  # mostly words
    (re.compile("[A-Za-z/_=-]+"), 4.1),
    (re.compile("[0-9a-z_-]+|[0-9A-Z_-]+"), 3.7),
    (re.compile(".+"), 3.9),
)
ALLOWED = re.compile(
    "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # identifiers of records
    "|sha(1|256|384|512)-.+"  # checksums of files
    "|.*(EXAMPLE|example|abcdefghij|ABCDEFGHIJ|0123456789).*"  # placeholders and alphabets
    "|/?([A-Za-z_-]+/)+[A-Za-z0-9_-]*"  # paths
    "|([A-Za-z]+|v?[0-9]+)([_-]+([A-Za-z]+|v?[0-9]+))+"  # names made of words and numbers
)
_WEIGHT = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 2))]


def greatest_entropy(text: str) -> float:
    """The greatest Shannon entropy, in bits a character, of ``WINDOW`` neighbouring characters."""
    counts = dict.fromkeys(text, 0)
    weight, least = 0.0, math.inf
    for i, char in enumerate(text):
        n = counts[char] = counts[char] + 1
        weight += _WEIGHT[n] - _WEIGHT[n - 1]
        if i >= WINDOW:
            n = counts[text[i - WINDOW]]
            counts[text[i - WINDOW]] = n - 1
            weight -= _WEIGHT[n] - _WEIGHT[n - 1]
        if i >= WINDOW - 1:
            least = min(least, weight)
    return math.log2(WINDOW) - least / WINDOW


def is_random(candidate: str) -> bool:
    limit = next(limit for kind, limit in CLASSES if kind.fullmatch(candidate))
    return limit < math.inf and greatest_entropy(candidate) >= limit and not ALLOWED.fullmatch(candidate)


def secrets_of(text: str) -> list[tuple[int, int, int]]:
    """(start, place in ``KINDS``, end) of every secret of ``text``, in that order."""
    known = [
        (m.start(), kind, m.end())
        for kind, (_, shape, group, least) in enumerate(SHAPES)
        for m in shape.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    known.sort()
    found, last = list(known), iter([*known, (math.inf, 0, math.inf)])
    start, _, end = next(last)
    for m in CANDIDATE.finditer(text):
        while end <= m.start():
            start, _, end = next(last)
        if start >= m.end() and is_random(m[0]):
            found.append((m.start(), len(SHAPES), m.end()))
    return sorted(found)


SECRETS = "ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) of ``docs`` (doc_id, text).

    A secret has a kind and the code points of the text where it starts and where it is over. Kinds are
    assign (a value given to a name such as password), access (an access key), hex (a long hexadecimal
    number) and entropy (any other string that looks random and touches none of the former).
    Secrets are ordered by start, then kind as listed; those of different kinds may overlap. Null and empty
    texts have none; rows with equal or null ids are judged each on its own.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in secrets_of(text or "")]
                for text in batch.column("text").to_pylist()
            ]
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id LONG, secrets {SECRETS}")

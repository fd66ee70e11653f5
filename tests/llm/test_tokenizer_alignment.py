"""Aligned tokens against plain Python over the tokenizers' own files."""

import os
from collections import Counter, defaultdict

import pytest

from velotags.llm.tokenizer_alignment import align_tokenizers

TEXTS = [
    None, "", " ", "Hello world, this is alignment.", "Hello world, this is alignment.", "naïve 日本語 text 🙂\n\n\ttabs", "with ▁ inside",
    "<|endoftext|> and </s>", "=" * 3000 + "a", " " * 500 + "b\r\n", "ab" * 700, "A line\x00with a zero",
]


@pytest.fixture(scope="module")
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    pieces = {i: bytes(letters.get(c, 0) for c in t) for t, i in first.get_vocab().items()}
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    return (lambda t: first.encode(" " + t, add_special_tokens=False).ids, pieces.get), (second.encode, piece)


def plain_groups(text, tokenizers):
    """Pairs of id lists, by the ends that both token streams have in common."""
    if not text:
        return []
    ends = []
    for encode, piece in tokenizers:
        ids, at, whole = encode(text), 0, b" " + text.encode()
        if b"".join(map(piece, ids)) != whole:
            return []
        ends.append([(at := at + len(piece(i)), i) for i in ids])
    common = sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]})
    return [[[i for e, i in side if low < e <= high] for side in ends] for low, high in zip([0, *common], common)]


def test_alignment_matches_plain_python(spark, tokenizers):
    groups = [plain_groups(t, tokenizers) for t in TEXTS]
    links = [[(a, b) for side_a, side_b in g for a in side_a for b in side_b] for g in groups]
    counts = Counter(pair for own in links for pair in set(own))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)

    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)]
    found = align_tokenizers(spark.createDataFrame(rows, "doc_id LONG, text STRING, block STRING")).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(TEXTS)))
    for row in found:
        own, pairs = groups[row.doc_id], links[row.doc_id]
        assert (row.n_a, row.n_b) == tuple(sum(len(g[k]) for g in own) for k in (0, 1))
        assert (row.n_groups, row.n_links) == (len(own), len(pairs))
        assert row.n_best == sum(counts[p] == best[p[0]] for p in pairs)
        assert row.count_sum == sum(counts[p] for p in pairs)
        assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
    assert any(own and len(own[0][0]) + len(own[0][1]) > 2 for own in groups)


def test_tables_without_texts(spark):
    docs = spark.createDataFrame([(1, None), (None, "")], "doc_id LONG, text STRING")
    assert {tuple(r) for r in align_tokenizers(docs).collect()} == {(1, 0, 0, 0, 0, 0, 0, ""), (None, 0, 0, 0, 0, 0, 0, "")}
    assert align_tokenizers(docs.limit(0)).count() == 0

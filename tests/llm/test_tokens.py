"""Token files and token alignment: exact round trips and plain recomputations."""

import functools
import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from farebox.llm.alignment import Fragment, align_tokens
from farebox.llm.grammar import compress
from farebox.llm.token_files import read_documents, read_ids, write_token_files
from farebox.llm.tokens import ByteLevelTokenizer, pieces_of, words_of

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts with all kinds of white space, unusual characters and repeats.
TEXTS = [
    None,
    "",
    " ",
    "\n",
    "taxi",
    " two  spaces   three\n\n lines \t tab ",
    "don't  stop here　now\n then",
    "<|endoftext|> is text <s> too",
    "▁ marks a space",
    "naïve Zürich 漢字カナ交じり文 🚕🚕 \x00 \x1c x",
    "the same words " * 400,
    "a" * 3000,
]
DOCS = [(i, text, 0) for i, text in enumerate(TEXTS)] + [(4, "taxi", 0), (None, "no id", 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string, start int")


@given(st.lists(st.integers(0, 3), max_size=300), st.integers(0, 300), st.integers(0, 300))
@settings(max_examples=200, deadline=None)
def test_grammar_round_trip(ids, start, end):
    ids = np.array(ids * 7, np.int64)
    grammar = compress(ids, 4)
    assert grammar.ids().tolist() == ids.tolist()
    assert grammar.ids(start, end).tolist() == ids[start:end].tolist()


def test_grammar_shortens_repeats():
    ids = np.tile(np.arange(50), 2000)
    assert len(compress(ids, 50).symbols) < len(ids) / 20


@functools.cache
def tokenizers():
    return ByteLevelTokenizer(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)


@given(st.text(st.sampled_from("ab'1 \n\t é漢.") | st.characters(exclude_categories=["Cs"]), max_size=40), st.integers(1, 9))
@settings(max_examples=300, deadline=None)
def test_texts_are_cut_only_where_tokens_end(text, size):
    assert " ".join(words_of(text)) == " ".join(pieces_of(text, size)) == text
    tokenizer, pieces = tokenizers()
    words = words_of(text)
    alone = tokenizer.encode([" " + w if i else w for i, w in enumerate(words)])[0]
    assert alone.tolist() == tokenizer.encode([text])[0].tolist()
    if text and "▁" not in text:
        assert [i for w in words for i in pieces.encode(w)] == pieces.encode(text)


@pytest.mark.parametrize("shard", [7, 1 << 20])
def test_token_files(spark, docs, scratch, shard):
    write_token_files(docs, f"{scratch}/ids", BYTE_LEVEL, shard=shard)
    tokenizer, start, expected, every = ByteLevelTokenizer(BYTE_LEVEL), 0, [], []
    for i, text, _ in sorted(DOCS, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode([text or ""])[0].tolist(), 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start, every = start + len(ids), every + ids
    assert sorted(map(tuple, read_documents(spark, f"{scratch}/ids").collect()), key=lambda r: r[1]) == expected
    for low, high in [(0, 10), (5, 900), (start - 3, start + 5)]:
        assert read_ids(spark, f"{scratch}/ids", low, high).tolist() == every[low:high]


def test_token_files_of_an_empty_table(spark, docs, scratch):
    write_token_files(docs.where("false"), f"{scratch}/ids", BYTE_LEVEL)
    assert read_documents(spark, f"{scratch}/ids").count() == 0
    assert read_ids(spark, f"{scratch}/ids", 0, 10).tolist() == []


def plain_alignment(rows):
    """Groups by walking both token lists, then counts over all documents."""
    first, second = ByteLevelTokenizer(BYTE_LEVEL, special_as_text=True), SentencePieceProcessor(model_file=PIECES)

    def piece(i):
        text = second.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if re.fullmatch("<0x..>", text) else text.replace("▁", " ").encode()

    aligned = []
    for i, text, _ in rows:
        a = [(x, first.token_bytes[x]) for x in first.encode([" " + text])[0].tolist()] if text else []
        b = [(x, piece(x)) for x in second.encode(text)] if text else []
        groups, n_a, n_b = [], len(a), len(b)
        if not {b"".join(x for _, x in side) for side in (a, b)} <= {f" {text}".encode()}:
            a, b, n_a, n_b = [], [], 0, 0
        while a:
            group, size = ([], []), [0, 0]
            while not group[0] or size[0] != size[1]:
                side = int(size[1] <= size[0]) if group[0] else 0
                token, data = (a, b)[side].pop(0)
                group[side].append(token)
                size[side] += len(data)
            groups.append(group)
        aligned.append((i, n_a, n_b, groups))
    links = [[(x, y) for a, b in groups for x in a for y in b] for *_, groups in aligned]
    counts = Counter(pair for found in links for pair in set(found))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    out = []
    for (i, n_a, n_b, groups), found in zip(aligned, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        n_best, total = sum(counts[x] == best[x[0]] for x in found), sum(counts[x] for x in found)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        out.append((i, n_a, n_b, len(groups), len(found), n_best, total, digest))
    return sorted(out, key=repr)


@pytest.mark.parametrize("piece", [50, 1 << 20])
def test_alignment_equals_plain_walk(docs, piece):
    rows = align_tokens(docs, BYTE_LEVEL, PIECES, piece=piece).collect()
    assert sorted(map(tuple, rows), key=repr) == plain_alignment(DOCS)


def test_alignment_of_an_empty_table(docs):
    assert align_tokens(docs.where("false"), BYTE_LEVEL, PIECES).count() == 0


@given(st.data())
@settings(max_examples=200, deadline=None)
def test_fragments_join_alike_however_a_text_is_cut(data):
    """Token ends are drawn at random; ranges may cut groups and tokens anywhere."""
    size = data.draw(st.integers(1, 40))
    ends = [np.array(sorted(data.draw(st.sets(st.integers(1, size))) | {size})) for _ in range(2)]
    ids = [np.arange(len(x)) % 3 for x in ends]
    cuts = [0, *sorted(data.draw(st.sets(st.integers(1, size)))), size]

    def fragment(low, high):
        inside = [(x > low) & (x <= high) for x in ends]
        return Fragment.of(ids[0][inside[0]], ends[0][inside[0]], ids[1][inside[1]], ends[1][inside[1]])

    parts = [fragment(*x) for x in zip(cuts, cuts[1:])]
    left = functools.reduce(Fragment.__add__, parts)
    right = functools.reduce(lambda x, y: y + x, reversed(parts))
    assert left.row() == right.row() == fragment(0, size).row()

"""Token alignment against a plain statement of its rules, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from textsift.llm import token_alignment as ta

TEXTS = [
    None, "", " ", "  two  blanks ", "a\n\n b\n  c\t d", "naïve Ünïcode 漢字かな 🙂👍🏽 é", "U+2581 ▁ is a blank there",
    "<s> </s> <unk> <0x41> <|endoftext|>", "x" * 5000, " " * 777 + "end", " " * 11_000 + "end", "It's we'll 12345 -- !!! ...", " no-break wide \x1cfile !\x1c !",
    "\x00\x01", "the same words the same words", "the same words the same words", "trailing \n",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def plain_alignment(texts, files):
    """The result columns for texts, from whole texts encoded by the tokenizers' own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    letters = ta._byte_of_letter()
    linked, counts = [], Counter()
    for text in texts:
        a = [(k, bytes(map(letters.get, first.id_to_token(k)))) for k in first.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [
            (k, bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode())
            for k in second.encode(text or "")
        ]
        whole = f" {text}".encode()
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            linked.append(([], [], []))
            continue
        ends = [list(accumulate(len(t) for _, t in side)) for side in (a, b)]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[k for (k, _), e in zip(side, at) if start < e <= end] for side, at in zip((a, b), ends)])
            start = end
        links = [(x, y) for p, q in groups for x in p for y in q]
        counts.update(set(links))
        linked.append((groups, links, (len(a), len(b))))
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    for groups, links, sizes in linked:
        if not groups:
            yield 0, 0, 0, 0, 0, 0, ""
            continue
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        best, total = sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links)
        yield *sizes, len(groups), len(links), best, total, hashlib.sha256(text.encode()).hexdigest()


def some_texts(seed, n):
    draw = random.Random(seed)
    pool = ["the", "of", "Haus", "über", "naïve", "12", "3.5", "!?", "漢字", "🙂", "\n", "\t", "", " ", "don't", "\x1f", "ﬁ", "▁"]
    return [" ".join(draw.choices(pool[: draw.choice([8, 17, 18])], k=draw.randint(1, 40))) for _ in range(n)]


@pytest.mark.parametrize("chunk_bytes", [1, 3000, 1 << 30])
def test_alignment_equals_its_rules(spark, files, chunk_bytes):
    texts = TEXTS + some_texts(chunk_bytes, 150)
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_a int")
    found = {r.doc_id: tuple(r)[1:] for r in ta.align_tokens(docs, *files, chunk_bytes=chunk_bytes).collect()}
    assert found == dict(enumerate(plain_alignment(texts, files)))


def test_repeated_rows_and_null_ids_are_documents(spark, files):
    docs = spark.createDataFrame([(None, "one two"), (5, "one two"), (5, "one two")], "doc_id long, text string")
    rows = ta.align_tokens(docs, *files).collect()
    assert sorted(map(str, (r.doc_id for r in rows))) == ["5", "5", "None"]
    assert len({tuple(r)[1:] for r in rows}) == 1 and rows[0].count_sum == 3 * rows[0].n_links


def test_an_empty_table_gives_no_rows(spark, files):
    assert ta.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0

"""SimHash groups against all pairs compared one by one, on texts made up for these tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from textsift.llm import fingerprints as fp


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest place that links of two bits or fewer lead to."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a in range(len(prints)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 2 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def near(seed, size, centres=6, most=3):
    """Fingerprints in clusters, with up to ``most`` flipped bits each."""
    draw = random.Random(seed)
    centre = [draw.getrandbits(64) for _ in range(centres)]
    found = []
    for _ in range(size):
        value = draw.choice(centre)
        for bit in draw.sample(range(64), draw.randint(0, most)):
            value ^= 1 << bit
        found.append(value)
    return found


def test_fingerprint_follows_its_definition():
    draw = random.Random(0)
    texts = ["", " \t\n", "One", "One Two", "ÄB c d e\x1cf", "a b c d", "x " * 500]
    texts += [" ".join(draw.choices("ABCdefgh", k=draw.randint(1, 60))) for _ in range(60)]
    assert [fp.fingerprint(t) for t in [None, *texts]] == [plain_fingerprint(t) for t in [None, *texts]]


@pytest.mark.parametrize("size", [1, 2, 9, 700])
def test_search_finds_all_near_pairs_of_a_node(size):
    values = np.unique(np.array(near(size, size, centres=2), np.uint64))
    values = values[np.argsort(fp._gray_rank(values))]
    half = len(values) // 2
    first = np.array([0, half] if half else [0])
    found = {(int(a), int(b)) for x, y in fp.near_pairs(values, first) for a, b in zip(x, y)}
    bits = np.bitwise_count(values[:, None] ^ values[None, :])
    place = np.arange(len(values)) >= half if half else np.zeros(len(values), bool)
    expected = np.argwhere((bits <= 2) & (place[:, None] == place[None, :]))
    assert found == {(int(a), int(b)) for a, b in expected if a < b}


def test_links_lead_to_all_fingerprints_within_reach(spark):
    prints = sorted(set(near(3, 600)) | {random.Random(9).getrandbits(64) for _ in range(50)})
    signed = [p - (p >> 63 << 64) for p in prints]
    links = fp.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    place = {p: k for k, p in enumerate(signed)}
    pairs = np.array([(place[r.a], place[r.b]) for r in links])
    assert fp._roots(len(prints), [(pairs[:, 0], pairs[:, 1])]).tolist() == plain_components(prints)


def test_every_row_gets_its_component(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    texts = [None, "", "Word", "other word", *[" ".join(words)] * 3, " ".join(words[:299]), " ".join(reversed(words))]
    rows = [(10 * (k + 1), t, "x") for k, t in enumerate(texts)] + [(50, texts[4], "x"), (None, texts[4], "x"), (None, "alone here", "x")]
    found = fp.near_copy_components(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    root = plain_components(prints)
    ids = {r: min((rows[k][0] for k in range(len(rows)) if root[k] == r and rows[k][0] is not None), default=None) for r in root}
    expected = [(rows[k][0], f"{prints[k]:016x}", ids[root[k]]) for k in range(len(rows))]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_an_empty_table_gives_no_rows(spark):
    assert fp.near_copy_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0

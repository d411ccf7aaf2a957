"""The corpus operators on small rows made up for these tests, against brute force where it can tell."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from textsift.llm import (
    decontamination,
    language_id,
    language_model,
    near_duplicates,
    perplexity_rules,
    repeated_passages,
    source_mix,
    suffix_blocks,
    token_files,
    toxicity,
    url_rules,
)
from textsift.llm.components import connected_components
from textsift.llm.words import hashed_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


def documents(spark, texts, langs=None, sources=None):
    rows = [
        (k, t, langs[k] if langs else "en", sources[k] if sources else "s", len(t or "")) for k, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \n\t", "x", "!!!", prose(1, 3000), prose(2, 60), prose(2, 60)]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_ids_give_every_id_alone_and_together():
    ids = np.random.default_rng(0).integers(0, [200, 70_000, 2**32] * 700, dtype=np.uint32)
    levels, bitmaps, ranks = token_files.pack(ids)
    assert (token_files.unpack(levels, bitmaps) == ids).all()
    assert [token_files.id_at(levels, bitmaps, ranks, k) for k in range(len(ids))] == ids.tolist()


def test_token_files_read_back_what_the_tokenizer_gives(spark, tokenizer_file, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = [*ODD_TEXTS, "It's Été ΑΣ <|endoftext|> A<|ENDOFTEXT|>b é\x1c12"]
    token_files.write_tokens(documents(spark, texts), str(tmp_path / "t"), tokenizer_file, 2, True, segment_tokens=100)
    got = {r.doc_id: r for r in token_files.read_documents(spark, str(tmp_path / "t")).collect()}
    start, everything = 0, []
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[k].start, got[k].n_tokens, got[k].ids) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
        everything += ids
    assert token_files.token_at(spark, str(tmp_path / "t"), start - 5) == everything[start - 5]
    assert token_files.token_at(spark, str(tmp_path / "t"), start) is None


def test_words_encoded_piece_by_piece_have_the_tokenizers_ids(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        encode = token_files.WordEncoder(f.read(), capacity=500)
    draw = random.Random(3)
    # Made-up strings of Latin characters, contractions, other scripts and special tokens.
    parts = [*map(chr, range(0x300)), *(["'s", "'LL", "ab", " ", "e\u0301", "\u03a3", "\u4e2d", "<|", "<|endoftext|>"] * 40)]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=12))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode([text]) == [np.array(ids, "<u4").tobytes()]


def test_languages_are_told_apart_and_odd_texts_defined(spark):
    kinds = {"xx": "abcdef", "yy": "uvwxyz"}
    texts = [prose(k, 80, kinds["xx" if k % 2 else "yy"]) for k in range(40)]
    langs = ["xx" if k % 2 else "yy" for k in range(40)]
    filters = language_id.learn_languages(documents(spark, texts, langs))
    rows = documents(spark, [*texts, None, "12 !", "éé"], [*langs, None, None, None]).withColumn("score", F.lit("old"))
    got = [(r.lang_pred, r.score) for r in language_id.predict_language(rows, filters).orderBy("doc_id").collect()]
    assert [g[0] for g in got[:40]] == langs
    assert got[40:42] == [("und", 0.0), ("und", 0.0)]
    assert got[42][0] in langs and all(0 <= g[1] <= 1 for g in got)
    nothing = language_id.learn_languages(rows.limit(0))
    assert {r.lang_pred for r in language_id.predict_language(rows, nothing).collect()} == {"und"}


def test_toxicity_learns_a_pair_that_only_together_is_toxic(spark):
    draw = random.Random(3)
    rows = []
    for k in range(1200):
        one, two = draw.random() < 0.5, draw.random() < 0.5
        words = [prose(draw.randrange(50), 5), "zig" if one else "", "zag" if two else ""]
        rows.append((k, " ".join(words), int(one and two)))
    labelled = toxicity.hash_terms(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    machine = toxicity.learn_toxicity(labelled)
    asked = documents(spark, ["a zig zag", "a zig b", "b zag", None, ""])
    scores = [r.score for r in toxicity.score_toxicity(toxicity.hash_terms(asked), machine).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > 0.3 > max(scores[1:3])
    assert scores[3] == scores[4]
    assert toxicity.learn_toxicity(labelled.limit(0)).bias < 0


def test_language_model_prefers_texts_like_the_target(spark):
    texts = [prose(k % 7, 60, "abc" if k % 2 else "xyz") for k in range(30)] + [None, ""]
    rows = documents(spark, texts).withColumn("target", F.col("doc_id") % 2 == 1)
    got = {r.doc_id: r for r in language_model.score_documents(rows).collect()}
    assert min(got[k].score for k in range(1, 30, 2)) > max(got[k].score for k in range(0, 30, 2))
    assert (got[30].n_words, got[30].score, got[31].score) == (0, 0.0, 0.0)


def plain_scores(texts: list[str | None], target: list[bool]) -> list[float]:
    """Scores by counts in plain dictionaries."""
    split = [(t or "").split() for t in texts]
    words, pairs = [Counter(), Counter()], [Counter(), Counter()]
    for ws, model in zip(split, target, strict=True):
        words[model].update(ws)
        pairs[model].update(zip(ws, ws[1:]))
    vocabulary, scores = len(words[0] | words[1]) + 1, []
    for ws, own in zip(split, target, strict=True):
        own_words, own_pairs, losses = Counter(ws), Counter(zip(ws, ws[1:])), [0.0, 0.0]
        for model in (0, 1):
            mine = own == model
            total = words[model].total() - len(ws) * mine + vocabulary
            for k, w in enumerate(ws):
                p = (words[model][w] - own_words[w] * mine + 1) / total
                before = words[model][ws[k - 1]] - own_words[ws[k - 1]] * mine if k else 0
                if before:
                    pair = ws[k - 1], w
                    p = 0.6 * min(1, (pairs[model][pair] - own_pairs[pair] * mine) / before) + 0.4 * p
                losses[model] -= math.log(p) / len(ws)
        scores.append(losses[0] - losses[1])
    return scores


def test_language_model_counts_every_bigram_of_a_large_vocabulary(spark):
    """1.2 million distinct bigrams, and texts that share only some of theirs."""
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(60_000)}" for _ in range(4000)) for _ in range(300)]
    texts += [" ".join(texts[k].split()[:50]) for k in range(0, 300, 3)] + [None, "w1"]
    target = [k % 2 == 1 for k in range(len(texts))]
    rows = documents(spark, texts).withColumn("target", F.col("doc_id") % 2 == 1).repartition(3)
    got = {r.doc_id: r.score for r in language_model.score_documents(rows).collect()}
    assert [got[k] for k in range(len(texts))] == pytest.approx(plain_scores(texts, target), abs=1e-9)


def test_language_model_counts_over_several_steps(spark):
    """30 groups of which four meet in one place: two steps further, and the same scores."""
    rng = random.Random(9)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(300)) for _ in range(60)] + [None, "", "w1"]
    target = [k % 3 == 1 for k in range(len(texts))]
    rows = documents(spark, texts).withColumn("target", F.col("doc_id") % 3 == 1).repartition(30)
    got = {r.doc_id: r.score for r in language_model.score_documents(rows, fan=4).collect()}
    assert [got[k] for k in range(len(texts))] == pytest.approx(plain_scores(texts, target), abs=1e-9)
    assert language_model.score_documents(rows.where("false"), fan=4).count() == 0


def test_urls_follow_the_longest_rule_and_mined_combinations(spark):
    urls = [
        "http://A.com/x", "https://example.com/en/1", "http://www.example.com/en/1?q", "http://b.net/es/2",
        "http://com", "no url", None, "http://bad.org/spam/7", "http://bad.org/fine/7", "http://xcom/en/",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = [(f"http://bad.org/{p}/{k}", p == "spam") for k in range(20) for p in ("spam", "fine")]
    judged = url_rules.judge_urls(pages, spark.createDataFrame(seen, "url string, unwanted boolean"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert got[0] == ("a.com", "/x", "com/", "allow")
    assert got[1][2:] == ("example.com/en/", "block")
    assert got[2] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[3][2:] == ("net/es/", "block")
    assert got[4] == ("com", "", None, "allow")
    assert got[5] == got[6] == ("", "", None, "allow")
    assert (got[7][3], got[8][3], got[9][3]) == ("block", "allow", "allow")
    none = spark.createDataFrame([], "url string, unwanted boolean")
    assert url_rules.judge_urls(pages, none).where("verdict = 'block'").count() == 2


def test_benchmark_items_are_found_verbatim_and_edited(spark):
    items = [prose(100 + k, 40) for k in range(5)] + [None, "two words"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    edited = items[1].split()
    edited[7], edited[15], edited[29] = "qq", "rr ss", ""
    texts = [prose(1, 300) + " " + items[0].upper() + " " + prose(2, 50), " ".join(edited), *ODD_TEXTS]
    texts += [items[2]] * 30
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.find_items(documents(spark, texts), benchmark).collect()}
    assert set(got) == {(0, 0), (1, 1)} | {(k, 2) for k in range(10, 40)}
    assert got[0, 0] == 1 and 0.7 < got[1, 1] < 1


def test_every_edited_copy_that_aligns_is_found(spark):
    """Copies with 15 to 25 % of their words replaced, among verbatim ones that make the items' trigrams common."""
    rng = random.Random(9)
    items = [prose(700 + k, 15 + k % 30) for k in range(60)]
    texts, expected = [*items, *items], {(k, k % 60) for k in range(120)}
    for share in (0.15, 0.2, 0.25):
        for k, item in enumerate(items * 4):
            copy = [f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in item.split()]
            words, _ = hashed_words([item, " ".join(copy)])
            half = len(copy)
            score, _ = decontamination.align([words[:half].astype(np.int64)], [words[half:].astype(np.int64)])
            kept = any(copy[i : i + 3] == item.split()[i : i + 3] for i in range(half - 2))
            if score[0] >= half and kept:
                expected.add((len(texts), k % 60))
            texts.append(" ".join(copy))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_items(documents(spark, texts), benchmark).collect()
    assert len(expected) > 700 and {(r.doc_id, r.item_id) for r in found} == expected


def test_benchmark_search_without_documents_or_items_finds_nothing(spark):
    docs = documents(spark, ODD_TEXTS)
    benchmark = spark.createDataFrame([(0, ODD_TEXTS[6])], "item_id long, text string")
    assert decontamination.find_items(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_items(docs, benchmark).count() == 2


def plain_alignment(item: list[str], text: list[str]) -> float:
    """Smith-Waterman over the whole text, cell by cell, as a share of the item's score against itself."""
    row, best = [0] * (len(text) + 1), 0
    for word in item:
        fresh = [0]
        for k, other in enumerate(text):
            fresh.append(max(0, row[k] + (2 if word == other else -1), row[k + 1] - 1, fresh[k] - 1))
        row, best = fresh, max(best, *fresh)
    return best / (2 * len(item))


def test_items_with_everyday_phrases_are_found_by_their_rare_trigrams(spark):
    """Every text holds phrases of every item; copies have up to 25 % of their words replaced."""
    rng = random.Random(12)
    phrases = ["one of the most", "at the end of", "in the case that"]
    items = [" ".join([phrases[k % 3], prose(900 + k, 12), phrases[(k + 1) % 3], prose(950 + k, 12)]) for k in range(12)]
    texts = [" ".join(f"{prose(2000 + 3 * k + j, 15)} {p}" for j, p in enumerate(phrases)) for k in range(240)]
    for share in (0, 0.15, 0.2, 0.25):
        for item in items * 2:
            copy = " ".join(f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in item.split())
            texts.append(f"{prose(len(texts), 20)} {copy} {prose(len(texts) + 1, 20)}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    split = [t.split() for t in texts]
    plain = {(d, i): plain_alignment(item.split(), text) for d, text in enumerate(split) for i, item in enumerate(items)}
    expected = {couple: score for couple, score in plain.items() if score >= 0.5}
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_items(documents(spark, texts), benchmark).collect()}
    assert len(expected) > 80 and found == pytest.approx(expected)

    grams = spark.createDataFrame([(k, 0) for k in range(9)], "gram long, item_id long")
    counts = spark.createDataFrame([(0, 5000), (1, 100), (2, 30), *((k, 7) for k in range(3, 8))], "gram long, n long")
    assert {r.gram for r in decontamination.rare_seeds(grams, counts).collect()} == set(range(1, 9))
    assert decontamination.rare_seeds(grams.where("gram < 6"), counts).count() == 6


def test_near_duplicates_share_a_class_and_others_do_not(spark):
    base = prose(5, 300).split()
    copies = [" ".join([*base[: 5 * k], f"new{k}", *base[5 * k + 1 :]]) for k in range(40)]
    texts = [*ODD_TEXTS, *copies, prose(6, 300), " ".join(base[:150]) + " " + prose(7, 150)]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert {got[k] for k in range(8, 48)} == {8}
    assert all(got[k] == k for k in (0, 1, 2, 3, 4, 5, 6, 48, 49)) and got[7] == 6
    empty = near_duplicates.near_duplicate_classes(documents(spark, texts).limit(0))
    assert empty.count() == 0


def test_near_duplicate_classes_equal_those_of_all_pairs(spark):
    """Copies with edits of every strength, so that many couples lie on either side of the limit."""
    rng, texts = random.Random(4), []
    for group in range(3):
        base = prose(group, 200).split()
        for k in range(40):
            texts.append(" ".join(f"edit{group}x{k}x{i}" if rng.random() < k / 800 else w for i, w in enumerate(base)))
    docs = documents(spark, texts)
    keys, weights, sizes = near_duplicates.weighted_shingles(texts, near_duplicates.word_weights(docs))
    ends = np.cumsum(sizes)[:-1]
    sides = list(zip(np.split(keys, ends), np.split(weights, ends), strict=True))
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if near_duplicates.weighted_jaccard(sides[a], sides[b]) >= 0.8:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    assert 3 < len(set(expected)) < 110
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [got[k] for k in range(len(texts))] == expected


def test_samples_agree_as_often_as_texts_are_similar():
    a, b = prose(1, 400), prose(1, 400) + " " + prose(2, 200)
    idf = np.ones(near_duplicates.WORD_SLOTS, np.float32)
    keys, weights, sizes = near_duplicates.weighted_shingles([a, b], idf)
    starts = np.cumsum(sizes) - sizes
    equal = np.mean([len(set(near_duplicates.sample(keys, weights, starts, sizes, k).tolist())) == 1 for k in range(600)])
    exact = near_duplicates.weighted_jaccard(
        (keys[: sizes[0]], weights[: sizes[0]]), (keys[sizes[0] :], weights[sizes[0] :])
    )
    assert abs(exact - 396 / 596) < 0.01 and abs(equal - exact) < 0.07


def test_components_are_those_of_the_graph(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 150)] + [(7, 7), (205, 203), (203, 204)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {k: 0 for k in range(1, 31)} | {k: 100 for k in range(101, 150)} | {204: 203, 205: 203}
    assert got == want


def test_mix_meets_targets_without_overusing_documents(spark):
    assert source_mix.targets([100, 100, 1000]) == [300.0, 300.0, 600.0]
    texts = [prose(k, 20 + k % 50) for k in range(600)] + [None, ""]
    sources = [("a", "b", None)[k % 3] if k % 10 else "c" for k in range(602)]
    mixed, mix = source_mix.mix_sources(documents(spark, texts, sources=sources), block_words=8)
    rows = mixed.collect()
    assert len(rows) == 602 and all(0 <= r.taken <= 3 * r.size for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
    assert all(abs(taken[r.source] - r.target) <= 30 for r in rows)
    assert sorted(rows) == sorted(source_mix.mix_sources(documents(spark, texts, sources=sources), 8)[0].collect())
    assert mix.where("words <= 0 OR words > 8").count() == 0


def test_text_statistics():
    text = "a b c a b c #x|\n\na b\r\na b\r\nz"
    assert perplexity_rules.text_statistics(text) == (12, 14, 2, 1, 6)
    assert perplexity_rules.text_statistics("") == (0, 0, 0, 0, 0)


def test_language_model_probabilities_sum_to_one():
    draw = np.random.default_rng(0)
    grams = np.unique(np.concatenate([draw.integers(0, 256**4, 5000), draw.integers(0, 6, (5000, 4)) @ 256 ** np.arange(4)]))
    model = perplexity_rules.kneser_ney(grams, np.arange(len(grams)) % 9 + 1)
    contexts = np.unique(np.concatenate([grams // 256, grams // 256 + 1, draw.integers(0, 256**3, 5000)]))
    p = np.exp(model.log_probabilities((contexts[:, None] * 256 + np.arange(256)).ravel()))
    assert np.allclose(p.reshape(-1, 256).sum(axis=1), 1, atol=1e-3)


def test_quality_tells_letters_of_every_script_apart(spark):
    """Made-up Greek, Han and Cyrillic prose stays; the same letters in random order go."""
    scripts = {"el": "αεινρ", "zh": "一丄丈丌丐", "ru": "адимр"}
    texts, langs = [], []
    for lang, letters in scripts.items():
        words = ["".join(letters[(k + j) % 5] for j in range(n)) for k in range(5) for n in range(4, 12)]
        texts += [" ".join(random.Random(k).choices(words, k=80)) for k in range(40)]
        draw = random.Random(0)
        texts.append(" ".join("".join(draw.choices(letters, k=6)) for _ in range(80)))
        langs += [lang] * 41
    kept = {r.doc_id: r.kept for r in perplexity_rules.judge_quality(documents(spark, texts, langs)).collect()}
    assert sorted(k for k in kept if not kept[k]) == [40, 81, 122]


def test_quality_rejects_random_marks_and_keeps_prose(spark):
    texts = [prose(k, 100, "abcde") for k in range(60)]
    texts += [" ".join(w + "#%" for w in prose(99, 100, "abcde").split()), *ODD_TEXTS, "a b c " * 40]
    langs = [None if k % 2 else "en" for k in range(len(texts))]
    got = {r.doc_id: r for r in perplexity_rules.judge_quality(documents(spark, texts, langs)).collect()}
    assert all(got[k].kept for k in range(60)) and not got[60].kept and not got[60].base_failed
    assert all(got[k].base_failed and not got[k].kept for k in (61, 62, 63, 64, 65, 69))
    assert perplexity_rules.judge_quality(documents(spark, texts).limit(0)).count() == 0


def without_repeats(texts: list[str | None], width: int) -> list[tuple[int, int, int, str]]:
    """Every string of ``width`` bytes counted one by one."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + width] for d in data for k in range(len(d) - width + 1))
    result = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - width + 1):
            if seen[d[k : k + width]] > 1:
                gone[k : k + width] = True
        kept = bytes(c for c, g in zip(d, gone, strict=False) if not g)
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) > 0).sum())
        result.append((len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return result


@pytest.mark.parametrize("large", [repeated_passages.LARGE_BUCKET, 1])
def test_repeated_passages_equal_a_count_of_all_strings(spark, large):
    passage = prose(9, 60, "abé")
    texts = [prose(k, 50) + passage[k : 250 + k] + prose(k + 50, 50) for k in range(20)]
    texts += ["ab" * 400, "x" * 201, "x" * 200, passage[:199], *ODD_TEXTS]
    cleaned = repeated_passages.remove_repeats(documents(spark, texts), large=large).orderBy("doc_id").collect()
    got = [(r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in cleaned]
    assert got == without_repeats(texts, 200)


def test_suffix_blocks_find_equal_windows_at_any_distance():
    draw = np.random.default_rng(1)
    text = draw.integers(97, 99, 3000).astype(np.uint8)
    text[1000:1300], text[2001:2301] = text[100:400], text[101:401]
    starts = np.arange(len(text) - 50)
    seen = Counter(text[k : k + 50].tobytes() for k in starts)
    want = [seen[text[k : k + 50].tobytes()] > 1 for k in starts]
    assert suffix_blocks.repeated_windows(text, starts, 50).tolist() == want


def test_pipeline_applies_every_decision(spark, tmp_path):
    item = prose(500, 40)
    texts = [prose(k, 100) for k in range(60)] + [prose(3, 100), "12345", None, prose(70, 60) + " " + item]
    root = str(tmp_path)
    documents(spark, texts).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted(r.doc_id for r in docs.collect()) == list(range(60))
    tokens = corpus_pipeline.run(spark, root).orderBy("doc_id").collect()
    assert [r.doc_id for r in tokens] == list(range(60)) and tokens[0].start == 0


def test_pipeline_takes_repeated_rows_and_rows_without_an_id(spark, tmp_path):
    item, root = prose(500, 40), str(tmp_path)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    clean = [(k if k < 10 else None, prose(k, 128)) for k in range(20)] + [(5, prose(30, 128))]
    repeated = [*clean, clean[3], clean[3], clean[12]]
    copies = [(None, prose(40, 60) + " " + item), (4, prose(41, 60) + " " + item)]
    rows = [(k, t, "en", "s", len(t)) for k, t in repeated + copies]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")

    def texts(stage, rows):
        return Counter((r.doc_id, r.text) for r in stage(spark, rows, root).collect())

    assert texts(corpus_pipeline.drop_near_duplicates, docs) == Counter(clean + copies)
    assert texts(corpus_pipeline.drop_benchmark_copies, docs) == Counter(repeated)
    assert texts(corpus_pipeline.mix_to_weights, docs) == Counter(repeated + copies)
    tokens = corpus_pipeline.run(spark, root).collect()
    assert Counter(r.doc_id for r in tokens) == Counter(k for k, _ in clean)


def test_held_out_documents_follow_the_checksum(spark):
    from textsift.llm.tables import held_out

    got = spark.range(50).select(held_out(F.col("id")).alias("out")).collect()
    assert [r.out for r in got] == [zlib.crc32(str(k).encode()) % 4 == 2 for k in range(50)]


def test_language_stage_keeps_columns_of_any_name_and_corpora_without_languages(spark, tmp_path):
    rows = [(k, prose(k, 80), "en" if k % 2 else "de", 0.123, "kept") for k in range(8)] + [(9, None, "en", 0.5, "gone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string")
    kept = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {(r.score, r.lang_pred) for r in kept.collect()} == {(0.123, "kept")}
    upper = docs.withColumnRenamed("score", "Score")
    assert corpus_pipeline.identify_language(spark, upper, str(tmp_path)).count() == 8
    unknown = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_language(spark, unknown, str(tmp_path)).count() == 9


def test_mix_meets_the_targets_of_small_sources(spark):
    sizes = {"a": [4000, 1000], "b": [10], "c": [40, 40], "d": [100], "e": [1999, 1], "f": []}
    rows = [(10 * k + i, prose(k, n), name) for k, (name, ns) in enumerate(sizes.items()) for i, n in enumerate(ns)]
    docs, mix = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = docs.collect()
    for name in "abcde":
        rows = [r for r in found if r.source == name]
        assert sum(r.taken for r in rows) == round(rows[0].target)
        assert all(r.taken <= 3 * r.size for r in rows)
    slots = mix.groupBy("slot").agg(F.sum("words").alias("words")).collect()
    assert max(r.words for r in slots) == source_mix.BLOCK_WORDS
    assert sum(r.words < source_mix.BLOCK_WORDS for r in slots) <= 5


def test_language_stage_hands_each_text_over_once(spark, monkeypatch):
    handed = []
    predict = corpus_pipeline.predict_language
    monkeypatch.setattr(corpus_pipeline, "predict_language", lambda rows, filters: handed.append(rows) or predict(rows, filters))
    docs = documents(spark, [prose(k, 60, "abcde") for k in range(20)], ["en"] * 20)
    assert sorted(corpus_pipeline.identify_language(spark, docs, "").collect()) == sorted(docs.collect())
    assert len(handed[0].columns) == len(docs.columns)
    assert not any(kind.startswith("struct") for _, kind in handed[0].dtypes)

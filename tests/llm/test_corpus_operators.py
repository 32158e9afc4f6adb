"""Corpus operators against plain Python on small made-up texts, odd rows included."""

import io
import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillpoint.llm import decontamination, mixing, ngram_join, quality_rules, sharding, token_files, url_filter
from tillpoint.llm.ngram_join import near_duplicates
from tillpoint.llm.substring_dedup import remove_repeated_passages
from tillpoint.llm.url_filter import UrlRule, judge_urls
from tillpoint.llm.words import BLANKS, hash_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, words string"


def prose(seed: int, n: int) -> str:
    """Made-up words, so that texts of different seeds share next to nothing."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abdeiklmnorstu"), rng.integers(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    base = prose(1, 200)
    words = base.split()
    near = words[:150] + ["Changed"] + words[151:]
    chain = near[:20] + ["other"] + near[21:]
    rows = [
        (1, base), (2, base), (3, " ".join(near)), (4, " ".join(chain)), (5, None), (6, ""), (7, " \n\t "), (8, "Two words"),
        (9, "two  WORDS\n"), (10, prose(2, 60) + "\n" + " ".join(words[40:110])), (11, "é à 東京 🙂 \u00a0x\u2003y"),
        (12, prose(3, 5000)), (12, prose(3, 5000)), (None, base), (None, None), (13, "a b c d e f g h " * 12),
        (14, "same line here\nsame line here\n\nsame line here\n" + prose(4, 30)), (15, "###" + prose(5, 40)),
        (16, prose(6, 30) + " " + " ".join(words[10:70])),
    ]
    return [(i, t, None if i == 8 else "en", None if i in (5, 9) else f"s{(i or 0) % 3}", 1, "x", "y") for i, t in rows]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_words_are_found_and_hashed_as_their_text(texts):
    column = pa.array([t[1] for t in texts])
    found = hash_words(column, BLANKS)
    plain = [w for t in texts for w in words_of(t[1])]
    assert list(np.diff(found.bounds)) == [len(words_of(t[1])) for t in texts]
    assert len(set(zip(plain, found.hashes.tolist(), strict=True))) == len(set(plain)) == len(set(found.hashes.tolist()))


def test_rule_ledger_measures_like_plain_python(documents, texts):
    ledger = quality_rules.rule_ledger(documents)
    assert ledger.columns == [*documents.columns, "measurements", "failed_rules"]
    got = Counter((r.doc_id, r.text, r.measurements.n_words, r.measurements.n_repeat_words, r.measurements.n_dup_lines,
                   r.measurements.n_symbols, r.measurements.word_chars) for r in ledger.collect())
    want = Counter()
    for doc_id, text, *_ in texts:
        words = words_of(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        want[(doc_id, text, len(words), len(covered), len(lines) - len(set(lines)),
              len(re.findall(r"[#*$%&|<>]", text or "")), sum(map(len, words)))] += 1
    assert got == want


def test_ablation_counts_what_each_rule_rejects(documents):
    ledger = quality_rules.rule_ledger(documents)
    rows = {r.rule: r for r in quality_rules.ablation(ledger, quality_rules.STANDARD).collect()}
    failed = [r.failed_rules for r in ledger.collect()]
    for bit, rule in enumerate(quality_rules.RULES):
        assert rows[rule.name].failing == sum(f >> bit & 1 for f in failed)
        assert rows[rule.name].failing_alone == sum(f == 1 << bit for f in failed)
    with pytest.raises(ValueError):
        quality_rules.Policy("typo", 1, ("no_such_rule",)).mask()


def filled(sizes, weights, total, epochs):
    """Water-filling round by round: clamp what is above its cap, share the rest again."""
    targets, clamped = {}, set()
    while True:
        left = total - sum(epochs * sizes[s] for s in clamped)
        free = [s for s in sizes if s not in clamped]
        share = sum(weights[s] for s in free)
        targets = {s: epochs * sizes[s] if s in clamped else left * weights[s] / share for s in sizes}
        above = {s for s in free if targets[s] > epochs * sizes[s]}
        if not above:
            return targets
        clamped |= above


def test_mix_reaches_the_targets_of_plain_water_filling(documents, texts):
    rows = mixing.mix_sources(documents, (3.0, 1.0, 2.0)).collect()
    again = mixing.mix_sources(documents.repartition(5), (3.0, 1.0, 2.0)).collect()
    key = lambda r: (r.doc_id or 0, r.text or "", r.taken)
    assert sorted(map(key, rows)) == sorted(map(key, again))
    sizes = Counter()
    for t in texts:
        sizes[t[3]] += len(words_of(t[1]))
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = filled(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    taken = Counter()
    for r in rows:
        assert r.size == len(words_of(r.text)) and r.taken <= 2 * r.size
        assert r.target == pytest.approx(want[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 2 for s in sizes)


def test_shards_are_even_and_numbered_without_gaps(spark, documents):
    rows = [(i, prose(i, 5 + i % 40), "en", f"s{i % 4}", 1, "x", "y") for i in range(600)] + [(7, "again", None, None, None, None, None)] * 300
    shards = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), 7).collect()
    sizes, slots = Counter(), {}
    for r in shards:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(shards) == 900 and set(sizes) == set(range(7))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in shards)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(documents, 24).count() == documents.count()


def test_all_texts_of_an_id_are_compared(spark):
    one, two = prose(1, 200), prose(2, 200)
    rows = [(1, one), (2, one + " more"), (2, two), (3, two + " more"), (4, prose(3, 50))]
    groups = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in groups) == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]


def test_near_copies_are_grouped_without_listing_their_pairs(spark, monkeypatch):
    """Made-up near copies of one text: each has one word of its own, and some have more."""
    words = prose(1, 200).split()
    rows = []
    for i in range(600):
        copy = list(words)
        for k in range(1 if i % 50 else 30):
            copy[(i * 7 + k * 6) % 200] = f"own{i}x{k}"
        rows.append((i, " ".join(copy)))
    seen, components = [], ngram_join.connected_components
    monkeypatch.setattr(ngram_join, "connected_components", lambda links: seen.append(links.count()) or components(links))
    groups = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85, group_limit=100).collect()
    assert {r["doc_id"]: r["component_id"] for r in groups} == {i: i if i % 50 == 0 else 1 for i in range(600)}
    assert max(seen) < 20 * len(rows)


def test_long_texts_with_few_common_passages_are_no_candidates(spark, monkeypatch):
    """Made-up long texts, each of 30 out of 300 passages: two of them have about three in common."""
    passages = [prose(i, 150) for i in range(300)]
    rows = [(i, " ".join(passages[k] for k in np.random.default_rng(i).choice(300, 30, replace=False))) for i in range(30)]
    seen, components = [], ngram_join.connected_components
    monkeypatch.setattr(ngram_join, "connected_components", lambda links: seen.append(links.count()) or components(links))
    groups = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert all(r["doc_id"] == r["component_id"] for r in groups)
    assert seen == [0]


def test_long_texts_link_with_shorter_ones_up_to_the_bound(spark):
    """The shingles of a text's beginning are a part of the text's, so their share is the similarity."""
    rows, linked = [], {}
    for k, n in enumerate((250, 256, 290, 301, 1023, 1030, 1200, 4100, 4800)):
        words = prose(k, n + 3).split()
        least = -(-85 * n // 100)
        for j, size in enumerate((n, least, least - 1)):
            rows.append((10 * k + j, " ".join(words[:size + 3]) if j < 2 else " ".join(words[-size - 3:])))
        linked |= {10 * k: 10 * k, 10 * k + 1: 10 * k, 10 * k + 2: 10 * k + 2}
    groups = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in groups} == linked


def test_keys_of_a_set_do_not_depend_on_the_sets_beside_it():
    rng = np.random.default_rng(3)
    sizes = np.array([5, 0, 300, 1, 256, 5000, 0])
    sets = [np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64)) for n in sizes]
    frequency = [rng.integers(0, 9, n) for n in sizes]
    together = ngram_join._keys_and_parts(np.concatenate(sets), sizes, np.concatenate(frequency), 85)
    for k in range(len(sets)):
        alone = ngram_join._keys_and_parts(sets[k], sizes[k:k + 1], frequency[k], 85)
        assert [a.to_pylist() for a in alone] == [t[k:k + 1].to_pylist() for t in together]
    assert together[0][0].as_py() == [int(sets[0][np.argmin(frequency[0])] ^ np.uint64(1))]


@pytest.mark.parametrize("group_limit", [20_000, 1])
def test_near_duplicate_groups_match_all_pairs(documents, texts, group_limit):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(documents, 4, 85, group_limit).collect()}
    sets = {}
    for doc_id, text, *_ in texts:
        w = words_of("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.setdefault(doc_id, set()).update(tuple(w[i:i + 4]) for i in range(max(len(w) - 3, min(len(w), 1))))
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                x, y = sets[a], sets[b]
                if a is not None and b is not None and x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    assert {g for g in got if g[0] is not None} == {(i, len(sets[i]), group[i]) for i in sets if i is not None}
    assert {g[2] for g in got if g[0] is None} == {None}
    assert group[4] == 1 and group[9] == 8


def check_repeated_passages(documents, texts, window):
    first = {}
    windows = lambda w: [tuple(w[i:i + window]) for i in range(len(w) - window + 1)]
    for doc_id, text, *_ in texts:
        for w in windows(words_of(text)) if doc_id is not None else ():
            first[w] = min(first.get(w, doc_id), doc_id)
    want = Counter()
    for doc_id, text, *_ in texts:
        words = words_of(text)
        gone = {i + k for i, w in enumerate(windows(words)) if doc_id is not None and first[w] < doc_id for k in range(window)}
        want[(doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))] += 1
    assert Counter(map(tuple, remove_repeated_passages(documents, window).collect())) == want
    assert sum(n * k[2] for k, n in want.items()) > 300


def test_repeated_passages_match_plain_python(documents, texts):
    check_repeated_passages(documents, texts, 50)


def test_passages_in_changing_surroundings_match_plain_python(spark):
    rng = np.random.default_rng(7)
    pool = [prose(100 + k, int(rng.integers(5, 30))) for k in range(12)] + ["a b " * 20, "a " * 30]
    texts = [(int(rng.integers(0, 150)), " ".join(pool[k] for k in rng.integers(0, len(pool), rng.integers(1, 9)))) for _ in range(200)]
    check_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string"), texts, 20)


def test_benchmark_passages_match_plain_python(spark, documents, texts):
    words = texts[0][1].split()
    items = [(1, " ".join(words[45:60]).upper()), (2, "Two, words!"), (3, None), (None, "..."), (4, " ".join(words[100:130])), (5, "not there at all")]
    low = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    want = Counter()
    for doc_id, text, *_ in texts:
        w, hit, ids = low(text), set(), set()
        for item, phrase in items:
            p = low(phrase)
            n = min(10, len(p))
            for s in range(len(p) - n + 1) if n else ():
                for i in range(len(w) - n + 1):
                    if w[i:i + n] == p[s:s + n]:
                        hit |= set(range(i, i + n))
                        ids.add(str(item))
        want[(doc_id, len(w), len(hit), ",".join(sorted(ids)))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for per_search in (20_000, 2):
        found = decontamination.find_benchmark_text(documents, benchmark, F.col("doc_id"), items_per_search=per_search)
        got = Counter((r["key"], r["n_words"], r["n_hit"], ",".join(r["items"])) for r in found.collect())
        assert got == want
    assert Counter(k[2] > 0 for k in want)[True] >= 7


def test_proximity_search_tolerates_moved_words(spark):
    documents = spark.createDataFrame([(1, "red green very blue"), (2, "red blue"), (3, "green red blue")], "doc_id long, text string")
    index = decontamination.build_index(documents, F.col("doc_id"))
    wanted = decontamination.phrases([("c", "red green blue")])
    hits = lambda t: {r["key"] for r in decontamination.search(index, wanted, t).collect() if r["matches"]}
    assert hits(0) == set() and hits(1) == {1}


def test_token_files_return_what_the_tokenizer_gives(spark, documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(documents, path)
    got = sorted((r["doc_id"] or 0, r["n_tokens"], r["ids_crc32"]) for r in token_files.read_token_files(files).collect())
    tokenizer = token_files.PieceEncoder(path).tokenizer
    ids = [(t[0] or 0, tokenizer.encode(t[1] or "", add_special_tokens=False).ids + [0]) for t in texts]
    assert got == sorted((i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids)


def test_new_pieces_are_encoded_a_few_thousand_at_once(monkeypatch):
    encoder = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = " ".join(f"piece{n}" for n in range(20_000))
    seen, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: seen.append(len(texts)) or encode(texts))
    ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode([text]) == [np.array(ids, "<u4").tobytes()]
    assert sum(seen) == 20_000 and max(seen) < 10_000


def test_pieces_are_cut_only_where_the_tokenizer_cuts():
    encoder = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up strings of everything that can stand at a cut, in all orders.
    parts = ["word", "É", "e\u0301", " ", "\n", "  ", "\xa0", "\x00", "'s", "don't", ",", '!"', "7", "\u4e2d", "<|endoftext|>", "text|>"]
    texts = ["".join(p) for n in (1, 2, 3) for p in itertools.product(parts, repeat=n)]
    ids = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert encoder.encode(texts) == [np.array(i, "<u4").tobytes() for i in ids]


def test_words_before_punctuation_are_encoded_once(monkeypatch):
    encoder = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    seen, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda pieces: seen.extend(pieces) or encode(pieces))
    encoder.encode(["a river, a river. a river! a river"])
    assert sum("river" in p for p in seen) == 1


def test_the_last_level_of_a_token_file_has_no_bitmap():
    ids = np.full(64_000, 300, "<u4")
    packed = token_files.file_bytes([1], np.array([0, 64_000]), [token_files.pack_levels(ids)])
    assert len(packed) < 2.2 * len(ids)  # two chunks and one flag each


def test_single_tokens_are_read_without_the_rest():
    ids = np.random.default_rng(0).choice([3, 255, 256, 50_000, 70_000_000], 5000).astype("<u4")
    packed = token_files.file_bytes([4, None], np.array([0, 10, 5000]), [token_files.pack_levels(p) for p in (ids[:10], ids[10:])])
    file = token_files.TokenFile(io.BytesIO(packed))
    assert file.documents()[0] == [4, None]
    assert (file.tokens() == ids).all()
    assert [file.token(i) for i in range(0, 5000, 7)] == ids[::7].tolist()


def test_urls_follow_the_longest_rule_and_the_models_beyond(spark):
    rules = (UrlRule("com", "/", "allow"), UrlRule("shop.com", "/en/", "block"), UrlRule("net", "/", "block"))
    urls = [f"http://news{i}.com/story/{i}" for i in range(40)] + [f"http://pills{i}.net/buy/{i}" for i in range(40)]
    odd = [None, "", "no scheme", "HTTP://A.Shop.COM/en/x?y#z", "http://shop.com/en", "http://xshop.com/en/", "x://h#f", "http://com",
           "http://news.org/story/5", "http://pills.org/buy/5"]
    rows = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(odd + urls)], "page_id long, url string, score string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(rows, rules).collect()}
    assert got[0] == got[1] == ("", "", None, "block") and got[2][:3] == ("", "", None)
    assert got[3] == ("a.shop.com", "/en/x", "shop.com/en/", "block")
    assert got[4][2:] == ("com/", "allow") and got[5][2:] == ("com/", "allow")
    assert got[6][:3] == ("h", "", None) and got[7][:3] == ("com", "", None)
    assert got[8][3] == "allow" and got[9][3] == "block"


def test_characters_of_urls_are_not_broadcast(spark, monkeypatch, capsys):
    frames, keep = {}, url_filter.stored
    monkeypatch.setattr(url_filter, "stored", lambda df, name: frames.update({name: df}) or keep(df, name))
    rows = spark.range(200).selectExpr("concat('https://a.com/', id) AS url")
    assert judge_urls(rows, (UrlRule("com", "/1", "block"),)).count() == 200
    frames["url-scores"].explain()
    joins = re.findall(r"(\w+Join) \[", capsys.readouterr().out)
    assert joins[0] == "SortMergeJoin"


def test_empty_tables_give_empty_results(spark, nothing):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (quality_rules.rule_ledger(nothing), mixing.mix_sources(nothing, (1.0,)), sharding.shard_documents(nothing, 4),
                   near_duplicates(nothing), remove_repeated_passages(nothing),
                   decontamination.find_benchmark_text(nothing, benchmark, F.col("doc_id")),
                   token_files.read_token_files(token_files.write_token_files(nothing, path)),
                   judge_urls(nothing.withColumnRenamed("text", "url"), ())):
        assert result.count() == 0

"""Corpus jobs against brute force on small invented documents, odd rows included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlake.llm import (chat, fingerprints, lines, mixing, packing, quality, scoring, sharding,
                           simhash, windows)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row int"


def invented_texts():
    """Made up: random words with copies, near copies, shared lines and odd texts."""
    dice = random.Random(7)
    syllables = ["an", "bo", "cé", "du", "er", "fi", "go", "ha"]
    word = lambda: "".join(dice.choices(syllables, k=dice.randint(1, 4)))
    text = lambda n: "\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(n))
    texts = [text(dice.randint(1, 12)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[4] + " " + word(), texts[5].replace(".", "!", 1)]
    texts += [t + "\n \tAll rights RESERVED here \n" + texts[6][:150] for t in texts[10:24]]
    return texts + [None, "", " \n\t", "one", "two words", "\x1c a\x00b", "ab" * 3000, "Go " * 400]


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").sortWithinPartitions(
        "doc_id")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_quality_rules_count_as_by_hand(spark, docs, texts):
    trusted = docs.filter("doc_id < 20").select("doc_id")
    found = by_id(quality.text_rules(docs, quality.fit_weights(docs, trusted)).select(
        "row.doc_id", "rules.*"))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(zip(words, words[1:], words[2:]))
        again = {k for j in range(len(words) - 2) if seen[tuple(words[j:j + 3])] > 1
                 for k in (j, j + 1, j + 2)}
        full = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(full) - len(set(full)), len(again))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_rules_tell_junk_from_trusted_text(spark):
    dice = random.Random(1)
    plain = [" ".join(dice.choices("the sun is on a red hill and we go".split(), k=80))
             for _ in range(60)]
    junk = [" ".join(w.upper() + "$$" for w in t.split()) for t in plain[:30]]  # made up junk
    rows = spark.createDataFrame(list(enumerate(plain + junk)), "doc_id long, text string")
    weights = quality.fit_weights(rows, rows.filter("doc_id < 30").select("doc_id"), buckets=64)
    score = {r.doc_id: r.score for r in quality.text_rules(rows, weights).select(
        "row.doc_id", "rules.score").collect()}
    assert max(score[i] for i in range(60, 90)) < quality.THRESHOLD < min(
        score[i] for i in range(60))


def dropped(texts, limit=10):
    key = lambda x: x.encode().strip().lower()
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} - {b""})
    return ["\n".join(x for x in (t or "").split("\n") if seen[key(x)] < limit) for t in texts]


@pytest.mark.parametrize("filters_fit", [True, False])
def test_frequent_lines_go(docs, texts, monkeypatch, filters_fit):
    if not filters_fit:
        monkeypatch.setattr(lines, "FILTER_BYTES", -1)
    clean = lines.drop_frequent_lines(docs, lines.update_index(None, added=docs)).collect()
    want = dropped(texts)
    assert {r.row.doc_id: r.clean for r in clean} == dict(enumerate(want))
    assert any("RESERVED" in (t or "") and "RESERVED" not in w for t, w in zip(texts, want))


def test_line_index_forgets_deleted_documents(docs):
    some, more = docs.filter("doc_id < 50"), docs.filter("doc_id >= 50")
    first = lines.update_index(None, added=some, min_documents=3)
    back = lines.update_index(lines.update_index(first, added=more), removed=more)
    table = lambda df: {tuple(map(bytes, r[1:2])) + (r[2],) for r in df.collect()}
    assert table(first.counts) == table(back.counts)
    clean = lambda index: {r.row.doc_id: r.clean for r in
                           lines.drop_frequent_lines(docs, index).collect()}
    assert clean(first) == clean(back)


def test_cuckoo_filter_adds_and_removes():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(3000)]
    held = lines.CuckooFilter.of(keys[:2000])
    assert all(k in held for k in keys[:2000])
    for k in keys[:1000]:
        held.remove(k)
    assert all(k in held for k in keys[1000:2000]) and sum(k in held for k in keys[:1000]) < 3


def test_simhash_groups_equal_all_pairs(docs, texts):
    found = by_id(simhash.near_duplicate_groups(docs))
    prints = np.array([found[i].fingerprint for i in range(len(texts))], np.int64).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    group = np.arange(len(texts))
    for _ in texts:
        group = np.array([group[n].min() for n in near])
    assert [found[i].component_id for i in range(len(texts))] == group.tolist()
    kept = {r.doc_id for r in simhash.one_of_each_group(docs).collect()}
    assert kept == set(group.tolist())


def test_unrelated_texts_stay_whatever_their_ids(spark):
    dice = random.Random(4)
    # Made-up texts; the last two differ in a few words of many, so they are near duplicates.
    texts = [" ".join(f"w{dice.randrange(10**6)}" for _ in range(400)) for _ in range(5)]
    bits = lambda t: (simhash.fingerprint(t) ^ simhash.fingerprint(texts[4])).bit_count()
    near = next(t for n in range(400) if 0 < bits(t := texts[4] + " end" * (n % 9) + f" {n}") <= 3)
    docs = spark.createDataFrame(list(zip([None, None, 1, 1, 1, 1], [*texts, near])),
                                 "doc_id long, text string")
    kept = [r.text for r in simhash.one_of_each_group(docs).collect()]
    assert len(kept) == 5 and set(texts[:4]) < set(kept)
    assert simhash.near_duplicate_groups(docs).count() == 6


def test_anchors_connect_dense_and_sparse_fingerprints():
    dice = np.random.default_rng(3)
    far = dice.integers(0, 1 << 63, 300, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << dice.integers(0, 64, (3, 900)).astype(np.uint64))
    prints = np.unique(np.concatenate([far, far[dice.integers(0, 9, 900)] ^ flips]))
    a, b = simhash.links_at_anchors(*simhash.anchors(prints))
    assert (np.bitwise_count(a ^ b) >= 1).all()

    def groups(pairs):
        root = {x: x for x in prints.tolist()}
        def top(x):
            while root[x] != x:
                x = root[x]
            return x
        for x, y in pairs:
            root[top(x)] = top(y)
        return {frozenset(x for x in root if top(x) == t) for t in {top(x) for x in root}}

    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    assert groups(zip(a.tolist(), b.tolist())) == groups((prints[i].item(), prints[j].item())
                                                         for i, j in near)


def test_mix_meets_targets_and_repeats_itself(docs, texts):
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(texts) and rows and max(r.repeats for r in rows) <= 3
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs).collect()))
    total, target = Counter(), {}
    for r in rows:
        total[r.source_size] += r.repeats * r["size"]
        target[r.source_size] = r.target
    assert all(abs(total[s] - t) < 0.03 * t + 5 for s, t in target.items())
    assert sum(r.repeats for r in rows) == mixing.mixed_documents(docs).count()


def test_mix_flies_again_until_a_source_has_one_block(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 40)
    monkeypatch.setattr(mixing, "MERGED", 3)
    test_mix_meets_targets_and_repeats_itself(docs, docs.collect())


def test_source_targets_share_what_full_sources_leave():
    got = mixing.source_targets({"a": 10, "b": 100, None: 100})
    assert got == {"a": 30.0, "b": 120.0, None: 60.0}


def test_packing_keeps_every_token_in_order(docs, texts):
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, length=64).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == np.cumsum([0] + [n for _, n in held])[:-1].tolist()
        assert sum(n for _, n in held) <= 64


def test_remembered_words_encode_like_whole_texts():
    encode = packing.encoder(packing.default_tokenizer())
    # Made-up texts with marks, separators and letters that change when normalised.
    texts = ["", "don't it's DON'T. a_. 3.14. 99%", "a.\x1cb.. c!", "\u0130stanbul \u0958 x",
             "<|endoftext|> a<|startoftext|>|", "x y.\xa0z e\u0301 \u1112\u1161\u11ab", "a" * 5000]
    for _ in range(2):
        assert [ids.tolist() for ids in encode(texts)] == [
            encode.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_best_cuts_cost_least():
    dice = random.Random(2)
    for _ in range(50):
        at = np.cumsum([dice.randint(1, 5) for _ in range(9)]).tolist()
        cost = [dice.choice([0, 2, 5]) for _ in at]
        def price(cuts):
            ends = [0, *cuts]
            sizes = [b - a for a, b in zip(ends, ends[1:])]
            return sum(8 - s + cost[at.index(c)] for s, c in zip(sizes, cuts)) if max(
                sizes) <= 8 else 10**9
        every = ([a for k, a in enumerate(at[:-1]) if m >> k & 1] + at[-1:] for m in range(256))
        assert price(packing.best_cuts(at, cost, 8)) == min(map(price, every))


def test_repeated_passages_go(docs, texts):
    found = by_id(windows.remove_repeats(docs))
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        assert bytes(found[i].kept) == bytes(x for x, g in zip(data, gone) if not g), i
        assert found[i].n_removed == sum(gone)
        assert found[i].n_spans == len(re.findall(b"\1+", bytes(gone)))


def test_similar_strings_hash_apart():
    pairs = np.array([(a, b) for a in range(256) for b in range(256)], np.uint8)
    assert len(np.unique(windows.span_hashes(pairs.ravel(), 2)[::2])) == 1 << 16


def test_a_passage_amid_different_texts_is_spread(spark, monkeypatch):
    dice = random.Random(5)
    # Made up: one passage in every text, different letters around it.
    other = lambda: "".join(dice.choices("abcdefgh ", k=dice.randint(90, 200)))
    passage = other() + other()
    texts = [other() + passage + other() for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    monkeypatch.setattr(windows, "SAMPLE", 2, raising=False)
    monkeypatch.setattr(windows, "CROWDED", 20, raising=False)
    whole = windows.sort_passages

    def watched(batches):
        held = list(batches)
        most = Counter(g for b in held for g in b.column("gram").to_pylist())
        assert max(most.values(), default=0) < 150
        yield from whole(iter(held))

    monkeypatch.setattr(windows, "sort_passages", watched)
    test_repeated_passages_go(docs, texts)


def test_fingerprints_tell_edits(docs, texts):
    rows = fingerprints.with_successor(fingerprints.fingerprints(docs)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.next.text == (texts[(r.doc_id + 1) % len(texts)] or "")
    roots = {r.doc_id: r.fingerprint for r in rows}
    assert all((roots[i] == roots[j]) == ((texts[i] or "") == (texts[j] or ""))
               for i in roots for j in roots)


def test_changed_paragraphs_locate_an_edit(spark):
    pair = spark.createDataFrame([(0, "A b. C.\nD e.\n\nF g."), (1, "A b. C.\nD x.\n\nF g.")],
                                 "doc_id long, text string")
    rows = fingerprints.with_successor(fingerprints.fingerprints(pair))
    got = rows.filter("doc_id = 0").select(
        fingerprints.changed_paragraphs(rows["fingerprint"], rows["next.fingerprint"]),
        fingerprints.likeness(rows["fingerprint"], rows["next.fingerprint"])).first()
    assert got[0] == [1] and 0 < got[1] < 1


def test_shards_balance_and_keep_copies_together(docs, texts):
    rows = by_id(sharding.shard_documents(docs, 4))
    sizes, slots = Counter(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert (rows[i]["size"], rows[i].text_crc32) == (len(data) + 16, zlib.crc32(data))
        sizes[rows[i].shard] += rows[i]["size"]
        slots.setdefault(rows[i].shard, []).append(rows[i].slot)
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert rows[3].shard == rows[40].shard == rows[41].shard


def test_every_speaker_becomes_the_assistant(spark):
    turns = [(1, 0, "system", "Rules"), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None),
             (1, 3, None, "?"), (2, 0, "system", "Alone")]  # a made-up chat
    rows = chat.rotate_perspectives(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conversation, r.perspective) for r in rows} == {(1, "ann"), (1, "bob")}
    own = sorted((r for r in rows if r.perspective == "ann"), key=lambda r: r.start)
    text = "".join(r.rendered for r in own)
    assert [r.role for r in own] == ["system", "assistant", "user", "user"]
    assert [r.name for r in own] == [None, None, "bob", None]
    assert text[own[1].trained_from:own[1].trained_to] == "Hi < |im_end|><|im_end|>"


def test_empty_tables_give_empty_results(no_docs):
    for df in (quality.keep_good_documents(no_docs, no_docs), lines.without_frequent_lines(no_docs),
               simhash.one_of_each_group(no_docs), mixing.mixed_documents(no_docs),
               packing.pack(no_docs, packing.default_tokenizer()), windows.remove_repeats(no_docs),
               scoring.score_texts(no_docs, no_docs), sharding.shard_documents(no_docs),
               fingerprints.with_successor(fingerprints.fingerprints(no_docs))):
        assert df.count() == 0


def test_repeated_rows_and_missing_ids_stay(spark):
    text = "a few words that are long enough to count for something here " * 3
    docs = spark.createDataFrame([(1, text, "s"), (1, text, "s"), (1, "other", "s"), (None, text, None)],
                                 "doc_id long, text string, source string")
    for df in (lines.without_frequent_lines(docs), simhash.near_duplicate_groups(docs),
               mixing.mix(docs), windows.remove_repeats(docs), scoring.score_texts(docs, docs),
               sharding.shard_documents(docs),
               fingerprints.with_successor(fingerprints.fingerprints(docs))):
        assert df.count() == 4

"""The suffix tree's scores against a plain one, kept in dictionaries of word tuples."""

import random
from collections import Counter, defaultdict
from math import log, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import scoring

SCHEMA = "doc_id long, text string, n long"
MIN_CONTEXT, MIN_SEEN = 12, 2


def made_up_texts():
    """Made up: each word depends on the one or two before it, some words occur once."""
    dice = random.Random(3)
    texts = []
    for i in range(400):
        words = ["Sun"]
        while len(words) < 30 and words[-1] != "stop":
            after = {"sun": ["rise", "rise", "set"], "rise": ["and", "over"], "set": ["and"],
                     "and": ["sun", "moon"] if words[-2:-1] == ["rise"] else ["moon", "stop"],
                     "moon": ["set", "over"]}.get(words[-1].lower(), ["sun", "moon", f"x{i}", "stop"])
            words.append(dice.choice(after))
        texts.append(" ".join(words))
    return texts + [None, "", " \n\t", "sun", "Äpfel äpfel", "a\x00b", "rise and " * 20_000]


def plain_tree(training):
    """A function from a token and all before it to its probability."""
    seen = defaultdict(Counter)
    for text in training:
        for i, word in enumerate(text):
            for k in range(scoring.DEPTH + 1):
                if k <= i + 1:
                    seen[tuple(["", *text][i + 1 - k:i + 1])][word] += 1
    root = seen[()]
    total = sum(root.values())
    unknown = (sum(n == 1 for n in root.values()) + 0.5) / (total + 1)
    base = lambda w: root[w] / total * (1 - unknown) if root[w] else unknown
    kept = {}

    def share(context, word):
        while context not in kept and context:
            context = context[1:]
        if not context:
            return base(word)
        after, of = kept[context]
        spare = (of - sum(after.values()) + len(after)) / (of + len(after))
        return spare * base(word) + (after[word] / (of + len(after)) if word in after else 0)

    for context in sorted(seen, key=len)[1:]:
        of = sum(seen[context].values())
        after = {w: n for w, n in seen[context].items() if n >= MIN_SEEN}
        if of < MIN_CONTEXT or not after:
            continue
        before = {w: share(context[1:], w) for w in after}
        gain = sum(n * log(n / of / before[w]) for w, n in after.items())
        rest, others = of - sum(after.values()), 1 - sum(before.values())
        if rest > 0 and others > 0:
            gain += rest * log(rest / of / others)
        if gain > len(after) / 2 * log(of + 1):
            kept[context] = after, of
    assert {len(c) for c in kept} == {1, 2}
    return share


def words_of(text):
    return [w.decode("utf-8") for w in (text or "").encode().lower().split()] + [""]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.mark.parametrize("limit", [scoring.TREE_LIMIT, 40, -1])
def test_every_token_is_scored_by_its_longest_kept_context(docs, texts, monkeypatch, limit):
    monkeypatch.setattr(scoring, "TREE_LIMIT", limit)
    found = {r.doc_id: r for r in scoring.score_texts(
        docs, docs.filter("doc_id % 5 != 1"), min_context=MIN_CONTEXT, min_seen=MIN_SEEN).collect()}
    training = [words_of(t) for i, t in enumerate(texts) if i % 5 != 1]
    share = plain_tree(training)
    seen = Counter(w for t in training for w in t)
    total, kinds = sum(seen.values()), len(seen)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        tokens = words_of(text)
        want = sum(log10(share(tuple(["", *tokens][max(0, k + 1 - scoring.DEPTH):k + 1]), w))
                   for k, w in enumerate(tokens))
        base = sum(log10((seen[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens)
        assert found[i].score == pytest.approx(want, rel=1e-5), text
        assert found[i].base_score == pytest.approx(base, rel=1e-9)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(tokens), total)
        assert found[i].n_known == sum(w in seen for w in tokens)
    # Odd texts aside, held-out texts follow the same rules as the training texts.
    held_out = [r for i, r in found.items() if i % 5 == 1 and i < 400]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)


def test_a_large_tree_is_joined_only_where_the_tasks_lack_a_word(docs, monkeypatch):
    names, stored = [], scoring.stored
    monkeypatch.setattr(scoring, "TREE_LIMIT", 40)
    monkeypatch.setattr(scoring, "stored", lambda df, name: names.append(name) or stored(df, name))
    scoring.score_texts(docs, docs, min_context=MIN_CONTEXT, min_seen=MIN_SEEN).count()
    assert "suffix-tree" in names and "tokens" not in names
    tree = scoring.grow_tree(docs, scoring.counted(docs, 0).select("word", "n", (F.col("n") / 1e5).alias(
        "share")), min_context=MIN_CONTEXT, min_seen=MIN_SEEN)
    sent, rest = scoring.shared_out(tree)
    assert 0 < len(sent[0]) <= 40 and len(sent[0]) + rest.count() == tree.count() and rest.count() > 0
    keys = rest.select("key").toPandas().key.to_numpy().view("uint64")
    bits = scoring.marks(rest)
    assert scoring.marked(bits, keys).all() and not scoring.marked(bits, ~keys).any()


@pytest.mark.parametrize("depth", [1, 2])
def test_repeated_sequences_are_all_found_and_travel_in_few_bytes(docs, monkeypatch, depth):
    monkeypatch.setattr(scoring, "PART_TOKENS", 5_000)
    every = {(r.context, r.word): r.n for r in scoring.counted(docs, depth).filter("context <> 0").collect()}
    words, often = scoring.frequent(scoring.counted(docs, 0))
    wanted = np.unique([c for c, _ in every])[::2]
    for contexts, common in [(None, words[:0]), (None, words[:3]), ((wanted.view(np.uint64),), words)]:
        sent = docs.sparkSession.sparkContext.broadcast((common, often))
        found = scoring.repeated(docs, depth, MIN_SEEN, contexts, sent, int(often.sum())).collect()
        assert len(found) == len({(r.context, r.word) for r in found})
        assert {(r.context, r.word): r.n for r in found} == {
            k: n for k, n in every.items() if n >= MIN_SEEN and (contexts is None or k[0] in wanted)}
    dice = np.random.default_rng(5)
    pairs = np.sort(dice.integers(0, 1_000, 5_000).astype(np.uint64)), dice.integers(
        0, 60_000, 5_000).astype(np.uint64), np.ones(5_000, np.int64)
    data = scoring.packed(*pairs)
    assert len(data) < 4 * 5_000
    assert all((a == b).all() for a, b in zip(pairs, scoring.unpacked(data, 5_000)))


def test_what_a_finished_step_exchanged_leaves_the_disk(docs, monkeypatch):
    conf, during, stored = docs.sparkSession.conf, [], scoring.stored
    monkeypatch.setattr(scoring, "stored", lambda df, name: during.append(conf.get(scoring.CLEANUP)) or stored(df, name))
    before = conf.get(scoring.CLEANUP)
    scoring.score_texts(docs, docs, min_context=MIN_CONTEXT, min_seen=MIN_SEEN)
    assert len(during) > 3 and set(during) == {"true"} and conf.get(scoring.CLEANUP) == before


def test_texts_are_scored_without_training_texts_too(docs, spark):
    nothing = docs.filter("false")
    assert scoring.score_texts(nothing, docs).count() == 0
    rows = scoring.score_texts(docs, nothing).collect()
    assert len(rows) == docs.count()
    assert all(r.base_score == 0 and r.n_known == 0 and r.score == pytest.approx(
        r.n_tokens * log10(0.5)) for r in rows)
    repeated = spark.createDataFrame([(None, "sun", 1), (None, "sun", 1), (7, "sun", 1)], SCHEMA)
    assert len({r.score for r in scoring.score_texts(repeated, docs).collect()}) == 1

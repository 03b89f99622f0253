"""Single rules of the corpus jobs that ordinary texts seldom touch."""

import os
import random

from tokenizers import Tokenizer

from fleetlake.llm import packing, quality, simhash


def test_every_letter_before_a_mark_encodes_as_the_tokenizer_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode, tokenizer = packing.WordEncoder(path), Tokenizer.from_file(path)
    letters = [c for c in map(chr, range(0x110000)) if c.isalnum()]
    for mark in ".,!?;:*$%&#|":
        texts = [" ".join(f"b{c}{mark}" for c in letters[at:at + 500]) for at in range(0, len(letters), 500)]
        whole = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        assert all(a.tolist() == b.ids for a, b in zip(encode(texts), whole))


def test_one_of_a_group_keeps_all_columns(spark):
    docs = spark.createDataFrame([(1, "one two", "a", "x"), (2, "one two", "b", "y"), (3, "three", "c", "z")],
                                 "doc_id long, text string, text_hash string, row string")
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "one two", "a", "x"), (3, "three", "c", "z")]


def test_one_threshold_fits_any_number_of_trusted_documents(spark):
    # Made up: half of the texts use one set of words, half another; few or many are trusted.
    dice = random.Random(3)
    rows = [(n, " ".join(f"{'good' if n % 2 else 'bad'}{dice.randrange(12)}" for _ in range(200)))
            for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").cache()
    for limit in (10, 100, 400):
        weights = quality.fit_weights(docs, docs.filter(f"doc_id % 2 = 1 AND doc_id < {limit}"))
        scores = {r.doc_id: r.score for r in quality.text_rules(docs, weights).select(
            "row.doc_id", "rules.score").collect()}
        assert max(s for i, s in scores.items() if i % 2 == 0) < quality.THRESHOLD
        assert min(s for i, s in scores.items() if i % 2) > quality.THRESHOLD
    assert set(quality.fit_weights(docs, docs.limit(0))) == {0.0}

"""Token alignment against a plain version that encodes whole texts."""

import os
from collections import Counter
from functools import reduce
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetlake.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
# Made up for the test: white space of all kinds, special tokens as text, scripts without spaces.
TEXTS = ["a", "", None, " ", " a", "a ", "a  b ", "\n", "a\n b", "a \nb", "  x\t y", "a▁b c",
         "<|endoftext|> x <s>", "it's  don't", "\x00 a", "a  b　 c", "a ́b",
         "日本語 テスト です", "😀😀 👩‍👩‍👧 x", "aaaa" * 300, "สวัสดีครับ" * 20, "one two two. one two two."]


def token_bytes(tokenizer, pieces, text):
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {
        chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    first = tokenizer.encode(" " + text, add_special_tokens=False).ids
    second = pieces.encode(text)
    return ([(i, bytes(letters[c] for c in tokenizer.id_to_token(i))) for i in first],
            [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
              else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in second])


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(FIRST)
    tokenizer.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=SECOND)

    def groups(text):
        """The groups of a text, found by walking along both token lists."""
        if not text:
            return []
        a, b = token_bytes(tokenizer, pieces, text)
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            return []
        out, own, place = [], ([], []), [0, 0]
        queues = [a[::-1], b[::-1]]
        while queues[0] or queues[1]:
            side = 0 if queues[0] and place[0] <= place[1] else 1
            token, data = queues[side].pop()
            own[side].append(token)
            place[side] += len(data)
            if place[0] == place[1]:
                out.append(own)
                own = ([], [])
        return out
    return groups


def named(groups):
    text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    return sha256(text.encode()).hexdigest() if groups else ""


def test_links_and_counts_equal_a_plain_version(spark, plain):
    rows = [(n, t, "x") for n, t in enumerate(TEXTS)] + [(7, "a \nb", "y"), (None, "it's one", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string")
    found = [plain(t) for _, t, _ in rows]
    links = [Counter((a, b) for x, y in groups for a in x for b in y) for groups in found]
    counts = Counter(pair for own in links for pair in own)
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    wanted = Counter(
        (row[0], sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), own.total(),
         sum(n for p, n in own.items() if counts[p] == best[p[0]]),
         sum(n * counts[p] for p, n in own.items()), named(g))
        for row, g, own in zip(rows, found, links))
    for size in (5, alignment.RANGE):  # in ranges of a few characters, and whole
        got = alignment.linked_documents(docs, FIRST, SECOND, size).collect()
        assert Counter(map(tuple, got)) == wanted


def test_rare_pairs_are_counted_as_common_ones_are(spark, monkeypatch):
    docs = spark.createDataFrame(enumerate(TEXTS), "doc_id long, text string")
    usual = alignment.linked_documents(docs, FIRST, SECOND).collect()
    monkeypatch.setattr(alignment, "COMMON_SHARE", 0.01)
    assert Counter(alignment.linked_documents(docs, FIRST, SECOND).collect()) == Counter(usual)


def test_fragments_compose_in_any_grouping(plain):
    align = alignment.aligner(FIRST, SECOND)
    join = lambda parts: reduce(lambda x, y: alignment.compose(x, y, align), parts)
    for text in filter(None, TEXTS):
        parts = [alignment.fragment(text[at:at + 3], align) for at in range(0, len(text), 3)][:60]
        text, middle = text[:3 * len(parts)], len(parts) // 2
        grouped = [join(p) for p in (parts[:middle], parts[middle:]) if p]
        for whole in (join(parts), join(grouped)):
            assert alignment.summary(alignment.whole(whole, align))["groups_sha256"] == named(plain(text))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.linked_documents(docs, FIRST, SECOND).collect() == []

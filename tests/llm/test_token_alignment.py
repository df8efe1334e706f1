"""Token alignment against both tokenizers run over whole texts."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm import token_alignment
from starmart.llm.queries import BYTE_LEVEL_FILE, PIECE_FILE, token_links
from starmart.llm.token_alignment import Aligner, TokenAlignment, score_links

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_FILE, PIECE_FILE)]


@pytest.fixture(scope="module")
def aligner():
    with open(FILES[0], "rb") as a, open(FILES[1], "rb") as b:
        return Aligner(a.read(), b.read())


@pytest.fixture(scope="module")
def whole_text():
    """Groups of a text, from whole encodings and the characters they decode to."""
    # The same vocabulary as another library reads it.
    a, b = Tokenizer.from_file(FILES[0].replace(".tiktoken", ".json")), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True

    def groups(text):
        if not text or "▁" in text:
            return []
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        lengths_a = [len(a.id_to_token(i)) for i in ids_a]
        lengths_b = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
        found, at_a, at_b, i, j = [], 0, 0, 0, 0
        end_a = end_b = 0
        while i < len(ids_a) or j < len(ids_b):
            if end_a <= end_b:
                end_a, i = end_a + lengths_a[i], i + 1
            else:
                end_b, j = end_b + lengths_b[j], j + 1
            if end_a == end_b:
                found.append((ids_a[at_a:i], ids_b[at_b:j]))
                at_a, at_b = i, j
        return found

    return groups


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


TEXTS = [None, "", " ", "  two  spaces ", "tabs\t and\n\n lines \n", "Größe, naïve café 東京 🎉", "<|endoftext|> <s> <0x0A>", "a▁b is not given back", "x" * 3000, "nul\0 and \x1c  sign", "don't we'll 12345 +-*/"]


def test_fragments_join_in_any_order(aligner):
    rng = random.Random(2)
    for _ in range(200):
        text = "".join(rng.choice(["a", "be", "É", ".", "1", " ", "  ", "\n"]) for _ in range(rng.randrange(40)))
        cuts = [0, *sorted(rng.randint(0, len(text)) for _ in range(4)), len(text)]
        parts = [aligner.fragment(text[i:j]) for i, j in zip(cuts, cuts[1:])]
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i : i + 2] = [aligner.join(parts[i], parts[i + 1])]
        assert aligner.close(parts[0]) == aligner.whole([text])[0], text


def test_groups_of_whole_texts(spark, whole_text, tiny):
    stored = [r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()]
    # Long enough to be dealt out in chunks and joined in two steps.
    rng = random.Random(3)
    long = " ".join("".join(rng.choice("abc é,\n") for _ in range(rng.randrange(12))) for _ in range(100_000))
    texts = TEXTS + stored + [long, "y" * 70_000, "z▁ " * 30_000]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, groups string")
    found = {r.doc_id: r for r in TokenAlignment(spark, *FILES).align(docs).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        groups = whole_text(text)
        assert found[n].groups == written(groups), text and text[:60]
        assert (found[n].n_a, found[n].n_b, len(found[n].links)) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))


@pytest.mark.parametrize("common", [1 << 20, 3])
def test_link_counts(spark, monkeypatch, common):
    # With few common links, most are counted the other way.
    monkeypatch.setattr(token_alignment, "COMMON_LINKS", common)
    rng = random.Random(5)
    rows = [(n, [rng.randrange(4) * 10 + rng.randrange(3) for _ in range(rng.randrange(9))]) for n in range(60)]
    counts = Counter(link for _, links in rows for link in links)
    most = {b: max(n for link, n in counts.items() if link % 10 == b) for b in range(3)}
    found = score_links(spark.createDataFrame(rows, "doc_id long, links array<long>"), 10)
    want = [(n, len(links), sum(counts[x] == most[x % 10] for x in links), sum(counts[x] for x in links)) for n, links in rows]
    assert sorted(tuple(r) for r in found.collect()) == want


def test_no_documents(spark):
    alignment = TokenAlignment(spark, *FILES)
    found = alignment.align(spark.createDataFrame([], "doc_id long, text string"))
    assert score_links(found, alignment.b_size).count() == 0


def test_stored_documents(spark, odd, whole_text):
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    aligned = [(r.doc_id, whole_text(r.text)) for r in docs]
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    want = []
    for doc, groups in aligned:
        links = [counts[a[-1], b[-1]] for a, b in groups]
        best = sum(counts[a[-1], b[-1]] == most[b[-1]] for a, b in groups)
        digest = hashlib.sha256(written(groups).encode()).hexdigest() if groups else ""
        want.append((doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups), best, sum(links), digest))
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r) for r in token_links(spark, odd).collect()), key=key) == sorted(want, key=key)

"""Token alignment against a direct comparison of byte ranges."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quantlake.llm.token_alignment import PairIndex, TokenizerPair, align_documents

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "a", "  two  spaces\n\n\ttab ", "<|endoftext|> <s> </s> <0x41> <unk>", "▁ stands for a space", "naïve café 😀 日本語 \x00\x01", "it's we'll 12,345.67",
    "tokenization of internationalization", "#" * 300, "x" * 3000, "\n" * 50,
] + ["The quick brown fox jumps over the lazy dog."] * 5


def ranges(ids, texts):
    ends = np.cumsum([len(texts[i]) for i in ids]).tolist()
    return list(zip(ids, [0, *ends], ends))


def expected(texts):
    """Each text's result, from all pairs of tokens whose ranges overlap."""
    byte_level = Tokenizer.from_file(PATHS[0])
    byte_level.encode_special_tokens = True
    pieces, tokens = SentencePieceProcessor(model_file=PATHS[1]), TokenizerPair.load(*PATHS)
    found, counts = [], Counter()
    for text in texts:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if {b"".join(tokens.a_bytes[i] for i in a), b"".join(tokens.b_bytes[i] for i in b)} != {(" " + text).encode() if text else b""}:
            a, b = [], []
        left, right = ranges(a, tokens.a_bytes), ranges(b, tokens.b_bytes)
        links = [(i, j) for i, start, end in left for j, begin, stop in right if max(start, begin) < min(end, stop)]
        counts.update(links)
        shared = sorted({end for *_, end in left} & {end for *_, end in right})
        groups = ";".join("|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in (left, right)) for low, high in zip([0, *shared], shared))
        found.append((len(a), len(b), len(shared), links, groups))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(a, b, shared, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), groups) for a, b, shared, links, groups in found]


@pytest.mark.parametrize("indexed", [1 << 20, 40, 0])
def test_equals_a_direct_comparison(spark, indexed):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id int, text string, a string, n long").repartition(5)
    rows = align_documents(docs, *PATHS, indexed_pairs=indexed).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == expected(TEXTS)
    assert rows[0].groups == rows[6].groups == ""


def test_empty_table_and_long_texts(spark):
    docs = spark.createDataFrame([(1, "ab" * 300_000), (2, " " * 300_000 + "x"), (3, "word " * 200_000)], "doc_id long, text string")
    assert align_documents(docs.limit(0), *PATHS).count() == 0
    assert all(r.n_a and r.n_links >= max(r.n_a, r.n_b) for r in align_documents(docs, *PATHS).collect())


def test_pair_index_is_minimal_and_perfect():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 64, 10_000):
        keys = np.unique(rng.integers(0, 1 << 40, size))
        index = PairIndex(keys)
        assert sorted(index.find(keys).tolist()) == list(range(len(keys)))
        assert (index.find(np.setdiff1d(rng.integers(0, 1 << 40, 1000), keys)) == -1).all()

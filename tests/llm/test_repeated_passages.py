"""Repeated passages against counting every string of 200 bytes."""

import random
from collections import Counter

import pytest

from quantlake.llm import repeated_passages
from quantlake.llm.repeated_passages import remove_repeats


def expected(texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        covered = bytearray(len(d))
        for i in range(len(d) - 199):
            if counts[d[i : i + 200]] > 1:
                covered[i : i + 200] = b"\1" * 200
        spans = sum(c and not before for c, before in zip(covered, b"\0" + covered))
        out.append((len(d), spans, bytes(x for x, c in zip(d, covered) if not c)))
    return out


def texts():
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefé \n", k=n))
    shared = [text(n) for n in (150, 199, 230, 700, 3000)]
    out = [None, "", "a" * 150, "a" * 199, "b" * 1000, "ab" * 300, "ab" * 150, text(900)]
    for _ in range(40):
        out.append("".join(rng.choice([text(rng.randint(1, 400)), rng.choice(shared)]) for _ in range(rng.randint(1, 5))))
    copy = list(shared[4])
    for _ in range(8):
        copy[rng.randrange(3000)] = "Z"
    return [*out, "".join(copy), out[7], "c" * 5000 + shared[3]]


@pytest.mark.parametrize("block, part, order", [(1 << 19, 20_000, 1 << 20), (300, 3, 2000)])
def test_equals_counting_all_strings(spark, monkeypatch, block, part, order):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeated_passages, "PART_PHRASES", part)
    monkeypatch.setattr(repeated_passages, "ORDER_BYTES", order)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts())], "doc_id long, text string, row string")
    got = {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert [got[i] for i in range(len(got))] == expected(texts())


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "x" * 10 + "word " * 60), (1, "x" * 10 + "word " * 60), (None, "y" * 150), (None, "z" * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(bytes(r.kept) for r in remove_repeats(docs).collect()) == [b"", b"", b"y" * 150, b"z" * 150]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_end_of_the_fullest_block_is_parsed_like_any_other():
    size = repeated_passages.BLOCK_BYTES
    rng = random.Random(6)
    before, long = rng.randbytes(size - 1), rng.randbytes(size + 199)
    found, alone = repeated_passages.parse([before, long]), repeated_passages.parse([long])
    assert found["trigger"][found["text"] == 1].tolist() == alone["trigger"].tolist()

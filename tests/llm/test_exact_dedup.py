"""Exact deduplication against grouping by the normalised text itself."""

import hashlib
import re
from collections import defaultdict

from quantlake.llm.exact_dedup import drop_copies, group_copies


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return sorted((i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)


def test_groups_equal_texts_of_any_length(spark):
    texts = [None, "", " ", "\t\n", "ab", "ab ", "abc", "a b", "a b", "a \n b", "é" * 9, "x" * 64, "x" * 65, "x" * 64 + "y", "xy" * 500, "xy" * 500, "xy" * 499 + "yx", "yx" + "xy" * 499]
    rows = list(enumerate(texts * 2))[::-1]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, name string, row int")
    for size in (4, 7, 4096):
        assert sorted(map(tuple, group_copies(docs, size).collect())) == expected(rows)


def test_drop_copies_keeps_one_row_and_all_columns(spark):
    rows = [(3, "a  b", "x"), (1, "a b", "y"), (2, None, None), (2, None, None), (None, "a b", "z"), (4, "c", "x"), (4, "d", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    assert sorted(drop_copies(docs).collect(), key=str) == sorted(docs.where("doc_id = 1").collect() + docs.where("doc_id = 2").limit(1).collect() + docs.where("doc_id = 4").collect(), key=str)
    assert drop_copies(docs.limit(0)).columns == docs.columns
    assert drop_copies(docs.limit(0)).count() == 0

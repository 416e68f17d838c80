"""Token counts by dynamic programming over a trie of words.

The distinct words of a batch form a trie, walked in sorted order. Each prefix is solved
once, from the solutions of its own prefixes: the last piece of its segmentation and the
number of tokens so far. Words that share a prefix share that work, and the end of each word
holds its count. A document has the sum over its words.
"""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import DataFrame

from quantlake.llm.pieces import BEGIN, Pieces
from quantlake.llm.rows import map_batches

CHUNK_CHARS = 1 << 22
#: Distinct words whose counts are kept for later texts before starting afresh.
REMEMBERED_WORDS = 600_000


def count_word_tokens(words: list[str], pieces: Pieces) -> dict[str, int]:
    """Number of tokens of each distinct word."""
    counts: dict[str, int] = {}
    lasts, tokens, previous = [BEGIN], [0], ""
    find, apart, longest = pieces.ids.get, pieces.apart, pieces.longest
    for word in sorted(words):
        shared = len(commonprefix((previous, word)))
        del lasts[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            for start in range(max(0, end - longest), end):
                piece = find(word[start:end])
                if piece is not None and apart(lasts[start], piece):
                    lasts.append(piece)
                    tokens.append(tokens[start] + 1)
                    break
            else:
                lasts.append(pieces.unknown)
                tokens.append(tokens[-1] + len(word[end - 1].encode("utf-8", "surrogatepass")))
        counts[word], previous = tokens[-1], word
    return counts


def count_tokens(texts: list[str | None], pieces: Pieces, known: dict[str, int] | None = None) -> list[int]:
    """Number of tokens of each text; 0 for a null or empty one. ``known`` keeps the counts
    of words for later calls, until there are too many."""
    out: list[int] = []
    known = {} if known is None else known
    while len(out) < len(texts):
        chunk, size = [], 0
        for text in texts[len(out) :]:
            if chunk and size + len(text or "") > CHUNK_CHARS:
                break
            chunk.append(pieces.words(text))
            size += len(text or "")
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        known |= count_word_tokens([w for w in {w for words in chunk for w in words} if w not in known], pieces)
        out += [sum(map(known.__getitem__, words)) for words in chunk]
    return out


def count_document_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``docs`` (``doc_id``, ``text``)."""
    shared = docs.sparkSession.sparkContext.broadcast(Pieces.load(model_path))
    known: dict[str, int] = {}
    work = lambda rows: {"doc_id": rows["doc_id"], "n_tokens": count_tokens(rows["text"], shared.value, known)}
    return map_batches(docs.select("doc_id", "text"), work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long")

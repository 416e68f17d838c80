"""A SentencePiece vocabulary and what its merges allow.

Byte-pair merging joins neighbouring pieces in the order of their scores. Its result for a
text is the one segmentation in which no two neighbours would have merged across their
boundary; so a segmentation can be built from left to right, checking pairs only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np

SPACE = "▁"
BEGIN, UNREACHED = -1, -2


@dataclass
class Pieces:
    """``texts`` by id; ``ids`` of those that merging can produce; ``byte_ids`` for the
    bytes of characters without a piece, which encode as the id ``unknown`` until then."""

    texts: list[str]
    scores: dict[str, float]
    byte_ids: list[int]
    ids: dict[str, int] = field(default_factory=dict)
    known_pairs: dict[int, bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.unknown = len(self.texts)
        self.ids = {t: i for i, t in enumerate(self.texts) if t in self.scores and self.merge(t) == [t]}
        self.longest = max(map(len, self.ids), default=1)
        line_end = "" if any("\n" in t for t in self.ids) else "\n"
        self.word = re.compile(f"{SPACE}*[^{SPACE}{line_end}]+|{SPACE}+|\n")

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a SentencePiece model of kind BPE with byte fallback and no normalisation."""
        from sentencepiece import sentencepiece_model_pb2 as schema

        model = schema.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError(f"{path} isn't a BPE model with byte fallback that leaves texts as they are")
        texts = [p.piece for p in model.pieces]
        return cls(texts, {p.piece: p.score for p in model.pieces if p.type in (1, 4)}, [texts.index(f"<0x{b:02X}>") for b in range(256)])

    def merge(self, text: str) -> list[str]:
        """The pieces of a short ``text``, by merging the best pair as long as there is one."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def apart(self, left: int, right: int) -> bool:
        """Whether piece ``right`` can follow piece ``left``, or begin a text."""
        if left < 0 or left == self.unknown or right == self.unknown:
            return left != UNREACHED
        key = left * self.unknown + right
        known = self.known_pairs.get(key)
        if known is None:
            a, b = self.texts[left], self.texts[right]
            known = self.known_pairs[key] = self.merge(a + b) == [a, b]
        return known

    def words(self, text: str | None) -> list[str]:
        """``text`` with marked spaces, cut where no piece can cross; none for null or empty."""
        return self.word.findall(SPACE + text.replace(" ", SPACE)) if text else []

"""Finding credentials in text, also behind layers of encoding.

A worklist starts with the text itself. Every layer is searched for secrets and then for
encoded content: percent-encoding, backslash escapes, base64 runs and, behind those, UTF-16
text and gzip, zlib, bzip2 or raw deflate data. Base64 may be wrapped into lines or follow a name
or path without a gap; compressed data may have several members or be cut short.
Each decoded layer goes back on the list until nothing new appears. Compressed data is unpacked
and searched in overlapping pieces, one after the other, so its size doesn't matter for memory.
A layer whose text and place were seen before is not followed again, so data that decodes
to itself ends. Every character of a layer knows the range of the original text it comes
from, so all findings are spans of the original.
"""

from __future__ import annotations

import base64
import bz2
import re
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from quantlake.llm.rows import map_batches

#: Kinds of secrets in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "oversized")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

PERCENT = re.compile(rb"%[0-9A-Fa-f]{2}")
PERCENT_RUN = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\(?:u\{[0-9A-Fa-f]{1,6}\}|u[0-9A-Fa-f]{4}(?:\\u[0-9A-Fa-f]{4})*|U[0-9A-Fa-f]{8}|x[0-9A-Fa-f]{2})")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: A line break, plain or escaped, and a line of nothing but base64 letters.
NEXT_LINE = re.compile(r"""(?:\r?\n|(?:\\r)?\\n)[ \t]*([A-Za-z0-9+/_-]++={0,2}+)(?![^\s"'\\<,;)}\]])""")
_STANDARD = str.maketrans("-_", "+/")
#: How gzip and bzip2 data begin, and the two bytes that begin zlib data, for any window size.
PACKED = re.compile(b"\x1f\x8b\x08|BZh[1-9]1AY&SY|" + b"|".join(re.escape(bytes([a, b])) for a in range(8, 128, 16) for b in range(256) if (a << 8 | b) % 31 == 0 and not b & 32), re.DOTALL)
#: Text without any of these holds neither a secret nor encoded content.
WORTH = re.compile(rb"[A-Za-z0-9+/_.=-]{12}|%[0-9A-Fa-f]{2}|\\[uUx]")
#: ASCII letters in UTF-16, of either byte order.
WIDE = re.compile(rb"(?:[\x20-\x7e]\0){12}")

#: Bytes of unpacked data that are searched at once, and how many of them the next piece repeats.
#: Only an encoded part longer than that may be read in two halves.
PIECE, OVERLAP = 4 << 20, 1 << 20
#: Compressed bytes that are read in one step.
STEP = 1 << 14
#: Data made to unpack without end is searched up to so many bytes for each text, repeated pieces
#: not counted, and the rest reported as "oversized".
MAX_UNPACKED = 1 << 30

Span = tuple[int, int]


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand in ``text`` itself."""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return found


class Layer:
    """Decoded text and, for each of its characters, where it begins and ends in the original."""

    def __init__(self, text: str, begin: np.ndarray | None = None, end: np.ndarray | None = None, wrapped: bool = False, unpacked: bytes = b""):
        self.text, self.begin, self.end, self.wrapped, self.unpacked = text, begin, end, wrapped, unpacked

    def span(self, start: int, end: int) -> Span:
        return (start, end) if self.begin is None else (int(self.begin[start]), int(self.end[end - 1]))

    def replaced(self, pieces: list[tuple[int, int, str]]) -> Layer:
        """The layer with each (start, end) replaced by decoded text that maps to all of it."""
        text, begins, ends, at = [], [], [], 0
        begin = np.arange(len(self.text)) if self.begin is None else self.begin
        end = np.arange(1, len(self.text) + 1) if self.end is None else self.end
        for start, stop, new in pieces:
            text += [self.text[at:start], new]
            a, b = self.span(start, stop)
            begins += [begin[at:start], np.full(len(new), a)]
            ends += [end[at:start], np.full(len(new), b)]
            at = stop
        return Layer("".join(text) + self.text[at:], np.concatenate([*begins, begin[at:]]), np.concatenate([*ends, end[at:]]), self.wrapped)


def _percent(layer: Layer) -> Layer | None:
    """All percent-encoded bytes that are UTF-8, each character mapped to its own escapes."""
    pieces = []
    for m in PERCENT_RUN.finditer(layer.text):
        data = bytes.fromhex(m[0].replace("%", ""))
        at = m.start()
        for char in data.decode("utf-8", "surrogateescape"):
            width = 3 * len(char.encode("utf-8", "surrogateescape"))
            if not "\udc80" <= char <= "\udcff":
                pieces.append((at, at + width, char))
            at += width
    return layer.replaced(pieces) if pieces else None


def _escapes(layer: Layer) -> Layer | None:
    r"""\xHH, \uHHHH (pairs of surrogates joined), \u{H} and \UHHHHHHHH."""
    pieces = []
    for m in ESCAPE.finditer(layer.text):
        codes = re.findall(r"[0-9A-Fa-f]+", m[0].replace("\\u", " ").replace("\\U", " ").replace("\\x", " "))
        if max(int(c, 16) for c in codes) > 0x10FFFF:
            continue
        text = "".join(chr(int(c, 16)) for c in codes)
        pieces.append((m.start(), m.end(), text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")))
    return layer.replaced(pieces) if pieces else None


def _stream(data: memoryview, raw: bool = False) -> Iterator[tuple[bytes, int]]:
    """The content of the compressed stream that begins ``data``, in parts. With the last comes the
    stream's length; 0 for one that is cut short or damaged, which gives what comes before that."""
    if data[:3] == b"BZh":
        unpack = bz2.BZ2Decompressor()
        try:
            for at in range(0, len(data), STEP):
                part = data[at : at + STEP]
                while not unpack.eof and (part or not unpack.needs_input):
                    out, part = unpack.decompress(part, PIECE), b""
                    yield out, 0
                if unpack.eof:
                    yield b"", min(at + STEP, len(data)) - len(unpack.unused_data)
                    return
        except OSError:
            return
        return
    unpack = zlib.decompressobj(-15 if raw else 47)
    for at in range(0, len(data), STEP):
        before, part = unpack.copy(), data[at : at + STEP]
        try:
            yield unpack.decompress(part), 0
        except zlib.error:
            out = []
            try:
                for i in range(len(part)):
                    out.append(before.decompress(part[i : i + 1]))
            except zlib.error:
                yield b"".join(out), 0
            return
        if unpack.eof:
            yield b"", at + len(part) - len(unpack.unused_data)
            return


def _is_raw(data: memoryview) -> bool:
    """Whether ``data`` is one whole deflate stream, which has no mark of its own."""
    used = 0
    for _, used in _stream(data, raw=True):
        pass
    return 0 < len(data) <= used + 2 and used > 0


def _unpacked(data: bytes, whole: bool = False) -> Iterator[tuple[int, bytes]]:
    """(start, content) of all compressed data in ``data``; members that follow each other are
    one content. Large contents come in overlapping pieces, equal ones once. ``whole`` also tries
    raw deflate."""
    view, at = memoryview(data), 0
    raw = whole and _is_raw(view)
    while raw or (found := PACKED.search(data, at)):
        start = at = 0 if raw else found.start()
        content, used, fresh, known = bytearray(), 1, False, set()
        while used and (raw or PACKED.match(data, at)):
            used = 0
            for part, used in _stream(view[at:], raw):
                content += part
                fresh = fresh or bool(part)
                while len(content) >= PIECE:
                    piece = bytes(content[:PIECE])
                    if hash(piece) not in known:
                        known.add(hash(piece))
                        yield start, piece
                    del content[: PIECE - OVERLAP]
                    fresh = len(content) > OVERLAP
            at += used
            if raw:
                return (yield start, bytes(content)) if fresh else None
        if fresh:
            yield start, bytes(content)
        at = max(at, start + 1)


def _readable(data: bytes) -> Iterator[tuple[str, np.ndarray]]:
    """Text in ``data`` that is worth a search, with the place of each character's byte. There is
    one character a byte: secrets are ASCII, whatever the encoding of the text around them."""
    if WORTH.search(data):
        yield data.decode("latin-1"), np.arange(len(data))
    if WIDE.search(data):
        places = np.flatnonzero(np.frombuffer(data, np.uint8))
        yield data.replace(b"\0", b"").decode("latin-1"), places


def _base64_runs(text: str) -> Iterator[tuple[str, np.ndarray, bool]]:
    """The base64 runs in ``text``, the place of each letter, and if lines were joined to it.
    Joined lines have one width, except the first and the last. Each line is also a run of its
    own, since a list of encoded values looks the same."""
    joined = 0
    for m in BASE64.finditer(text):
        yield m[0], np.arange(*m.span()), False
        if m.start() < joined or m[0][-1] == "=":
            continue
        lines, width = [m.span()], None
        while more := NEXT_LINE.match(text, lines[-1][1]):
            size = len(more[1])
            if size > (width := width or size):
                break
            lines.append(more.span(1))
            if size < width or more[1][-1] == "=":
                break
        if len(lines) > 1:
            joined = lines[-1][1]
            yield "".join(text[a:b] for a, b in lines), np.concatenate([np.arange(a, b) for a, b in lines]), True


def _within(finding: tuple[str, int, int], others: set[tuple[str, int, int]]) -> bool:
    kind, start, end = finding
    return any(k == kind and a <= start and end <= b for k, a, b in others)


def _from_base64(run: str) -> Iterator[tuple[int, bytes]]:
    """(letters skipped, bytes) of a run, read from each of its first four letters, since a name
    or path of any length may stand before the data."""
    body = run.rstrip("=").translate(_STANDARD)
    for skip in range(4):
        part = body[skip : len(body) - ((len(body) - skip) % 4 == 1)]
        yield skip, base64.b64decode(part + "=" * (-len(part) % 4))


def _from_packed(data: bytes, span: Span, wrapped: bool) -> Iterator[Layer]:
    """Unpacked data as layers whose characters all map to the whole compressed stream."""
    ends = lambda text: [np.broadcast_to(np.int64(place), len(text)) for place in span]
    texts = [text for text, _ in _readable(data)]
    yield Layer(texts[0] if texts else "\0", *ends(texts[0] if texts else "\0"), wrapped, data)
    for text in texts[1:]:
        yield Layer(text, *ends(text), wrapped)


def _decoded(layer: Layer) -> Iterator[Layer]:
    """The layers that are encoded in ``layer``."""
    if "%" in layer.text and (plain := _percent(layer)):
        yield plain
    if "\\" in layer.text and (plain := _escapes(layer)):
        yield plain
    for _, content in _unpacked(layer.unpacked):
        yield from _from_packed(content, layer.span(0, 1), layer.wrapped)
    for run, places, joined in _base64_runs(layer.text):
        wrapped = layer.wrapped or joined
        for skip, data in _from_base64(run):
            for at, content in _unpacked(data, whole=not skip):
                yield from _from_packed(content, layer.span(int(places[skip + at * 4 // 3]), int(places[-1]) + 1), wrapped)
            for text, at in _readable(data):
                # Byte i of the decoded text lies in the base64 letters that carry it.
                first = places[skip + at * 4 // 3]
                final = places[np.minimum(skip - (-(at + 1) * 4 // 3), len(run)) - 1]
                yield Layer(text, first if layer.begin is None else layer.begin[first], final + 1 if layer.end is None else layer.end[final], wrapped)


def find_secrets(text: str | None, max_unpacked: int = MAX_UNPACKED) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The plain findings and all findings (plain and decoded) of one text, each ordered by
    start, then kind. A null or empty text has none."""
    order = lambda s: (s[1], KINDS.index(s[0]), s[2])
    text = text or ""
    plain = sorted(find_plain(text), key=order)
    found, seen, size = set(plain), {(hash(text), hash(b""), 0, len(text))}, 0
    across: set[tuple[str, int, int]] = set()
    # Each entry gives the layers inside one that is being read, so only those on the way to the
    # present one are held at a time.
    todo = [_decoded(Layer(text))]
    while todo:
        layer = next(todo[-1], None)
        if layer is None:
            todo.pop()
            continue
        if not layer.text:
            continue
        span = layer.span(0, len(layer.text))
        size += len(layer.unpacked)
        if layer.unpacked and size > max_unpacked:
            found.add(("oversized", *span))
            todo.pop()
            continue
        key = (hash(layer.text), hash(layer.unpacked), *span)
        if key not in seen:
            seen.add(key)
            (across if layer.wrapped else found).update((kind, *layer.span(a, b)) for kind, a, b in find_plain(layer.text))
            todo.append(_decoded(layer))
    if across:
        # Of a secret that runs over a line break, the part on one line isn't another one.
        found = {f for f in found if f in plain or not _within(f, across)} | across
    return plain, sorted(found, key=order)


def scan_secrets(docs: DataFrame, max_unpacked: int = MAX_UNPACKED) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``plain`` and ``found``,
    arrays of (kind, start, end) in code points of the text, end exclusive. ``plain`` holds
    what stands in the text itself, ``found`` also what is encoded in it. Both are empty for null
    and empty texts; repeated rows each give a row."""
    span = "array<struct<kind:string,start:int,end:int>>"

    def work(rows: dict[str, list]) -> dict[str, list]:
        results = [find_secrets(text, max_unpacked) for text in rows["text"]]
        asdict = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]
        return {"doc_id": rows["doc_id"], "plain": [asdict(p) for p, _ in results], "found": [asdict(f) for _, f in results]}

    return map_batches(docs.select("doc_id", "text"), work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, plain {span}, found {span}")

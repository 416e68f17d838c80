"""Secret scanning: plain findings, encoded layers and their spans. All credentials here
are made up for the test."""

import base64
import bz2
import gzip
import random
import re
import textwrap
import tracemalloc
import urllib.parse
import zlib

import pytest

from quantlake.llm.secret_scan import PIECE, find_secrets, scan_secrets

SECRET = "password = hunter2hunter2"


def spans(text):
    return find_secrets(text)[1]


def test_plain_kinds_and_order():
    text = "Token: 'abcdefghijkl' AKIA0123456789ABCD 0123456789abcdef secret=short"
    plain, found = find_secrets(text)
    assert plain == found == [("assign", 0, 20), ("access", 22, 40), ("hex", 41, 57)]


def test_failing_match_uses_up_its_text():
    assert find_secrets("token: secret: abcdefghijklmnop")[0] == []


def test_nested_layers_map_to_the_original():
    blob = base64.b64encode(gzip.compress(urllib.parse.quote(SECRET).encode())).decode()
    assert spans(f"zz {blob} yy") == [("assign", 3, 3 + len(blob.rstrip("=")) + blob.count("="))]
    twice = base64.b64encode(base64.b64encode(zlib.compress(SECRET.encode()))).decode()
    assert spans(twice) == [("assign", 0, len(twice))]


def test_every_copy_of_a_blob_is_reported():
    blob = base64.b64encode(SECRET.encode()).decode().rstrip("=")
    text = f"{blob} {blob}"
    assert len(spans(text)) == 2
    for _, start, end in spans(text):
        assert blob.startswith(text[start : end - 1])


def test_secret_across_plain_and_encoded_text():
    assert spans("token%3Dabcdefghijklmn&x") == [("assign", 0, 22)]
    assert spans("\\u0041KIA0123456789ABCD") == [("access", 0, 23)]


def test_percent_encoding_of_non_ascii_and_broken_bytes():
    text = "%C3%A9%FF token%3Aabcdefghijkl"
    assert spans(text) == [("assign", 10, 30)]


def test_oversized_content_is_reported():
    blob = base64.b64encode(zlib.compress(b"a" * 100_000)).decode()
    assert find_secrets(blob, max_unpacked=1000)[1] == [("oversized", 0, len(blob))]


@pytest.mark.parametrize("around", ["\ufeff", "\u00a0", "\u3000", "\u00ad", "\u200b", "\f", "\0"])
def test_decoded_text_may_hold_any_character(around):
    data = f"{around}{SECRET}{around}".encode() + b"\xff\xfe"
    for packed in (data, gzip.compress(data)):
        assert [kind for kind, _, _ in spans(base64.b64encode(packed).decode())] == ["assign"]


@pytest.mark.parametrize("pack", [bytes, gzip.compress, zlib.compress])
@pytest.mark.parametrize("line", ["\n", "\r\n  ", "\\n"])
def test_wrapped_base64_is_one_run(pack, line):
    noise = random.Random(1).randbytes(60).hex(" ", 1)
    data = f"{noise[:45]} {SECRET} {noise}".encode()
    text = "x: " + line.join(textwrap.wrap(base64.b64encode(pack(data)).decode(), 76)) + " end"
    (kind, start, end), = spans(text)
    assert kind == "assign" and 3 <= start < text.index(line) < end <= len(text) - 4


def test_encoded_values_on_lines_of_their_own():
    blob = base64.b64encode(SECRET.encode() + b"!!").decode()
    found = spans(f"{blob}\n{blob}\n{blob}\n")
    assert [s[1] // (len(blob) + 1) for s in found] == [0, 1, 2]


@pytest.mark.parametrize("name", ["/callback/", "/a/", "v_", "/data-x/"])
def test_base64_after_a_name_or_path(name):
    for pack in (bytes, gzip.compress):
        (kind, start, end), = spans(name + base64.b64encode(pack(SECRET.encode())).decode())
        assert kind == "assign" and abs(start - len(name)) < 2


def test_all_members_and_what_a_cut_stream_holds():
    members = gzip.compress(b"nothing") + gzip.compress(SECRET.encode())
    assert [s[0] for s in spans(base64.b64encode(members).decode())] == ["assign"]
    data = gzip.compress(SECRET.encode() + b" " + random.Random(2).randbytes(3000).hex(" ").encode())
    damaged = data[:-8] + bytes(8)
    for part in (data[:2000], damaged):
        assert [s[0] for s in spans(base64.b64encode(part).decode())] == ["assign"]


def deflate(data):
    return zlib.compress(data)[2:-4]


@pytest.mark.parametrize("pack", [bz2.compress, deflate, lambda data: gzip.compress(bz2.compress(data))])
def test_other_compressions(pack):
    blob = base64.b64encode(pack(b"<a> " + SECRET.encode() + b" </a>")).decode()
    assert spans(f"x {blob} y") == [("assign", 2, 2 + len(blob))]


@pytest.mark.parametrize("encoding", ["utf-16-le", "utf-16-be", "utf-16"])
def test_utf_16_behind_base64(encoding):
    data = f"connect; {SECRET}; exit".encode(encoding)
    (kind, start, end), = spans("powershell -enc " + base64.b64encode(data).decode())
    assert kind == "assign" and 16 + len("connect; ") * 8 // 3 - 2 <= start < end < 16 + len(data) * 4 // 3


@pytest.mark.parametrize("pack, megabytes", [(gzip.compress, 100), (bz2.compress, 20), (deflate, 100)])
def test_a_secret_behind_much_padding_in_bounded_memory(pack, megabytes):
    blob = base64.b64encode(pack(b"- " * (megabytes << 19) + SECRET.encode())).decode()
    tracemalloc.start()
    found = spans(blob)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [("assign", 0, len(blob))] and peak < 80 << 20


def test_a_secret_on_the_border_of_two_pieces():
    for shift in (0, 7, 15):
        data = b"- " * (PIECE // 2 - shift) + SECRET.encode() + b" -" * PIECE
        assert [s[0] for s in spans(base64.b64encode(gzip.compress(data)).decode())] == ["assign"]


def test_text_that_decodes_to_itself_ends():
    assert spans("%25" * 50 + "%zz" + "\\x5c" * 50) == []


def test_plain_part_against_simple_search(spark):
    texts = [None, "", "x" * 200_000, SECRET, "deadbeefdeadbeef0 " * 4, "apikey:aaaaaaaaaaaaaaaa"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, plain string")).collect()}
    for i, text in enumerate(texts):
        assert sum(s.kind == "hex" for s in got[i].plain) == sum(len(x) >= 16 for x in re.findall("[0-9a-f]+", text or ""))
    assert len(got) == len(texts) and len(got[3].plain) == 1
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []

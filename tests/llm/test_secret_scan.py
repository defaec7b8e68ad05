"""Secret scans against a plain search and through nested encodings.

All secrets here are made up for the tests.
"""

from __future__ import annotations

import base64
import bz2
import gzip
import lzma
import random
import re
import urllib.parse
import zlib

import pytest

from retail_star.llm import secret_scan
from retail_star.llm.secret_scan import find_secrets, scan_secrets

KEY = "AKIA" + "Q7" * 8
LINE = 'é😀 password = "hunter2hunter2+x"'

b64 = lambda raw: base64.b64encode(raw).decode()
quoted = lambda text: "".join(f"%{b:02X}" for b in text.encode())
escaped = lambda text: "".join(f"\\u{ord(c):04x}" for c in text)


def test_base_finds_match_a_plain_search(spark):
    pick = random.Random(5)
    parts = ["password", "API_key", "Token", "apikey", " ", "=", ":", '"', "'", "abcdef123", "AKIA", "XYZ09", "0123456789abcdef",
             "é", "😀", "\n", "secret", "-", "PASSWD"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 25))) for _ in range(1500)]
    rules = [("assign", r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
              lambda m: len(m[1]) >= 12),
             ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 16)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in scan_secrets(docs).collect():
        plain = sorted((m.start(), k, kind, m.end()) for k, (kind, rule, valid) in enumerate(rules)
                       for m in re.finditer(rule, texts[row.doc_id]) if valid(m))
        assert [(s.start, s.kind, s.end) for s in row.spans if s.kind in secret_scan.BASE_KINDS] == [
            (start, kind, end) for start, _, kind, end in plain]


@pytest.mark.parametrize("hide", [
    quoted, escaped, lambda t: b64(t.encode()), lambda t: b64(gzip.compress(t.encode())), lambda t: b64(zlib.compress(t.encode())),
    lambda t: b64(bz2.compress(t.encode())), lambda t: b64(lzma.compress(t.encode())),
    lambda t: base64.urlsafe_b64encode(b"\xff\xfe?" + t.encode()).decode(), lambda t: urllib.parse.quote(quoted(t)),
    lambda t: quoted(b64(zlib.compress(gzip.compress(escaped(t).encode())))), lambda t: b64(b64(b64(t.encode()).encode()).encode()),
])
def test_hidden_secrets_are_reported_where_they_hide(hide):
    before, after = "😀 plain words 100% é ", " and more words"
    hidden = hide(f"see {KEY} ")
    found = find_secrets(before + hidden + after)
    assert "decoded_access" in {kind for kind, _, _ in found}
    for kind, start, end in found:
        assert len(before) <= start < end <= len(before) + len(hidden)
    assert find_secrets(before + hide("see nothing, really nothing at all") + after) == []


def test_escapes_are_mapped_character_by_character():
    text = f"é {quoted('é')} {escaped('tok')}en%3d%2541bcdefghijklm {KEY}"
    found = find_secrets(text)
    assert found == [("decoded_assign", text.index("\\u"), text.index(f" {KEY}")), ("access", len(text) - len(KEY), len(text))]


def test_compressed_data_never_fills_memory(monkeypatch):
    monkeypatch.setattr(secret_scan, "MOST_DECODED", 10_000)
    bomb = b64(zlib.compress(b"0" * 1_000_000))
    assert ("unscanned", 0, len(bomb.rstrip("="))) in find_secrets(bomb)


def test_layers_seen_before_end_the_search(monkeypatch):
    token = "A" * 24  # unwraps to itself for ever
    monkeypatch.setattr(secret_scan, "unwrapped_tokens", lambda layer, room: [(layer.whole or (0, 24), token)])
    assert find_secrets(token) == []


def test_odd_and_empty_tables(odd_docs, no_docs):
    assert {r.doc_id: r.spans for r in scan_secrets(odd_docs).collect()} == {i: [] for i in range(1, 9)}
    assert scan_secrets(no_docs).collect() == []

"""Secret scans that look through nested encodings.

Every text starts a worklist of layers. A layer is searched for secrets, then
unwrapped: URL and Unicode escapes give one decoded copy of the layer, and each
base64 token gives a layer of what it holds, decompressed if that is gzip, zlib,
bzip2 or xz data. New layers join the worklist, until none is left. A layer seen
before at the same place isn't searched again, so data that decompresses to
itself ends too. Each layer knows which characters of the text it came from,
so a find in any depth is reported as a span of the text.

Finds in the text itself have the kinds assign, access and hex. What only decoding
brings to light has a kind starting with ``decoded_``, and its span covers the
whole token or escapes that hide it.

Defined results: a null text counts as empty. Repeated rows are searched each, and
extra columns are ignored. Compressed data that would take a text's layers past
MOST_DECODED characters isn't expanded, but reported as ``unscanned``.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u\{[0-9A-Fa-f]{1,6}\}|(?:\\u[0-9A-Fa-f]{4})+|\\U[0-9A-Fa-f]{8}|(?:\\x[0-9A-Fa-f]{2})+")
#: The shortest secret has 16 characters, which take 22 in base64.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{22,}")
TO_STANDARD = str.maketrans("-_", "+/")

#: Characters that all decoded layers of one text may have together.
MOST_DECODED = 32_000_000

SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass
class Layer:
    """A decoded text, and where its characters come from.

    From ``at[i]`` on, the layer copies the original from ``source[i]`` on, or, if
    ``width[i]`` isn't 0, each character stands for ``width[i]`` characters there.
    A layer within a token has ``whole``, the token's span, instead.
    """

    text: str
    at: list[int]
    source: list[int]
    width: list[int]
    whole: tuple[int, int] | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        """The original characters behind characters ``start`` to ``end``."""
        return self.whole or (self._place(start)[0], self._place(end - 1)[1])

    def _place(self, i: int) -> tuple[int, int]:
        part = bisect_right(self.at, i) - 1
        width = self.width[part] or 1
        start = self.source[part] + (i - self.at[part]) * width
        return start, start + width


def base_finds(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of the secrets that stand in a text."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _characters(escape: str) -> list[tuple[str, int]]:
    """The characters that a run of escapes stands for, with their lengths in it."""
    if escape[0] == "%" or escape[1] == "x":
        size = 3 if escape[0] == "%" else 4
        raw = bytes(int(escape[i + size - 2:i + size], 16) for i in range(0, len(escape), size))
        try:
            return [(c, size * len(c.encode())) for c in raw.decode()]
        except UnicodeDecodeError:
            return [(chr(b), size) for b in raw]
    if escape[2] == "{" or escape[1] == "U":
        code = int(escape[2:].strip("{}"), 16)
        return [(chr(code) if code <= 0x10FFFF else "�", len(escape))]
    units = b"".join(int(escape[i + 2:i + 6], 16).to_bytes(2, "big") for i in range(0, len(escape), 6))
    return [(c, 12 if ord(c) > 0xFFFF else 6) for c in units.decode("utf-16-be", "surrogatepass")]


def without_escapes(layer: Layer) -> Layer | None:
    """The layer with its escapes decoded once; None if it has none."""
    parts, at, source, width, here, last = [], [], [], [], 0, 0

    def add(piece: str, start: int, wide: int) -> None:
        nonlocal here
        parts.append(piece)
        at.append(here)
        source.append(start)
        width.append(wide)
        here += len(piece)

    def copy(start: int, end: int) -> None:
        """Characters of the layer as they are, with the places that they have there."""
        part = bisect_right(layer.at, start) - 1
        while start < end:
            stop = min(end, layer.at[part + 1] if part + 1 < len(layer.at) else end)
            add(layer.text[start:stop], layer._place(start)[0], layer.width[part])
            start, part = stop, part + 1

    for match in ESCAPES.finditer(layer.text):
        if layer.whole:
            parts += [layer.text[last:match.start()], "".join(c for c, _ in _characters(match[0]))]
        else:
            copy(last, match.start())
            start = match.start()
            for character, length in _characters(match[0]):
                first, end = layer.span(start, start + length)
                add(character, first, end - first)
                start += length
        last = match.end()
    if not last:
        return None
    if layer.whole:
        return Layer("".join([*parts, layer.text[last:]]), [], [], [], layer.whole)
    copy(last, len(layer.text))
    return Layer("".join(parts), at, source, width)


def _expand(raw: bytes, room: int) -> bytes | None:
    """What compressed data holds, other data as it is; None if it needs more than ``room``."""
    if raw[:2] == b"\x1f\x8b" or (raw[:1] == b"\x78" and len(raw) > 1 and int.from_bytes(raw[:2], "big") % 31 == 0):
        machine = zlib.decompressobj(47)
    elif raw[:3] == b"BZh":
        machine = bz2.BZ2Decompressor()
    elif raw[:6] == b"\xfd7zXZ\x00":
        machine = lzma.LZMADecompressor(memlimit=256 << 20)
    else:
        return raw
    try:
        out = machine.decompress(raw, max(room, 0) + 1)
    except (zlib.error, OSError, EOFError, lzma.LZMAError):
        return raw
    return out if len(out) <= room else None


def _digest(raw: bytes) -> bytes:
    return hashlib.sha1(raw).digest()


def unwrapped_tokens(layer: Layer, room: int) -> Iterator[tuple[tuple[int, int], str | None]]:
    """Span and content of each base64 token of a layer."""
    for match in BASE64.finditer(layer.text):
        token = match[0].translate(TO_STANDARD)
        try:
            raw = base64.b64decode(token[:len(token) - (len(token) % 4 == 1)] + "=" * (-len(token) % 4 % 3))
        except binascii.Error:
            continue
        seen = {_digest(raw)}
        while (held := _expand(raw, room)) is not None and (mark := _digest(held)) not in seen:
            seen.add(mark)
            raw = held
        yield layer.span(*match.span()), None if held is None else raw.decode("utf-8", "replace")


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end), by start."""
    found = [(start, number, BASE_KINDS[number], end) for start, number, end in base_finds(text)]
    known, seen, decoded = set(), set(), 0
    work = deque([Layer(text, [0], [0], [0])])
    while work:
        layer = work.popleft()
        new = []
        if "%" in layer.text or "\\" in layer.text:
            new.append(without_escapes(layer))
        for place, content in unwrapped_tokens(layer, MOST_DECODED - decoded):
            if content is None:
                known.add((place[0], len(BASE_KINDS), "unscanned", place[1]))
            else:
                new.append(Layer(content, [], [], [], place))
        for child in filter(None, new):
            mark = (_digest(child.text.encode("utf-8", "surrogatepass")), child.whole)
            if mark in seen:
                continue
            seen.add(mark)
            decoded += len(child.text)
            work.append(child)
            for start, number, end in base_finds(child.text):
                place = child.span(start, end)
                if text[slice(*place)] != child.text[start:end]:
                    known.add((place[0], len(BASE_KINDS) + number, "decoded_" + BASE_KINDS[number], place[1]))
    return [(kind, start, end) for start, _, kind, end in sorted([*found, *known])]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and its secrets as spans in code points."""

    @F.pandas_udf(SPANS)
    def search(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text)])

    return docs.select("doc_id", search(F.coalesce("text", F.lit(""))).alias("spans"))

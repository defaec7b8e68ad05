"""Token ids of whole texts inside Spark tasks, by public tokenizer files."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Pieces of text whose ids a Python worker remembers: two generations of so
#: many. A full younger one replaces the older one.
REMEMBERED_PIECES = 400_000
#: Texts that are looked up together.
TEXTS_AT_ONCE = 256


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's text (a few MB, whatever the corpus) for all tasks."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class PieceEncoder:
    """Encodes texts by the pieces between their single spaces.

    The tokenizers used here never join text across a cut between a
    non-space character and a single space that a non-space character follows
    (the space itself may start the next token), so a text's ids are those
    of its pieces, one after another. Most pieces repeat, and are looked up.
    Special tokens written out in a text get their ids, as in the library's plain call.
    """

    _cut = re.compile(r"(?<=\S)(?= \S)")
    _uneven = re.compile(r"\s\s")

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        if self._uneven.search(text) or text[:1].isspace() or text[-1:].isspace():
            return self._cut.split(text)
        # Every space now stands alone between two other characters.
        return text.replace(" ", "\0 ").split("\0") if "\0" not in text else self._cut.split(text)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers;
        null counts as empty."""
        found: list[bytes] = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            found += self._encode([self._pieces(t or "") for t in texts[at:at + TEXTS_AT_ONCE]])
        return found

    def _encode(self, cut: list[list[str]]) -> list[bytes]:
        if len(self._young) > REMEMBERED_PIECES:
            self._old, self._young = self._young, {}
        young, old = self._young, self._old
        missing = set(chain.from_iterable(cut)).difference(young)
        again = missing.intersection(old) if old else ()
        young.update((p, old[p]) for p in again)
        new = list(missing.difference(again))
        encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        young.update(zip(new, [array("I", e.ids).tobytes() for e in encoded]))
        return [b"".join(map(young.__getitem__, pieces)) for pieces in cut]


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> PieceEncoder:
    """This Python worker's encoder; Spark reuses workers for many tasks."""
    return PieceEncoder(tokenizer_json)

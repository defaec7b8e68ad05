"""Best-fit packing of tokenized documents into sequences of bounded length.

Every task packs the documents it reads: it keeps a fixed number of open
sequences, puts each piece into the open sequence that it fills best, and
closes the fullest one when no piece fits and no more may be open. Nothing is
shuffled, and a task's memory doesn't grow with its documents.

Defined results: a null or empty text is a document of just the end id. A
document is cut only if it is longer than a sequence. Repeated rows are
packed each, and columns beyond doc_id and text are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from retail_star.llm.tokens import encoder, share_tokenizer, tokenizer_path

SEQUENCE_LENGTH = 2048
OPEN_SEQUENCES = 8192

PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids binary, "
          "sequence_id bigint, offset bigint")


class OpenSequences:
    """Open sequences by their free space, found through a bitset.

    Bit ``f`` of ``_bits`` is set while a sequence with ``f`` free places is
    open, so the best fit is the lowest set bit at or above the length.
    """

    def __init__(self, length: int, most_open: int):
        self._length, self._most_open = length, most_open
        self._bits, self._open, self._made = 0, 0, 0
        self._by_free: dict[int, list[int]] = defaultdict(list)

    def _take(self, free: int) -> int:
        sequences = self._by_free[free]
        sequence = sequences.pop()
        if not sequences:
            self._bits ^= 1 << free
        self._open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The number of the sequence a piece goes to, and its place there."""
        fitting = self._bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self._open == self._most_open:
                self._take((self._bits & -self._bits).bit_length() - 1)
            sequence, free = self._made, self._length
            self._made += 1
        left = free - length
        if left:
            self._by_free[left].append(sequence)
            self._bits |= 1 << left
            self._open += 1
        return sequence, self._length - free


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0,
                   length: int = SEQUENCE_LENGTH, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """One row per piece of a document: its ids (little-endian unsigned 32-bit)
    and its place in a sequence.

    ``tokenizer`` is a tokenizer file, by default word_bpe_49k.json in the
    folder TOKENIZER_DIR names. Each batch of documents is placed longest
    piece first, which leaves less free than the order of arrival.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer or tokenizer_path("word_bpe_49k.json"))
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId() << 40
        open_sequences = OpenSequences(length, most_open)
        for batch in batches:
            pieces = []
            for doc, ids in zip(batch["doc_id"], encoder(shared.value).encode(batch["text"].tolist())):
                ids += end
                pieces += [(doc, n, at // 4, ids[at:at + 4 * length])
                           for n, at in enumerate(range(0, len(ids), 4 * length))]
            pieces.sort(key=lambda piece: -len(piece[3]))
            rows = [(doc, n, start, len(ids) // 4, ids, *open_sequences.place(len(ids) // 4))
                    for doc, n, start, ids in pieces]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids",
                                              "sequence_id", "offset"])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"), sequence_id=out["sequence_id"] + task)

    return docs.select("doc_id", "text").mapInPandas(pack, PIECES)

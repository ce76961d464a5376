"""Packing tokenised documents into fixed-length training sequences.

Every document becomes its token ids plus one end token. Documents longer than
a sequence are cut into pieces of full length, without loss; the pieces are
then placed by best-fit decreasing: longest first, each into the open sequence
that it fills most closely. The open sequence is found in a segment tree over
the free room, so a placement costs the logarithm of the sequence length.

Packing runs inside each task over windows of a few million tokens. Nothing is
shuffled, a lost task is simply run again, and memory does not depend on the
input size.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.sources.tables import read_table

# How the byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer white space reaches the tokenizer in parts of this length: its matching holds one state per character.
SPACE_PART = 10_000
LONG_SPACE = re.compile(rf"(?<!\s)\s{{{SPACE_PART},}}")

SEQUENCE_SCHEMA = """token_ids binary, position_ids binary, cu_seqlens array<int>,
                     doc_ids array<bigint>, doc_offsets array<int>"""


class RoomIndex:
    """Segment tree over free room: which amounts of room some open sequence has."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.used = bytearray(2 * self.size)
        self.open: dict[int, list[int]] = {}

    def add(self, room: int, sequence: int) -> None:
        waiting = self.open.setdefault(room, [])
        waiting.append(sequence)
        if len(waiting) == 1:
            node = self.size + room
            while node and not self.used[node]:
                self.used[node] = 1
                node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return ``(room, sequence)`` with the least room >= ``need``."""
        node = self.size + need
        if not self.used[node]:
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.size
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.used[node] = 0
            node >>= 1
            while node and not (self.used[2 * node] or self.used[2 * node + 1]):
                self.used[node] = 0
                node >>= 1
        return room, sequence


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` grouped into sequences of at most ``capacity``."""
    rooms, sequences = RoomIndex(capacity), []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = rooms.take(lengths[i])
        if found is None:
            sequences.append([i])
            room, at = capacity, len(sequences) - 1
        else:
            room, at = found
            sequences[at].append(i)
        if room > lengths[i]:
            rooms.add(room - lengths[i], at)
    return sequences


@functools.cache
def _encoder(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def parts(text: str) -> Iterator[str]:
    """The text, cut within very long white space only."""
    at = 0
    for run in LONG_SPACE.finditer(text):
        for cut in range(run.start() + SPACE_PART, run.end(), SPACE_PART):
            yield text[at:cut]
            at = cut
    yield text[at:]


def _sequences(pieces: list[tuple[int | None, int, np.ndarray]], capacity: int, pad: int, dtype) -> pa.RecordBatch:
    packed = best_fit_decreasing([len(p[2]) for p in pieces], capacity)
    ids = np.full((len(packed), capacity), pad, dtype=dtype)
    positions = np.zeros((len(packed), capacity), dtype=dtype)
    ramp = np.arange(capacity, dtype=dtype)
    ends, docs, offsets = [], [], []
    for row, members in enumerate(packed):
        at, own = 0, [0]
        for i in members:
            tokens = pieces[i][2]
            ids[row, at:at + len(tokens)] = tokens
            positions[row, at:at + len(tokens)] = ramp[:len(tokens)]
            at += len(tokens)
            own.append(at)
        ends.append(own)
        docs.append([pieces[i][0] for i in members])
        offsets.append([pieces[i][1] for i in members])
    return pa.RecordBatch.from_arrays(
        [pa.array([r.tobytes() for r in ids], pa.binary()), pa.array([r.tobytes() for r in positions], pa.binary()),
         pa.array(ends, pa.list_(pa.int32())), pa.array(docs, pa.list_(pa.int64())),
         pa.array(offsets, pa.list_(pa.int32()))],
        names=["token_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_offsets"])


def pack_documents(docs: DataFrame, rank_file: str, sequence_length: int = 2048,
                   window_tokens: int = 2 << 20) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of ``sequence_length`` ids.

    ``rank_file`` is a vocabulary file on the driver, one base64 token and its
    rank per line; its first free id ends each document and fills the unused
    tail of a sequence. Returned per sequence:

    * ``token_ids``: little-endian ids, two bytes each (four for vocabularies
      of 65,536 ids and more), so the rows of the column are the id matrix;
    * ``position_ids``: same layout, starting again at 0 for every piece;
    * ``cu_seqlens``: 0 and the end of each piece, as variable-length attention
      kernels take it; what follows the last end is filling;
    * ``doc_ids``, ``doc_offsets``: the document of each piece and the piece's
      first token within it.

    Null and empty texts give a piece holding the end token alone, so no row is
    lost; repeated rows are packed as often as they occur; a null ``doc_id``
    stays null; other columns are ignored. An empty table gives no sequences.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    end = sum(1 for _ in ranks.value.splitlines())
    dtype = "<u2" if end < 1 << 16 and sequence_length <= 1 << 16 else "<u4"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pieces, waiting = _encoder(ranks.value).encode_ordinary, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.array([*(t for part in parts(text.as_py() or "") for t in encode(part)), end], dtype=dtype)
                for at in range(0, len(tokens), sequence_length):
                    pieces.append((doc_id, at, tokens[at:at + sequence_length]))
                waiting += len(tokens)
                if waiting >= window_tokens:
                    yield _sequences(pieces, sequence_length, end, dtype)
                    pieces, waiting = [], 0
        if pieces:
            yield _sequences(pieces, sequence_length, end, dtype)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, SEQUENCE_SCHEMA)


def packed_sequences_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as packed training sequences of 2,048 token ids."""
    return pack_documents(read_table(spark, base_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

"""Encode and decode texts with a SentencePiece model by a table of distinct chunks.

A chunk is a run of word markers and what follows it up to the next one. Where
no piece of the model holds a marker after another character, no piece crosses
from one chunk into the next, so a text's ids are those of its chunks in a row.
Each task keeps a table of the chunks it has met: a distinct chunk is segmented
once, and its ids are put in all its places at once. Decoding works
alike, on runs of ids that begin with a marked piece. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from larder.llm.columnar import slices, text_bytes

MARK = "▁"
_KEPT_BYTES = 48 << 20
_ENTRY_BYTES = 200  # what an entry of the table takes besides its contents


def is_separable(model: SentencePieceProcessor) -> bool:
    """Whether a text's pieces are those of its chunks: none crosses a marker, and no text is rewritten first."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
    rules = proto.normalizer_spec
    crossing = any(MARK in p.piece.lstrip(MARK) for p in proto.pieces)
    return (rules.add_dummy_prefix and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
            and rules.escape_whitespaces and not proto.trainer_spec.treat_whitespace_as_suffix and not crossing)


class ChunkTable:
    """What ``translate`` makes of each distinct chunk, remembered up to a bound in bytes."""

    def __init__(self, translate: Callable[[list[bytes]], list[bytes]]):
        self.translate = translate
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def look_up(self, data: np.ndarray, starts: np.ndarray) -> pa.Array:
        """One entry for each chunk of ``data``, which begin at ``starts`` and leave no gaps."""
        ends = np.append(starts, len(data)).astype(np.int64)
        chunks = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        chunks = chunks.dictionary_encode()
        distinct = chunks.dictionary.to_pylist()
        new = [c for c in distinct if c not in self.known]
        made = self.translate(new)
        self.known.update(zip(new, made))
        self.held += sum(map(len, new)) + sum(map(len, made)) + _ENTRY_BYTES * len(new)
        found = pa.array([self.known[c] for c in distinct], pa.large_binary()).take(chunks.indices)
        if self.held > _KEPT_BYTES:
            self.known, self.held = {}, 0
        return found


class PieceCodec:
    """Ids of texts and texts of ids, equal to what the model's own ``encode`` and ``decode`` give."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        self.separable = is_separable(self.model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.marked = np.array([p.startswith(MARK) for p in pieces])
        self.blank = np.array([not p.strip(MARK) for p in pieces])
        # A text's first marker may come after these, which have no characters of their own.
        self.special = np.array([self.model.is_control(i) or self.model.is_unknown(i) for i in range(len(pieces))])
        self.ids_of = ChunkTable(self._encode)
        self.text_of = ChunkTable(self._decode)

    def _encode(self, chunks: list[bytes]) -> list[bytes]:
        # The model puts a marker before each text, which stands for the chunk's first.
        found = self.model.encode([c[1:].decode() for c in chunks], num_threads=1)
        return [np.array(ids or [self.model.piece_to_id(MARK)], np.int32).tobytes() for ids in found]

    def _decode(self, chunks: list[bytes]) -> list[bytes]:
        return [t.encode() for t in self.model.decode([np.frombuffer(c, np.int32).tolist() for c in chunks], num_threads=1)
                ] if chunks else []

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; NULL is empty and has none."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), MARK, " ") if self.separable else pc.fill_null(texts, "")
        data, offsets = text_bytes(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")))
        first = np.zeros(len(data), bool)
        if self.separable:
            first[1:] = (data[1:] == 32) & (data[:-1] != 32)
        first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(first)
        ids, ends = text_bytes(self.ids_of.look_up(data, starts))
        return pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(starts, offsets)] // 4, pa.int32()),
                                        pa.array(ids.view(np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each row of ids; NULL is empty."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        flat, offsets = ids.flatten().to_numpy().astype(np.int32), np.append(0, np.cumsum(sizes))
        first = np.zeros(len(flat), bool)
        first[1:] = self.marked[flat[1:]] & ~self.blank[flat[:-1]]
        if self.special[flat].any():
            whole = np.unique(np.searchsorted(offsets, np.flatnonzero(self.special[flat]), side="right") - 1)
            first[np.isin(np.repeat(np.arange(len(sizes)), sizes), whole)] = False
        first[offsets[:-1][sizes > 0]] = True
        starts = np.flatnonzero(first)
        found = self.text_of.look_up(flat.view(np.uint8), 4 * starts).cast(pa.large_string())
        # Decoding drops a chunk's first marker, and joining puts it back between chunks.
        rows = pa.LargeListArray.from_arrays(pa.array(np.searchsorted(starts, offsets), pa.int64()), found)
        return pc.binary_join(rows, pa.scalar(" ", pa.large_string()))


_codecs: dict[str, PieceCodec] = {}


def _codec(model_file: str) -> PieceCodec:
    if model_file not in _codecs:
        _codecs[model_file] = PieceCodec(model_file)
    return _codecs[model_file]


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids: the model's ids of every whole text, without begin or end ids.

    A NULL or empty text has an empty list. Repeated rows each give a row, and other columns are left out.
    ``model_file`` must be readable on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _codec(model_file).encode(batch.column("text"))],
                                             names=["doc_id", "ids"])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(tokens: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids, text: the text that the model decodes from each row's ``ids``; NULL and no ids give an empty one."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            text = _codec(model_file).decode(batch.column("ids"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), text.cast(pa.string())],
                                             names=["doc_id", "ids", "text"])
    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")

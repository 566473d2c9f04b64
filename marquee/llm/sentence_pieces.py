"""SentencePiece encoding and decoding of whole texts.

Encoding is the Unigram model's: the Viterbi path with the highest sum of
piece log scores, over the pieces that a double-array trie finds at each
position; characters without a piece fall back to byte pieces. Decoding joins
the pieces, turns white-space markers back to spaces and bytes to characters,
and gives back the exact text.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

MARKER = "▁"
NORMAL, BYTE = 1, 6
UNIGRAM, BPE = 1, 2


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def unigram_model(path: str) -> bytes:
    """The piece model at ``path``, set up for Unigram encoding.

    A model trained by merging holds merge ranks in place of log scores. Such
    ranks order pieces by frequency, so by Zipf's law minus the logarithm of
    the rank stands in for a piece's log probability.
    """
    with open(path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    if model.trainer_spec.model_type == BPE:
        for piece in model.pieces:
            if piece.type == NORMAL:
                piece.score = -math.log(2 - piece.score)
    model.trainer_spec.model_type = UNIGRAM
    model.normalizer_spec.add_dummy_prefix = False
    return model.SerializeToString()


class PieceCodec:
    """Encodes texts to piece ids and decodes ids to the same texts."""

    def __init__(self, model: bytes):
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.marker = [self.pieces.piece_to_id(f"<0x{b:02X}>") for b in MARKER.encode()]
        self.byte_ids = {i for i in range(len(self.pieces)) if self.pieces.is_byte(i)}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Piece ids of each text. A leading space marks the first word like all
        others; a marker character in the text itself is written as its bytes."""
        encoded = self.pieces.encode([" " + t if MARKER not in t else "" for t in texts], num_threads=1)
        for i, text in enumerate(texts):
            if MARKER in text:
                first, *rest = self.pieces.encode((" " + text).split(MARKER), num_threads=1)
                encoded[i] = first + [x for part in rest for x in self.marker + part]
        return encoded

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The text of each list of ids, without the leading space."""
        return [t[1:] for t in self.pieces.decode(ids, num_threads=1)]


def encode_texts(docs: DataFrame, model: str | None = None, text: str = "text") -> DataFrame:
    """Encode every whole text and check it by decoding.

    Adds to the columns of ``docs`` (columns of these names are replaced):
    ``piece_ids`` array<int>, ``n_pieces`` and ``n_byte_pieces`` int, and
    ``round_trip`` boolean, whether decoding gives the exact text back. A null
    text has null in all four; an empty one has the single piece of the
    leading space.
    """
    names = ["piece_ids", "n_pieces", "n_byte_pieces", "round_trip"]
    kept = docs.drop(*names)
    proto = unigram_model(model or default_model())
    types = [pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(proto)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                texts = rows.column(rows.schema.get_field_index(text)).to_pylist()
                ids = codec.encode([t or "" for t in texts])
                same = [a == b for a, b in zip(codec.decode(ids), texts, strict=True)]
                n_bytes = [sum(map(codec.byte_ids.__contains__, x)) for x in ids]
                values = zip(texts, ids, map(len, ids), n_bytes, same, strict=True)
                columns = zip(*[(None,) * 4 if t is None else row for t, *row in values], strict=True)
                added = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], [*rows.schema.names, *names])

    schema = kept.select(
        "*",
        F.lit(None).cast("array<int>").alias(names[0]),
        F.lit(None).cast("int").alias(names[1]),
        F.lit(None).cast("int").alias(names[2]),
        F.lit(None).cast("boolean").alias(names[3]),
    ).schema
    return kept.mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model: str | None = None, ids: str = "piece_ids") -> DataFrame:
    """Replace the piece ids of every row by ``text``, the exact text they came from; null stays null."""
    proto = unigram_model(model or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(proto)
        for batch in batches:
            at = batch.schema.get_field_index(ids)
            lists = batch.column(at).to_pylist()
            texts = [None if i is None else t for i, t in zip(lists, codec.decode([i or [] for i in lists]), strict=True)]
            rest = [i for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in rest), pa.array(texts, pa.string())],
                [*(batch.schema.names[i] for i in rest), "text"],
            )

    kept = encoded.drop("text")
    return kept.mapInArrow(run, kept.drop(ids).withColumn("text", F.lit(None).cast("string")).schema)

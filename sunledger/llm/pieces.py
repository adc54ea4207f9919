"""SentencePiece encoding and decoding of a corpus, in one pass without a shuffle.

The ``sentencepiece`` package loads the model file and applies its normalisation. Segmentation is
done by :mod:`sunledger.llm.viterbi`. The model is broadcast, so only the driver needs the file, and
its size does not depend on the corpus.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from sunledger.llm.documents import text
from sunledger.llm.viterbi import ViterbiSearch, StreamingEncoder
from sunledger.llm.words import offsets, slice_batches

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each text and return ``doc_id, ids, n_tokens, round_trip`` per input row.

    The model defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory. The ids match
    SentencePiece's output without BOS or EOS tokens; control strings in a text are treated as plain
    text. ``round_trip`` is true if the ids decode to exactly the original text. It is false if
    normalisation changes the text or if the text contains the model's space marker.

    A null or empty text has no ids, and texts are never truncated. Each row is encoded
    independently, even if its id is null or duplicated. Empty input returns no rows, and extra
    columns are ignored.
    """
    model = _broadcast_model(docs, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(model)
        for batch in slice_batches(batches):
            ids = codec.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                    "round_trip": pc.equal(codec.decode(ids), batch["text"]),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text().alias("text"))
    return texts.mapInArrow(
        encode, "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    )


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each ``doc_id, ids`` row into a ``doc_id, text`` row.

    Null lists, null ids and control ids produce no text. Out-of-vocabulary ids decode to the
    unknown piece, and invalid UTF-8 bytes to the replacement character.
    """
    model = _broadcast_model(encoded, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(model)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    ids = coalesce(array_compact("ids"), array()).cast("array<int>")
    rows = encoded.select(col("doc_id").cast("long"), ids.alias("ids"))
    return rows.mapInArrow(decode, "doc_id long, text string")


class SentencePieceCodec:
    """Encode and decode Arrow arrays with a serialised unigram or BPE model.

    User-defined symbols are not supported.
    """

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        pieces, byte_ids, surfaces = {}, [], []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes([len(byte_ids)]))
                byte_ids.append(piece_id)
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                pieces[piece] = piece_id, processor.get_score(piece_id)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._prefix = (
            b" " if processor.normalize("a").startswith(SPACE_MARKER) else b""
        )

        # BPE scores are integer merge ranks, whereas unigram scores are fractional log probabilities.
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        self._encoder = StreamingEncoder(
            ViterbiSearch(pieces, is_bpe, byte_ids, processor.unk_id())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into a list of token ids."""
        decoded_texts = (
            raw.decode(errors="replace") for raw in texts.cast(pa.binary()).to_pylist()
        )
        ids, bounds = self._encoder.encode(
            list(map(self._model.normalize, decoded_texts))
        )

        # Collapse consecutive unknown characters into a single unknown piece.
        unk_positions = np.flatnonzero(ids == self._model.unk_id())
        repeat_positions = np.setdiff1d(
            unk_positions[1:][np.diff(unk_positions) == 1], bounds
        )
        bounds -= repeat_positions.searchsorted(bounds)
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32), np.delete(ids, repeat_positions)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into text."""
        flat_ids = ids.flatten().to_numpy()
        in_vocabulary = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        surfaces = self._surfaces.take(
            np.where(in_vocabulary, flat_ids, self._model.unk_id())
        )
        bounds = offsets(pc.list_value_length(ids).to_numpy()).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(bounds, surfaces), b""
        ).to_pylist()
        texts = [
            raw.removeprefix(self._prefix).decode(errors="replace") for raw in joined
        ]
        return pa.array(texts, pa.string())


def _broadcast_model(df: DataFrame, model_path: str | None) -> Broadcast:
    path = (
        Path(model_path)
        if model_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return df.sparkSession.sparkContext.broadcast({"model": path.read_bytes()})


def _get_codec(model: Broadcast) -> SentencePieceCodec:
    """Return the worker's codec, stored on the broadcast value so that tasks reuse its caches."""
    if "codec" not in model.value:
        model.value["codec"] = SentencePieceCodec(model.value["model"])
    return model.value["codec"]

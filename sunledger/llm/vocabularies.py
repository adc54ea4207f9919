"""Pretrained tokenizers for use in Spark tasks, mapping text to token ids and ids to bytes.

Both add a prefix space. Neither emits special tokens: their strings are encoded as plain text.
"""

import json
import os
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sunledger.llm.pieces import DEFAULT_MODEL, SPACE_MARKER

DEFAULT_BYTE_MODEL = "byte_bpe_50k.json"

# Pre-tokenization regex that a byte-level tokenizer applies before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# tiktoken produces the same ids several times faster, but can fail on very long character runs.
FAST_PATH_MAX_CHARS = 50_000


@dataclass(frozen=True)
class TokenizerFiles:
    """Paths to a byte-level BPE model in ``tokenizers`` JSON format and a SentencePiece model.

    They default to ``DEFAULT_BYTE_MODEL`` and ``DEFAULT_MODEL`` under ``TOKENIZER_DIR``.
    """

    byte_level: str | None = None
    pieces: str | None = None

    def share(self, spark: SparkSession) -> Broadcast:
        """Broadcast both files, whose size does not depend on the corpus."""
        path_options = (self.byte_level, DEFAULT_BYTE_MODEL), (
            self.pieces,
            DEFAULT_MODEL,
        )
        paths = (
            path or Path(os.environ["TOKENIZER_DIR"], default)
            for path, default in path_options
        )
        return spark.sparkContext.broadcast(
            {"files": [Path(path).read_bytes() for path in paths]}
        )


class ByteLevelVocabulary:
    """Byte-level BPE tokenizer. ``surfaces`` holds each token decoded to raw bytes."""

    def __init__(self, model: bytes):
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.encode_special_tokens = True
        code_points = count(0x100)
        byte_decoder = {
            b if b in PRINTABLE_BYTES else next(code_points): b for b in range(0x100)
        }
        vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): i
            for token, i in vocab.items()
        }
        id_to_bytes = dict(zip(ranks.values(), ranks))
        self.surfaces = pa.array(
            id_to_bytes.get(i, b"") for i in range(self._tokenizer.get_vocab_size())
        )
        self._quick = _is_plain_bpe(json.loads(model)) and tiktoken.Encoding(
            "byte-level",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the text with a prefix space added."""
        if self._quick and len(text) <= FAST_PATH_MAX_CHARS:
            return self._quick.encode_to_numpy(f" {text}", disallowed_special=()).view(
                np.int32
            )
        return np.array(
            self._tokenizer.encode(f" {text}", add_special_tokens=False).ids, np.int32
        )


class PieceVocabulary:
    """SentencePiece tokenizer. ``surfaces`` holds UTF-8 pieces, with spaces and bytes restored."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self.surfaces = pa.array(
            map(self._surface, range(len(self._model))), pa.binary()
        )

    def _surface(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(SPACE_MARKER, " ").encode()

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the text. The model adds the prefix space itself."""
        return self._model.encode_as_numpy(text)


Vocabulary = ByteLevelVocabulary | PieceVocabulary


def load_vocabularies(broadcast: Broadcast) -> tuple[Vocabulary, Vocabulary]:
    """Return the worker's tokenizers, cached on the broadcast value for reuse across tasks."""
    if "opened" not in broadcast.value:
        bpe_model, piece_model = broadcast.value["files"]
        broadcast.value["opened"] = ByteLevelVocabulary(bpe_model), PieceVocabulary(
            piece_model
        )
    return broadcast.value["opened"]


def _is_plain_bpe(config: dict) -> bool:
    """Return whether a tokenizer only splits on the standard pattern and merges in id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        pre_tokenizer.items() >= {"type": "ByteLevel", "use_regex": True}.items()
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
        and merge_ids == sorted(set(merge_ids))
    )

"""SentencePiece encoding and decoding on the ``tokenizers`` library.

A SentencePiece model file is parsed and rebuilt: its normaliser, the marker for
spaces, piece scores (unigram) or the merges they imply (BPE), and byte fallback.
Whole texts are encoded, a few at a time, on all threads of the task.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _USER, _UNUSED, _BYTE = 1, 2, 3, 4, 5, 6
# Texts encoded in one call, and characters after which no further text joins them.
CALL_TEXTS, CALL_CHARS = 64, 250_000


def default_model_path() -> str:
    """The 32k-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _merges(pieces) -> list[tuple[str, str]]:
    """Pairs of pieces that form another piece, best score first."""
    ids = {piece.piece: i for i, piece in enumerate(pieces)}
    ranked = []
    for rank, piece in enumerate(pieces):
        if piece.type in (_NORMAL, _USER):
            halves = ((piece.piece[:cut], piece.piece[cut:]) for cut in range(1, len(piece.piece)))
            ranked += [(-piece.score, rank, ids[a], ids[b], a, b) for a, b in halves if a in ids and b in ids]
    return [pair[4:] for pair in sorted(ranked)]


class Codec:
    """Encodes and decodes text as the given SentencePiece model does."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2
        from tokenizers import Tokenizer, models, normalizers

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        pieces, trainer, rules = proto.pieces, proto.trainer_spec, proto.normalizer_spec
        if rules.remove_extra_whitespaces or not rules.escape_whitespaces or trainer.treat_whitespace_as_suffix:
            raise ValueError("models that collapse, keep or suffix white space are not supported")
        unknown = next(i for i, piece in enumerate(pieces) if piece.type == _UNKNOWN)
        if trainer.model_type == trainer.BPE:
            vocabulary = {piece.piece: i for i, piece in enumerate(pieces)}
            backend = models.BPE(
                vocabulary, _merges(pieces), unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=trainer.byte_fallback
            )
        elif trainer.model_type == trainer.UNIGRAM:
            scored = [(piece.piece, piece.score) for piece in pieces]
            backend = models.Unigram(scored, unk_id=unknown, byte_fallback=trainer.byte_fallback)
        else:
            raise ValueError("only BPE and unigram models are supported")
        self.tokenizer = Tokenizer(backend)
        charsmap = rules.precompiled_charsmap
        self.normaliser = normalizers.Precompiled(charsmap) if charsmap else None
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.spelling = [
            bytes([int(piece.piece[3:5], 16)]) if piece.type == _BYTE
            else b"" if piece.type == _CONTROL
            else " ⁇ ".encode() if piece.type == _UNKNOWN
            else piece.piece.replace(SPACE, " ").encode()
            for piece in pieces
        ]

    def normalise(self, text: str) -> str:
        """The text as the model sees it, with spaces marked."""
        if self.normaliser is not None:
            text = self.normaliser.normalize_str(text)
        return (self.prefix + text).replace(" ", SPACE) if text else ""

    def encode_batch(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        found = self.tokenizer.encode_batch_fast([self.normalise(text) for text in texts], add_special_tokens=False)
        return [np.array(encoding.ids, np.int32) for encoding in found]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids, without the space that encoding puts first."""
        text = b"".join(map(self.spelling.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def load_codec(model: bytes) -> Codec:
    """The codec of a model file's bytes, built once per process."""
    return Codec(model)


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file on the driver; tasks receive them with the function."""
    with open(path or default_model_path(), "rb") as file:
        return file.read()


def encode(model: bytes) -> Callable[[Column], Column]:
    """A function from a text column to ``struct<token_ids, n_tokens, round_trip>``.

    ``round_trip`` tells whether decoding the ids gives the text back.  Null and empty texts have
    no tokens and do.  Text with the marker character itself decodes to a space there.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec(model)
        for batch in batches:
            if not len(batch):
                yield _encoded(codec, [])
            for texts in _calls(batch):  # each is handed back at once, so a task never holds the ids of a whole batch
                yield _encoded(codec, texts)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "token_ids array<int>, n_tokens long, round_trip boolean").asNondeterministic()


def _calls(batch: pa.Array) -> Iterator[list[str]]:
    """The texts of a batch in groups that are encoded together."""
    call: list[str] = []
    size = 0
    for value in batch:
        text = value.as_py() or ""
        call.append(text)
        size += len(text)
        if len(call) == CALL_TEXTS or size > CALL_CHARS:
            yield call
            call, size = [], 0
    if call:
        yield call


def _encoded(codec: Codec, texts: list[str]) -> pa.Array:
    ids = codec.encode_batch(texts)
    sizes = np.array([len(i) for i in ids], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    token_ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
    same = [codec.decode(i.tolist()) == text for i, text in zip(ids, texts)]
    return pa.StructArray.from_arrays([token_ids, pa.array(sizes), pa.array(same, pa.bool_())], ["token_ids", "n_tokens", "round_trip"])


def decode(model: bytes) -> Callable[[Column], Column]:
    """A function from a column of piece ids to their text; null ids give null."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = load_codec(model)
        for rows in batches:
            yield pd.Series([None if ids is None else codec.decode(ids) for ids in rows], dtype=object)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "string")

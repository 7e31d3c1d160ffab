"""Load a SentencePiece model and pre-tokenize texts into independently encodable words."""

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from clickodds.llm import blocks

# Model files represent a space with this character. This module uses a plain space throughout.
SPACE_SYMBOL = "▁"

# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0

# The encoding fold is quadratic in word length, so longer runs are split at about this size.
MAX_WORD_BYTES = 4096

PIECE_SCHEMA = pa.schema(
    {"piece": pa.string(), "id": pa.int32(), "score": pa.float64()}
)


class PieceModel(NamedTuple):
    is_bpe: bool
    # The text, id and score of each normal piece, and the bytes that each id decodes to.
    pieces: pa.Table
    surfaces: pa.Array
    unknown_id: int
    unknown_score: float
    # The id of each byte value, if the model uses byte fallback for unknown characters.
    byte_ids: list[int]
    # True for byte pairs that are never adjacent within a piece or a UTF-8 character.
    separable: np.ndarray
    adds_space: bool
    # The serialized model, if its normalizer does more than add the dummy prefix space.
    normalizer: bytes | None
    # The serialized model with normalization disabled.
    verbatim: bytes

    def words(self, texts: pa.Array) -> blocks.Words:
        """Normalize texts and split them at boundaries that no encoded piece can cross."""
        return blocks.split_at_boundaries(self._normalize(texts), self._cut_before)

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self.normalizer:
            processor = SentencePieceProcessor(model_proto=self.normalizer)
            texts = pa.array(map(processor.normalize, texts.to_pylist()), pa.string())
        elif self.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, SPACE_SYMBOL, " ")

    def _cut_before(self, data: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        is_boundary = start_mask | blocks.lookup_byte_pairs(data, self.separable)
        offsets = np.append(np.flatnonzero(is_boundary), len(data))
        for i in np.flatnonzero(np.diff(offsets) > MAX_WORD_BYTES):
            split_points = self._piece_starts(data[offsets[i] : offsets[i + 1]])
            is_boundary[
                offsets[i]
                + split_points[blocks.run_start_mask(split_points // MAX_WORD_BYTES)]
            ] = True
        return is_boundary

    def _piece_starts(self, run: np.ndarray) -> np.ndarray:
        """Return the offsets at which a byte run can be split without changing its tokenization.

        These can depend on any byte of the run, so they are computed with SentencePiece itself.
        """
        processor = SentencePieceProcessor(model_proto=self.verbatim)
        text = run.tobytes().decode()
        pieces = pc.replace_substring(
            processor.encode(text, out_type=str), SPACE_SYMBOL, " "
        )
        ids = np.array(processor.encode(text))
        lengths = np.where(np.isin(ids, self.byte_ids), 1, pc.binary_length(pieces))
        can_split = np.repeat(ids == self.unknown_id, lengths)
        can_split[blocks.lengths_to_offsets(lengths)[:-1]] = True
        return np.flatnonzero(can_split & (run & 0xC0 != 0x80))


def read_piece_model(path: str | os.PathLike) -> PieceModel:
    """Read a unigram or BPE model. User-defined symbols are not supported."""
    serialized = Path(path).read_bytes()
    proto = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer.treat_whitespace_as_suffix
        or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in proto.pieces
        )
    ):
        raise ValueError(f"{path} is not a plain unigram or BPE model")

    pieces, surfaces, byte_ids = [], [], {}
    for piece_id, piece in enumerate(proto.pieces):
        surface = b""
        if piece.type == piece_types.NORMAL:
            surface = piece.piece.replace(SPACE_SYMBOL, " ").encode()
            pieces.append(
                {"piece": surface.decode(), "id": piece_id, "score": piece.score}
            )
        elif piece.type == piece_types.BYTE:
            surface = bytes.fromhex(piece.piece.removeprefix("<0x").removesuffix(">"))
            byte_ids[surface] = piece_id
        elif piece.type == piece_types.UNKNOWN:
            surface = trainer.unk_surface.encode()
        surfaces.append(surface)

    separable = np.ones((256, 256), bool)
    separable[:, 0x80:0xC0] = False
    vocab_bytes = np.frombuffer(
        b"\xff".join(surfaces[piece["id"]] for piece in pieces), np.uint8
    )
    separable[vocab_bytes[:-1], vocab_bytes[1:]] = False
    needs_normalizer = (
        normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
    )
    adds_space = normalizer.add_dummy_prefix
    normalizer.precompiled_charsmap = b""
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = False
    return PieceModel(
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        pieces=pa.Table.from_pylist(pieces, PIECE_SCHEMA),
        surfaces=pa.array(surfaces),
        unknown_id=trainer.unk_id,
        unknown_score=min(piece["score"] for piece in pieces) - UNKNOWN_PENALTY,
        byte_ids=[byte_ids[byte] for byte in sorted(byte_ids)],
        separable=separable,
        adds_space=adds_space,
        normalizer=serialized if needs_normalizer else None,
        verbatim=proto.SerializeToString(),
    )

"""Load a SentencePiece vocabulary into NumPy and Arrow arrays."""

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from buyerlens.llm.arrays import binary_array, strings_to_buffers

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "


class Vocabulary(NamedTuple):
    """Each piece's surface bytes, whether it can be matched in text, and its log-probability, indexed by piece id."""

    surfaces: pa.Array
    ordinary: np.ndarray
    log_probs: np.ndarray
    id_of_byte: np.ndarray

    def joined(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Concatenate the surface bytes of each id sequence delimited by ``offsets``."""
        data, byte_offsets = strings_to_buffers(self.surfaces.take(ids))
        return binary_array(data, byte_offsets[offsets])


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback, defaulting to ``DEFAULT_MODEL`` under TOKENIZER_DIR.

    Unigram scores are already log-probabilities. BPE scores are ranks, so they are converted to probabilities using
    Zipf's law.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = list(range(model.get_piece_size()))
    byte_piece_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    if not all(model.is_byte(byte_piece_ids)):
        raise ValueError(
            f"{model_file} has no byte fallback, so it cannot encode every text"
        )

    empty_mask = np.array(model.is_control(ids)) | model.is_unused(ids)
    normal_mask = ~(empty_mask | model.is_byte(ids) | model.is_unknown(ids))
    pieces = zip(model.id_to_piece(ids), empty_mask)
    surfaces = [
        b"" if is_empty else piece.replace(_SPACE_MARK, " ").encode()
        for piece, is_empty in pieces
    ]
    if any(b" " in surface.lstrip(b" ") for surface in surfaces):
        raise ValueError(f"{model_file} has pieces that span several words")
    surfaces[model.unk_id()] = _UNKNOWN_SURFACE.encode()
    for byte, piece_id in enumerate(byte_piece_ids):
        surfaces[piece_id] = bytes([byte])

    scores = np.array(model.get_score(ids), np.float64)[normal_mask]
    if np.array_equal(scores, np.rint(scores)):
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        scores = -np.log(ranks * np.sum(1 / ranks))
    log_probs = np.full(len(ids), scores.min())
    log_probs[normal_mask] = scores
    return Vocabulary(
        pa.array(surfaces, pa.large_binary()),
        normal_mask,
        log_probs,
        np.array(byte_piece_ids, np.int32),
    )

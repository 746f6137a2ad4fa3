"""SentencePiece vocabulary, represented as a byte-level unigram language model."""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillcast.llm.texts import Texts

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log-probability of each token, indexed by token id.

    ``ordinary`` lists the ids of regular text tokens, and ``byte_ids`` the 256 byte-fallback tokens.
    ``prefix`` is prepended to every non-empty text so that its first word is tokenized like any other.
    """

    pieces: pa.Array
    scores: np.ndarray
    ordinary: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    prefix: bytes

    def prefixed(self, column: pa.Array) -> Texts:
        texts = Texts.of(column).to_arrow()
        with_prefix = pc.binary_replace_slice(texts, 0, 0, self.prefix)
        return Texts.of(
            pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, with_prefix)
        )

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> Texts:
        """Decode concatenated token id sequences to bytes, including the prefix."""
        tokens = Texts.of(self.pieces.take(ids))
        return Texts(tokens.data, tokens.offsets[offsets])


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, by default ``MODEL_FILE`` in the ``TOKENIZER_DIR`` directory.

    The model must be lossless: byte fallback enabled and no normalisation. Unigram scores are already
    log-probabilities. A BPE model only has merge ranks, ordered by frequency, so its piece
    probabilities are derived from those ranks using Zipf's law. No training is involved.
    """
    model = SentencePieceProcessor(model_file=path or default_model_path())
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    sample_text = "Ａ  a"
    normalised = model.normalize(sample_text).replace(SPACE_MARK, " ")
    if not all(map(model.is_byte, byte_ids)) or not normalised.endswith(sample_text):
        raise ValueError(
            "The model must have byte fallback and must not normalise text"
        )

    special_pieces = {token: bytes([byte]) for byte, token in enumerate(byte_ids)}
    special_pieces |= {
        token: b"" for token in ids if model.is_control(token) or model.is_unused(token)
    }
    special_pieces[model.unk_id()] = "�".encode()
    pieces = [
        special_pieces.get(
            token, model.id_to_piece(token).replace(SPACE_MARK, " ").encode()
        )
        for token in ids
    ]
    regular_ids = np.array(
        [token for token in ids if token not in special_pieces], np.int32
    )

    scores = np.array([model.get_score(token) for token in ids])
    if (scores == scores.round()).all():
        frequencies = 1 / np.arange(1, len(regular_ids) + 1)
        scores[regular_ids] = np.log(frequencies / frequencies.sum())
    scores[byte_ids] = scores[regular_ids].min() - FALLBACK_PENALTY
    return Vocabulary(
        pieces=pa.array(pieces, pa.large_binary()),
        scores=scores,
        ordinary=regular_ids,
        byte_ids=np.array(byte_ids, np.int32),
        unknown_id=model.unk_id(),
        prefix=normalised.removesuffix(sample_text).encode(),
    )

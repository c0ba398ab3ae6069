"""Piece vocabularies of SentencePiece model files."""

from __future__ import annotations

import os
from dataclasses import dataclass

import sentencepiece
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"  # stands for a space inside pieces
BPE = 2  # model type of files whose scores are merge ranks


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Pieces that stand for text, with their scores, and the 256 byte pieces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surface: list[bytes]  # bytes that each id decodes to; controls decode to nothing
    merges: bool  # scores are merge ranks, not log probabilities


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a model file.

    Files that rewrite characters before they encode, or that lack byte
    pieces, can't give texts back unchanged and raise a ValueError.
    """
    spec = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        spec.ParseFromString(file.read())
    rules = spec.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError(f"{path}: only files that keep all characters are supported")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids, scores, byte_ids, surface = {}, {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[1:-1], 16)
            byte_ids[value] = i
            surface.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            surface.append(b"")
        else:
            ids[piece], scores[piece] = i, model.get_score(i)
            surface.append(piece.replace(SPACE, " ").encode())
    if not all(byte_ids):
        raise ValueError(f"{path}: byte pieces are missing")
    return Vocabulary(ids, scores, byte_ids, surface, spec.trainer_spec.model_type == BPE)

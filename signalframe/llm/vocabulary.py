"""Load a SentencePiece model file into the lookup arrays used for encoding and decoding."""

from __future__ import annotations

import os
import struct
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
NO_MERGE = np.iinfo(np.int32).max

# SentencePiece protobuf enum values: piece types and model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_KIND, SPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP, ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
UNKNOWN_TEXT = " ⁇ "


class Vocabulary:
    """SentencePiece pieces indexed by id, with the space marker replaced by a space.

    ``texts`` holds the decoded bytes of each id, ``searched`` the ids that can be matched in a text, and
    ``byte_ids`` the byte-fallback ids for out-of-vocabulary characters. ``merges`` is None for a
    unigram model.
    """

    def __init__(
        self,
        pieces: Sequence[tuple[str, float, int]],
        kind: int,
        dummy_prefix: bool = True,
    ):
        ids = defaultdict(dict)
        for piece_id, (text, _, piece_type) in enumerate(pieces):
            ids[piece_type][text.replace(SPACE_MARKER, " ")] = piece_id
        normal_ids = ids[NORMAL]
        fallback_ids = {
            int(text[1:-1], 16): piece_id for text, piece_id in ids[BYTE].items()
        }
        if (
            len(fallback_ids) < 256
            or kind not in (UNIGRAM, BPE)
            or ids[USER_DEFINED]
            or ids[UNUSED]
        ):
            raise ValueError(
                "expected a unigram or BPE model with byte fallback and no user-defined pieces"
            )

        self.texts = [
            UNKNOWN_TEXT.encode() if piece_type == UNKNOWN else b""
            for _, _, piece_type in pieces
        ]
        for text, piece_id in normal_ids.items():
            self.texts[piece_id] = text.encode()
        for byte, piece_id in fallback_ids.items():
            self.texts[piece_id] = bytes([byte])
        self.prefix = b" " if dummy_prefix else b""
        self.scores = np.array([score for _, score, _ in pieces])
        self.sizes = np.array([len(text) for text in self.texts], np.int32)
        self.byte_ids = np.array([fallback_ids[byte] for byte in range(256)], np.int32)
        self.is_character = np.array(
            [piece_type == NORMAL and len(text) == 1 for text, _, piece_type in pieces]
        )
        self.merges = BpeMerges(normal_ids, self.scores) if kind == BPE else None
        self.searched = np.array(
            self.merges.reachable if self.merges else list(normal_ids.values()),
            np.int32,
        )

        # A byte pair that never occurs inside a piece or a UTF-8 character is always a token boundary.
        self.can_join = np.zeros((256, 256), bool)
        self.can_join[:, 0x80:0xC0] = True
        for first, second in {
            pair for text in normal_ids for pair in pairwise(text.encode())
        }:
            self.can_join[first, second] = True


class BpeMerges:
    """The BPE merge sequence of each piece, used to check whether two pieces can be adjacent.

    A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of
    its own text (Berglund and van der Merwe, 2023), so a lattice has exactly one path of compatible pairs.
    """

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        rank_by_text = {text: ranks[piece_id] for text, piece_id in ids.items()}
        rank_by_pair = {
            ids[text[:split]] << 32 | ids[text[split:]]: rank_by_text[text]
            for text in ids
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self.pairs, self.pair_ranks = np.array(
            [*sorted(rank_by_pair.items()), (2**62, NO_MERGE)]
        ).T.copy()

        # One row per merge state of each piece: (first part id, last part id, next merge rank).
        states = []
        self.reachable = []
        self.first_states = np.zeros(len(scores), np.int64)
        for piece_id in sorted(set(range(len(scores))) - set(ids.values())):
            self.first_states[piece_id] = len(states)
            states.append((piece_id, piece_id, NO_MERGE))
        for text, piece_id in ids.items():
            parts, self.first_states[piece_id] = list(text), len(states)
            while all(part in ids for part in parts):
                candidate_ranks = [
                    rank_by_text.get(left + right, NO_MERGE)
                    for left, right in pairwise(parts)
                ]
                rank = min(candidate_ranks, default=NO_MERGE)
                states.append((ids[parts[0]], ids[parts[-1]], rank))
                if rank == NO_MERGE:
                    break
                merge_idx = candidate_ranks.index(rank)
                parts[merge_idx : merge_idx + 2] = [
                    parts[merge_idx] + parts[merge_idx + 1]
                ]
            if len(parts) == 1:
                self.reachable.append(piece_id)
        self.first_parts, self.last_parts, self.next_ranks = np.array(states).T.copy()

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each pair, whether both pieces are fully merged before any cross-boundary merge applies."""
        is_compatible = np.ones(len(left), bool)
        active_indices = np.arange(len(left))
        left = self.first_states[left]
        right = self.first_states[right]
        while len(active_indices):
            pair_keys = self.last_parts[left] << 32 | self.first_parts[right]
            positions = np.searchsorted(self.pairs, pair_keys)
            cross_rank = np.where(
                self.pairs[positions] == pair_keys, self.pair_ranks[positions], NO_MERGE
            )
            left_rank = self.next_ranks[left]
            right_rank = self.next_ranks[right]
            is_merged = (cross_rank < left_rank) & (cross_rank <= right_rank)
            is_compatible[active_indices[is_merged]] = False
            is_active = ~is_merged & (np.minimum(left_rank, right_rank) < NO_MERGE)
            left = (left + (left_rank <= right_rank))[is_active]
            right = (right + (left_rank > right_rank))[is_active]
            active_indices = active_indices[is_active]
        return is_compatible


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a local model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    Models that normalize characters or whitespace are rejected because they cannot round-trip text.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as file:
        model = _fields(file.read())
    trainer, normalizer = (
        _last_field_values(b"".join(model[field])) for field in (TRAINER, NORMALIZER)
    )
    normalizes_text = normalizer.get(CHARACTER_MAP) or normalizer.get(
        REMOVE_EXTRA_SPACES, 1
    )
    if (
        normalizes_text
        or trainer.get(SPACE_AS_SUFFIX)
        or not normalizer.get(ESCAPE_SPACES, 1)
    ):
        raise ValueError(
            "expected a model that leaves characters and white space as they are"
        )
    pieces = [_parse_piece(_last_field_values(message)) for message in model[PIECES]]
    return Vocabulary(
        pieces,
        trainer.get(MODEL_KIND, UNIGRAM),
        bool(normalizer.get(ADD_DUMMY_PREFIX, 1)),
    )


def _parse_piece(fields: dict) -> tuple[str, float, int]:
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return fields[PIECE_TEXT].decode(), score, fields.get(PIECE_KIND, NORMAL)


def _last_field_values(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number: integers for varints, otherwise bytes."""
    fields, position = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal position
        position += 1
        byte = message[position - 1]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[position : position + size])
            position += size
    return fields

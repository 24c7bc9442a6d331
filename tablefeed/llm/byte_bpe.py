"""Byte-level BPE encoding and decoding, using a SentencePiece model built from a rank file.

SentencePiece's BPE merges the adjacent pair whose merged piece has the highest score, leftmost first.
Scoring each token by its negative rank reproduces the merge order of a ``.tiktoken`` vocabulary. Bytes are
mapped to 256 characters and the normaliser is disabled, so SentencePiece does not alter the input.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablefeed.llm.frames import broadcast_per_worker, read_vocabulary, replace_column
from tablefeed.llm.pretokens import ChunkEncoder, PreTokenizer, ids_to_ragged
from tablefeed.llm.ragged import RaggedArray

_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from SentencePiece's protobuf model format.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2


def encode(
    docs: DataFrame,
    rank_file: str,
    text_column: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Replace the text column with token ``ids``, matching ``tiktoken`` on the full text without special tokens.

    ``packed`` returns the ids as a binary of little-endian 32-bit integers. ``round_trip`` adds ``decoded``,
    equivalent to :func:`decode` but in the same pass. Null or empty text yields no ids. All rows are preserved,
    including duplicates, and existing columns with the output names are overwritten. No shuffle is needed.
    """
    get_codec = _broadcast_codec(docs, rank_file)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        encoded = _to_binary_array(ids) if packed else ids.to_lists()
        return (
            [encoded, _to_binary_array(get_codec().decode(ids))]
            if round_trip
            else [encoded]
        )

    result_ddl = f"ids {'binary' if packed else 'array<int>'}{', decoded binary' if round_trip else ''}"
    return replace_column(
        docs, text_column, encode_batch, StructType.fromDDL(result_ddl)
    )


def decode(docs: DataFrame, rank_file: str, ids_column: str = "ids") -> DataFrame:
    """Replace the ids column with the ``decoded`` bytes, which are valid UTF-8 if the ids encode a complete text.

    Null or empty arrays decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    get_codec = _broadcast_codec(docs, rank_file)

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        return [_to_binary_array(get_codec().decode(RaggedArray.of_lists(ids)))]

    return replace_column(
        docs, ids_column, decode_batch, StructType.fromDDL("decoded binary")
    )


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file into a token-to-rank mapping. All 256 single-byte tokens must be present."""
    lines = (line.split() for line in data.splitlines() if line.strip())
    ranks = {
        token: int(rank)
        for token_b64, rank in lines
        if (token := base64.b64decode(token_b64))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


def build_sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """Build a serialised BPE model with the tokens in rank order, followed by the required unknown piece."""
    pieces = [
        _encode_field(_PIECE_TEXT, _token_to_piece(token).encode())
        + _encode_field(_PIECE_SCORE, -float(ranks[token]))
        for token in sorted(ranks, key=ranks.get)
    ]
    pieces.append(
        _encode_field(_PIECE_TEXT, b"<unk>")
        + _encode_field(_PIECE_TYPE, _UNKNOWN_PIECE)
    )
    disabled_flags = [
        _encode_field(flag, 0)
        for flag in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    ]
    return b"".join(
        [
            *(_encode_field(_MODEL_PIECES, piece) for piece in pieces),
            _encode_field(
                _MODEL_TRAINER, _encode_field(_TRAINER_MODEL_TYPE, _BPE_MODEL)
            ),
            _encode_field(
                _MODEL_NORMALIZER,
                b"".join(
                    [_encode_field(_NORMALIZER_NAME, b"identity"), *disabled_flags]
                ),
            ),
        ]
    )


class PieceCodec:
    """Encoder and decoder backed by a model from :func:`build_sentencepiece_model` and the ranks of its pieces."""

    def __init__(self, model: bytes, piece_ranks: np.ndarray):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.piece_ranks = piece_ranks
        self.pieces_by_rank = np.full(piece_ranks[-1] + 1, -1)
        self.pieces_by_rank[piece_ranks] = np.arange(len(piece_ranks))
        pieces = self.processor.id_to_piece(list(range(len(piece_ranks))))
        self.whole = {piece: [index] for index, piece in enumerate(pieces)}
        self.piece_bytes = pa.array(
            [_piece_to_token(piece) for piece in pieces], pa.large_binary()
        )
        self.split = PreTokenizer()
        self.encode = ChunkEncoder(self._encode_chunks).encode

    def decode(self, ids: RaggedArray) -> RaggedArray:
        in_range = (ids.values >= 0) & (ids.values < len(self.pieces_by_rank))
        if (
            not in_range.all()
            or ((piece_ids := self.pieces_by_rank[ids.values]) < 0).any()
        ):
            raise ValueError("an id is null or not in the vocabulary")
        return RaggedArray.of_bytes(self.piece_bytes.take(piece_ids)).merged(
            ids.offsets
        )

    def _encode_chunks(self, chunks: list[str]) -> RaggedArray:
        chunk_pretokens = list(map(self.split, chunks))
        pretokens = [
            _token_to_piece(pretoken.encode())
            for matches in chunk_pretokens
            for pretoken in matches
        ]
        bpe_ids = self.processor.encode(pretokens, num_threads=1)
        # A pre-token found in the vocabulary encodes as a single token, even if no merge sequence produces it.
        piece_ids = ids_to_ragged(map(self.whole.get, pretokens, bpe_ids))
        chunk_offsets = np.cumsum([0, *map(len, chunk_pretokens)])
        return RaggedArray(
            self.piece_ranks[piece_ids.values], piece_ids.offsets
        ).merged(chunk_offsets)


def _broadcast_codec(docs: DataFrame, rank_file: str) -> Callable[[], PieceCodec]:
    ranks = parse_ranks(read_vocabulary(rank_file))
    piece_ranks = np.array(sorted(ranks.values()), np.int32)
    return broadcast_per_worker(
        docs.sparkSession, PieceCodec, build_sentencepiece_model(ranks), piece_ranks
    )


def _to_binary_array(rows: RaggedArray) -> pa.Array:
    return rows.to_binary().cast(pa.binary())


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def _encode_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )

"""SentencePiece encoding with seeded BPE dropout, and decoding.

Text is first split into characters. A merge queue holds every adjacent pair that forms a piece,
and the highest-scoring pair is merged first. Dropout skips candidates based on a hash of the seed,
document id, position and piece (following Provilkov et al., "BPE-Dropout", 2020). Token ids are
therefore deterministic for a given seed, and different seeds give different segmentations.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from emberscope.llm.arrays import (
    UINT64_MASK,
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    pack_binary,
    unpack_binary,
)
from emberscope.llm.texts import sliced_arrow_udf, text_or_empty

_SPACE_MARK = "▁"
_NO_CANDIDATE = np.iinfo(np.int64).max
_LONGEST_IN_LOCKSTEP = 64
_PAIR_SLOTS = 1 << 20
# Detects normalisation, which would alter the double spaces, ligature or tab.
_PROBE_TEXT = "  Two  words, ﬁne\tand unquestionably 12 \n"


def encode_pieces(
    docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids``, ``n_pieces`` and ``lossless``, without a shuffle.

    ``lossless`` is true if the ids decode back to the original text. ``model_file`` is read on the
    driver and must be a BPE model with byte fallback and no normalisation. Without dropout, the
    ids match the sentencepiece library, except that a literal U+2581 is encoded as bytes because
    it would otherwise decode to a space.

    Null or empty text yields no ids. Duplicate rows get identical ids, and a null ``doc_id`` is
    treated like any other key.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    model = PieceModel(model_file)

    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        ids = model.encode(texts, keys.to_numpy().view(np.uint64), dropout)
        lossless = pc.equal(model.decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    dropout_key = xxhash64(lit(seed), col("doc_id").cast("long"))
    pieces = sliced_arrow_udf(encode, "ids array<int>, lossless boolean")(
        text_or_empty(), dropout_key
    )
    return docs.select("doc_id", pieces.alias("pieces")).selectExpr(
        "doc_id",
        "pieces.ids",
        "bigint(size(pieces.ids)) AS n_pieces",
        "pieces.lossless",
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null arrays are treated as empty. Control, null and out-of-vocabulary ids are skipped, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    model = PieceModel(model_file)

    def decode(ids: pa.Array) -> pa.Array:
        chunks = (ids[start : start + 64] for start in range(0, max(len(ids), 1), 64))
        return pa.concat_arrays([model.decode(chunk) for chunk in chunks])

    decoded = arrow_udf(decode, "binary")(coalesce("ids", array().cast("array<int>")))
    return encoded.select(
        "doc_id", make_valid_utf8(decoded.cast("string")).alias("text")
    )


class PieceModel:
    """Array-backed vocabulary and merge rules of a SentencePiece BPE model."""

    def __init__(self, model_file: str) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
        vocab_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            n
            for n in vocab_ids
            if not any(is_special(n) for is_special in special_checks)
        ]
        vocab = {
            processor.id_to_piece(n).replace(_SPACE_MARK, " "): n for n in normal_ids
        }

        self.size = len(vocab_ids)
        self.border = processor.unk_id()
        self.bytes = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        char_ids = {ord(piece): n for piece, n in vocab.items() if len(piece) == 1}
        self.characters = np.full(max(char_ids) + 2, -1, np.int32)
        self.characters[list(char_ids)] = list(char_ids.values())
        id_to_bytes = {n: piece.encode() for piece, n in vocab.items()}
        id_to_bytes |= {n: bytes([byte]) for byte, n in enumerate(self.bytes.tolist())}
        self.spellings = pa.array([id_to_bytes.get(n, b"") for n in vocab_ids])

        merges = {}
        self.may_touch = np.zeros(_PAIR_SLOTS, bool)
        for piece, n in vocab.items():
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    merges[self.pair(vocab[piece[:split]], vocab[piece[split:]])] = n
                bigram_key = self.pair(
                    vocab.get(piece[split - 1], 0), vocab.get(piece[split], 0)
                )
                self.may_touch[bigram_key % _PAIR_SLOTS] = True
        self.pairs = pd.Index(list(merges))
        self.merged = np.array(list(merges.values()))
        self.ranks = np.unique(
            [-processor.get_score(n) for n in vocab_ids], return_inverse=True
        )[1]

        probe_ids = self.encode(pa.array([_PROBE_TEXT]), np.zeros(1, np.uint64), 0)[
            0
        ].as_py()
        if self.border in self.bytes or probe_ids != processor.encode(_PROBE_TEXT):
            raise ValueError(f"{model_file} is not plain BPE with byte fallback")

    def pair(self, left, right):
        """Pack two token ids into a single integer key."""
        return left * (self.size | 1) + right

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as token ids, seeding dropout with its 64-bit key."""
        ids, boundaries = self._characters(texts)
        lengths = np.diff(boundaries, append=len(ids))
        base_keys = (
            np.append(keys, np.uint64(0)) - boundaries.astype(np.uint64) * GOLDEN_GAMMA
        )
        position_keys = (
            np.repeat(base_keys, lengths)
            + np.arange(len(ids), dtype=np.uint64) * GOLDEN_GAMMA
        )
        queue = _MergeQueue(self, ids, position_keys, dropout)

        # Split at character pairs that occur in no piece, so words can be merged independently.
        is_split = ~self.may_touch[self.pair(ids[:-1], ids[1:]) & _PAIR_SLOTS - 1]
        is_split[boundaries[:-1]] = is_split[boundaries[1:] - 1] = True
        splits = np.flatnonzero(is_split) + 1
        word_spans = np.column_stack([splits[:-1], splits[1:]])
        is_long = np.diff(splits) > _LONGEST_IN_LOCKSTEP
        queue.merge_in_lockstep(word_spans[~is_long])
        for start, end in word_spans[is_long].tolist():
            queue.merge_with_heap(start, end)

        ids[boundaries] = -1
        token_positions = np.flatnonzero(ids >= 0)
        offsets = np.searchsorted(token_positions, boundaries).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids[token_positions].astype(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self.size), flat_ids, self.border
        )
        data, offsets = unpack_binary(self.spellings.take(valid_ids))
        decoded = pack_binary(
            data, offsets[counts_to_offsets(pc.list_value_length(ids))]
        )
        trimmed = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), trimmed, decoded)

    def _characters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return character ids, with byte fallback, and the positions of the text separators."""
        prefix = pc.if_else(pc.equal(texts, ""), "\n", "\n ").cast(texts.type)
        prefixed = pc.binary_join_element_wise(prefix, texts, pa.scalar("", texts.type))
        data, offsets = unpack_binary(prefixed)
        data = np.append(data, np.uint8(0))
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_lead_byte = data & 0xC0 != 0x80
        char_ids = self.characters.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        positions = np.flatnonzero(is_lead_byte | (char_ids < 0))
        ids = np.where(char_ids < 0, self.bytes.take(data), char_ids)[positions]
        boundaries = np.searchsorted(positions, offsets)
        ids[boundaries] = self.border
        return ids, boundaries


class _MergeQueue:
    """Doubly linked list of symbols, tracking each one's candidate merge with its right neighbour.

    An entry packs the merge rank into the high 32 bits and the position into the low 32, so the
    minimum entry is merged next. Symbols removed by a merge have id -1.
    """

    def __init__(
        self, model: PieceModel, ids: np.ndarray, keys: np.ndarray, dropout: float
    ):
        self.model, self.ids, self.keys = model, ids, keys
        self.skip_below = int(dropout * 2**64)
        positions = np.arange(len(ids))
        self.after = positions + 1
        self.before = positions - 1
        self.entries = np.full(len(ids), _NO_CANDIDATE)
        self.pieces = np.zeros_like(ids)
        self._propose(positions[:-1])

    def merge_in_lockstep(self, word_spans: np.ndarray) -> None:
        """Apply the best merge in every (start, end) span at once, until no candidates remain."""
        # Reverse the spans so the gaps between words are empty ranges that reduceat does not scan.
        word_spans = word_spans[::-1]
        while len(word_spans):
            best = np.minimum.reduceat(self.entries, word_spans.ravel())[::2]
            active = np.flatnonzero(best != _NO_CANDIDATE)
            word_spans = word_spans.take(active, axis=0)
            positions = best[active] & 0xFFFFFFFF
            self._merge(positions)
            self._propose(np.concatenate([self.before[positions], positions]))

    def merge_with_heap(self, start: int, end: int) -> None:
        """Merge one long word using a heap, to avoid rescanning it after every merge."""
        heap = sorted(self.entries[start:end].tolist())
        while (entry := heapq.heappop(heap)) != _NO_CANDIDATE:
            position = entry & 0xFFFFFFFF
            if self.entries[position] == entry:
                self._merge(position)
                for neighbour in (int(self.before[position]), position):
                    heapq.heappush(heap, self._propose_one(neighbour))

    def _merge(self, positions) -> None:
        removed = self.after[positions]
        self.ids[positions] = self.pieces[positions]
        self.ids[removed], self.entries[removed] = -1, _NO_CANDIDATE
        successors = self.after[removed]
        self.after[positions], self.before[successors] = successors, positions

    def _propose(self, positions: np.ndarray) -> None:
        model = self.model
        merge_indices = model.pairs.get_indexer(
            model.pair(self.ids[positions], self.ids[self.after[positions]])
        )
        self.pieces[positions] = piece_ids = model.merged[merge_indices]
        can_merge = (merge_indices >= 0) & (
            mix64(self.keys[positions] + piece_ids.view(np.uint64)) >= self.skip_below
        )
        self.entries[positions] = np.where(
            can_merge, model.ranks[piece_ids] << 32 | positions, _NO_CANDIDATE
        )

    def _propose_one(self, position: int) -> int:
        model, entry = self.model, _NO_CANDIDATE
        pair = model.pair(int(self.ids[position]), int(self.ids[self.after[position]]))
        if pair in model.pairs:
            self.pieces[position] = piece_id = int(
                model.merged[model.pairs.get_loc(pair)]
            )
            if (
                mix64(int(self.keys[position]) + piece_id & UINT64_MASK)
                >= self.skip_below
            ):
                entry = int(model.ranks[piece_id]) << 32 | position
        self.entries[position] = entry
        return entry

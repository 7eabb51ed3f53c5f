"""SentencePiece BPE encoding with seeded merge dropout, and decoding.

A text starts as single characters, with a priority queue of candidate merges between adjacent pieces. The best
candidate is popped and either skipped or applied, which enqueues merges with the new piece's neighbours. The decision
depends on a hash of the seed, document id, position and piece, so each seed gives a different segmentation that is
deterministic across partitionings and task retries.

No piece can span two characters that are never adjacent in the vocabulary, so a text is split at those boundaries into
short runs, each with its own queue. The runs of a batch are processed in lockstep with vectorized operations.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from medlattice.llm.batches import mix64, lengths_to_offsets, concat_ranges, slices
from medlattice.llm.documents import text_or_empty

SPACE_MARKER = "▁"

_SLICE_BYTES = 1 << 19
_RUN_WIDTHS = (4, 8, 12, 16, 32, 128)
_NO_MERGE = np.iinfo(np.int32).max
_TOMBSTONE = -1


def encode_pieces(
    docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return one row per document: ``doc_id``, its piece ``ids``, ``n_tokens``, and a ``lossless`` round-trip flag.

    ``model`` is the content of a ``.model`` file: BPE with byte fallback and no text normalization. Without dropout
    the ids match the ``sentencepiece`` library's, except that a literal U+2581 is encoded as bytes, because the library
    would turn it into a space. A null or empty text has no ids. Rows with the same id and text get the same ids.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    broadcast_model = _validate_and_broadcast(docs, model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceModel(broadcast_model.value)
        for batch in batches:
            for rows in slices(pc.binary_length(batch["text"]), _SLICE_BYTES):
                doc_ids, texts, keys = batch[rows].columns
                ids = tokenizer.encode(texts, keys.to_numpy().view(np.uint64), dropout)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "ids": ids,
                        "lossless": pc.equal(tokenizer.decode(ids), texts),
                    }
                )

    doc_id = F.col("doc_id").cast("bigint")
    keyed = docs.select(
        doc_id,
        text_or_empty().alias("text"),
        F.xxhash64(F.lit(seed), doc_id).alias("key"),
    )
    encoded = keyed.mapInArrow(
        encode, "doc_id bigint, ids array<int>, lossless boolean"
    )
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), "lossless"
    )


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null or empty arrays decode to an empty string, control pieces and null ids are skipped, and invalid UTF-8 bytes
    become U+FFFD. An out-of-vocabulary id raises an error.
    """
    broadcast_model = _validate_and_broadcast(encoded, model)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(PieceModel(broadcast_model.value).decode, batches)

    return encoded.select("doc_id", decode("ids").alias("text"))


def _validate_and_broadcast(df: DataFrame, model: bytes) -> Broadcast:
    """Broadcast the model after checking that an edge-case text round-trips and encodes as in ``sentencepiece``."""
    sample_text = " Ｔwo  spaces,\ta ﬁne 𝄞 and unbelievable internationalization\n"
    processor = SentencePieceProcessor(model_proto=model)
    expected = processor.encode(sample_text)
    if processor.decode(expected) != sample_text or PieceModel(model).encode(
        pa.array([sample_text])
    ).to_pylist() != [expected]:
        raise ValueError(
            "Only BPE models with byte fallback that leave text unchanged are supported"
        )
    return df.sparkSession.sparkContext.broadcast(model)


class PieceModel:
    """A SentencePiece vocabulary stored as lookup arrays."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.vocab_size()
        self.unknown = processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        reserved = {
            self.unknown,
            *self._byte_ids.tolist(),
            *filter(processor.is_control, range(self.size)),
        }
        ids = {
            processor.id_to_piece(i).replace(SPACE_MARKER, " "): i
            for i in range(self.size)
            if i not in reserved
        }

        piece_bytes = {i: piece.encode() for piece, i in ids.items()} | {
            self.unknown: " ⁇ ".encode()
        }
        piece_bytes |= {
            i: bytes([byte]) for byte, i in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array([piece_bytes.get(i, b"") for i in range(self.size)])

        self._character_ids = np.full(0x110000, self.unknown, np.int32)
        char_ids = {ord(piece): i for piece, i in ids.items() if len(piece) == 1}
        self._character_ids[list(char_ids)] = list(char_ids.values())
        bigrams = {pair for piece in ids for pair in zip(piece, piece[1:])}
        self._neighbours = pd.Index(
            [ids[left] * self.size + ids[right] for left, right in bigrams]
        )

        splits = (
            (piece[:pos], piece[pos:], i)
            for piece, i in ids.items()
            for pos in range(1, len(piece))
        )
        merges = {
            ids[left] * self.size + ids[right]: i
            for left, right, i in splits
            if left in ids and right in ids
        }
        scores = np.array([processor.get_score(i) for i in merges.values()])
        self._pairs = pd.Index(list(merges))
        ranks = np.unique(-scores, return_inverse=True)[1]
        self._merge_of = dict(zip(merges, zip(ranks.tolist(), merges.values())))
        # Looking up a pair with no merge returns -1, which indexes the sentinel appended here.
        self._merged = np.append(list(merges.values()), _TOMBSTONE).astype(np.int32)
        self._ranks = np.append(ranks, _NO_MERGE).astype(np.int32)
        self.piece_keys = _odd_hashes(np.arange(self.size, dtype=np.uint64))

    def merges(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merge rank (lower is better) and the merged piece id for each pair of pieces."""
        indices = self._pairs.get_indexer(left.astype(np.int64) * self.size + right)
        return self._ranks[indices], self._merged[indices]

    def merge(self, left: int, right: int) -> tuple[int, int] | None:
        return self._merge_of.get(left * self.size + right)

    def encode(
        self, texts: pa.Array, keys: np.ndarray | None = None, dropout: float = 0.0
    ) -> pa.ListArray:
        prefixed = [text and " " + text for text in texts.to_pylist()]
        lengths = np.array([len(text) for text in prefixed])
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), np.uint32)
        symbols = self._character_ids[code_points]
        offsets = lengths_to_offsets(lengths)

        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbours.get_indexer(
                symbols[:-1].astype(np.int64) * self.size + symbols[1:]
            )
            < 0
        )
        is_boundary[offsets] = True
        keys = np.zeros(len(texts), np.uint64) if keys is None else keys
        position_keys = _odd_hashes(
            concat_ranges(keys.view(np.int64), lengths).view(np.uint64)
        )
        _MergeQueues(self, symbols, position_keys, dropout).work_off(
            np.flatnonzero(is_boundary)
        )

        unknown = np.flatnonzero(symbols == self.unknown)
        id_counts = (symbols != _TOMBSTONE).astype(np.int64)
        id_counts[unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[unknown], side="right"
        )
        ids = np.repeat(symbols, id_counts)
        id_offsets = lengths_to_offsets(id_counts)
        fallback_bytes = np.frombuffer(
            code_points[unknown].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[concat_ranges(id_offsets[unknown], id_counts[unknown])] = self._byte_ids[
            fallback_bytes
        ]
        return pa.ListArray.from_arrays(id_offsets[offsets], ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        piece_bytes = pa.ListArray.from_arrays(
            offsets, self._spellings.take(ids.flatten()).fill_null(b"")
        )
        joined = pc.binary_join(piece_bytes, b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace").removeprefix(" ") for text in joined],
            pa.string(),
        )


class _MergeQueues:
    """Merges ``symbols`` in place. Pieces are indexed by their first character, and candidates by their left piece.

    A candidate's dropout hash is the product of its position key and piece key, modulo 2^32. Candidates with a hash
    below ``skip_below`` are skipped.
    """

    def __init__(
        self, model: PieceModel, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ):
        self.model = model
        self.symbols = symbols
        self.keys = keys
        self.skip_below = int(dropout * 2**32)
        self.before = np.arange(-1, len(symbols))
        self.after = np.arange(1, len(symbols) + 1)
        self.ranks, self.outcomes = model.merges(symbols, np.roll(symbols, -1))

    def work_off(self, boundaries: np.ndarray) -> None:
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        self.ranks[boundaries[1:] - 1] = _NO_MERGE
        for prev_width, width in zip((1, *_RUN_WIDTHS), _RUN_WIDTHS):
            in_bucket = (prev_width < sizes) & (sizes <= width)
            self._in_step(
                starts[in_bucket], starts[in_bucket] + sizes[in_bucket], width
            )
        for run in np.flatnonzero(sizes > _RUN_WIDTHS[-1]):
            self._with_heap(slice(boundaries[run], boundaries[run + 1]))

    def _in_step(self, starts: np.ndarray, ends: np.ndarray, width: int) -> None:
        """Merge short runs in lockstep: each pass scans every run's candidates and processes the best one."""
        positions = np.minimum(starts[:, None] + np.arange(width), ends[:, None] - 1)
        while len(starts):
            best = starts + self.ranks[positions].argmin(axis=1)
            is_active = self.ranks[best] != _NO_MERGE
            if not is_active.all():
                best = best[is_active]
                starts = starts[is_active]
                ends = ends[is_active]
                positions = positions[is_active]
            self._handle(best, starts, ends)

    def _with_heap(self, run: slice) -> None:
        """Merge one long run using a heap, since rescanning all candidates at each step would take quadratic time."""
        symbols = self.symbols[run].tolist()
        keys = self.keys[run].tolist()
        heap = []
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def push_candidate(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < len(symbols):
                pair = symbols[pos], symbols[next_pos[pos]]
                if merge := self.model.merge(*pair):
                    heapq.heappush(heap, (merge[0], pos, next_pos[pos], pair, merge[1]))

        for pos in range(len(symbols)):
            push_candidate(pos)
        while heap:
            _, pos, right_pos, pair, piece = heapq.heappop(heap)
            is_current = (symbols[pos], symbols[right_pos]) == pair
            if (
                is_current
                and keys[pos] * int(self.model.piece_keys[piece]) % 2**32
                >= self.skip_below
            ):
                symbols[pos], symbols[right_pos] = piece, _TOMBSTONE
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        self.symbols[run] = symbols

    def _handle(
        self, positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Dequeue one candidate per run and either skip it, or apply it and enqueue merges with its new neighbours."""
        self.ranks[positions] = _NO_MERGE
        should_merge = (
            self.keys[positions] * self.model.piece_keys[self.outcomes[positions]]
            >= self.skip_below
        )
        positions = positions[should_merge]
        starts = starts[should_merge]
        ends = ends[should_merge]

        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.symbols[positions] = self.outcomes[positions]
        self.symbols[right_positions], self.ranks[right_positions] = (
            _TOMBSTONE,
            _NO_MERGE,
        )
        self.after[positions], self.before[next_positions] = next_positions, positions

        stale_positions = np.concatenate(
            [
                self.before[positions[positions > starts]],
                positions[next_positions < ends],
            ]
        )
        pairs = self.symbols[stale_positions], self.symbols[self.after[stale_positions]]
        self.ranks[stale_positions], self.outcomes[stale_positions] = self.model.merges(
            *pairs
        )


def _odd_hashes(values: np.ndarray) -> np.ndarray:
    return mix64(values).astype(np.uint32) | 1

"""Substring deduplication that removes repeated passages by doubling the window length on each pass.

A window can only be a duplicate if every shorter window inside it is one too. The first pass therefore compares all
short windows, and each later pass searches only the remaining candidate spans, at twice the length. Documents with no
candidate spans skip later passes. The search ends when no candidates remain or the target length is reached.

Each pass hash-partitions documents into blocks. A block emits each distinct window fingerprint once, packed by bucket,
which limits skew: even a passage with a billion copies adds at most one entry per block to its bucket. A bucket returns
a bitmap, one bit per fingerprint, only for cells (block-bucket pairs) that contain a duplicate. Early passes use 32-bit
fingerprints, since a false positive only costs time. The final pass uses 64 bits plus a separate bucket hash, so the
probability of wrongly removing a window is about 2^-43 at any corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from medlattice.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    slices,
    split_words,
    window_hashes,
)
from medlattice.llm.documents import text_or_empty
from medlattice.sources.scratch import materialize

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_FULL_TEXT_SPAN = f"array(named_struct('start', 0, 'end', {2**31 - 1}))"
_BLOCKS_PER_BUCKET = 3
_MAX_TASKS = 100_000


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    first_window: int = 9,
    block_bytes: int = 5_000_000,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, so duplicate
    rows also lose their text, unless it is shorter than the window. Returns one row per document: ``doc_id``,
    ``n_words``, ``n_removed``, the ``removed`` spans (word offsets, end exclusive), and ``text``, the remaining words
    joined by single spaces. Null and empty texts have no words. ``first_window`` (the initial window length) and
    ``block_bytes`` (the amount of text a task holds in memory at once) only affect performance.
    """
    if min(window, first_window) < 1:
        raise ValueError("A window needs at least one word")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    (remaining_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    deduplicated = texts.mapInArrow(
        _count_duplicate_rows, "doc_id bigint, text string, copies bigint"
    )
    candidates = deduplicated.withColumn("spans", F.expr(_FULL_TEXT_SPAN))

    finished_dfs = []
    length = min(first_window, window)
    while True:
        dedup_pass = _DedupPass(
            length, window, blocks=1 + (remaining_bytes or 0) // block_bytes
        )
        pass_df = dedup_pass.narrow(candidates).withColumns(
            {"bytes": F.octet_length("text"), "open": F.size("spans") > 0}
        )
        pass_df = materialize(pass_df, "repeats", partition_by=["open"])
        candidates = pass_df.filter("open")
        remaining_bytes = (
            0 if dedup_pass.is_last else candidates.agg(F.sum("bytes")).first()[0]
        )
        if not remaining_bytes:
            return _remove_spans(reduce(DataFrame.unionByName, finished_dfs, pass_df))
        finished_dfs.append(pass_df.filter("NOT open"))
        length = min(2 * length, window)


def _count_duplicate_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate rows with the same id and text in each batch to avoid skew, as they all hash to one block."""
    for batch in batches:
        groups = pa.table(batch).group_by(["doc_id", "text"], use_threads=False)
        yield from groups.aggregate([([], "count_all")]).rename_columns(
            ["doc_id", "text", "copies"]
        ).to_batches()


def _group_evenly(df: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Group by an integer id below ``n_groups``. Hash partitioning would spread the groups unevenly across tasks."""
    return df.repartitionById(min(n_groups, _MAX_TASKS), id_col).groupBy(id_col)


@dataclass(frozen=True)
class _DedupPass:
    """A single deduplication pass over all candidate windows of a given length."""

    length: int
    window: int
    blocks: int

    @property
    def buckets(self) -> int:
        return 1 + self.blocks // _BLOCKS_PER_BUCKET

    @property
    def is_last(self) -> bool:
        return self.length == self.window

    @property
    def fingerprint_type(self) -> type:
        return np.uint64 if self.is_last else np.uint32

    def narrow(self, candidates: DataFrame) -> DataFrame:
        """Narrow each document's ``spans`` to the ranges in which every window of this length is a duplicate.

        Spans shorter than the final window are pruned immediately.
        """
        block = (
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.blocks))
            .cast("int")
            .alias("block")
        )
        blocks = _group_evenly(
            candidates.select(block, "doc_id", "text", "copies", "spans"),
            "block",
            self.blocks,
        )
        fingerprints = blocks.applyInArrow(
            lambda docs: self.ask(docs), "block int, bucket int, fingerprints binary"
        )
        buckets = _group_evenly(fingerprints, "bucket", self.buckets)
        bitmaps = buckets.applyInArrow(
            lambda cells: self.answer(cells), "block int, bucket int, bits binary"
        )
        cogrouped = blocks.cogroup(_group_evenly(bitmaps, "block", self.blocks))
        schema = f"doc_id bigint, text string, copies bigint, spans {_SPANS_TYPE}"
        long_spans = F.filter(
            "spans", lambda span: span["end"] - span["start"] >= self.window
        )
        return cogrouped.applyInArrow(
            lambda docs, bits: self.settle(docs, bits), schema
        ).withColumn("spans", long_spans)

    def ask(self, docs: pa.Table) -> pa.Table:
        windows = _CandidateWindows(docs, self)
        return pa.table(
            {
                "block": pa.repeat(docs["block"][0], len(windows.buckets)),
                "bucket": windows.buckets,
                "fingerprints": _pack_binary(
                    windows.fingerprints, np.diff(windows.edges)
                ),
            }
        )

    def answer(self, cells: pa.Table) -> pa.Table:
        """Return a bitmap per cell flagging fingerprints duplicated in the bucket. Cells with none are omitted."""
        fingerprints, sizes = _unpack_binary(
            cells["fingerprints"], self.fingerprint_type
        )
        ordered = np.sort(fingerprints)
        duplicates = pa.array(ordered[1:][ordered[1:] == ordered[:-1]])
        flags = pc.is_in(fingerprints, duplicates).to_numpy(zero_copy_only=False)
        n_bytes = (sizes + 7) // 8
        bits = np.zeros(8 * n_bytes.sum(), bool)
        bits[concat_ranges(8 * lengths_to_offsets(n_bytes)[:-1], sizes)] = flags
        bitmaps = cells.select(["block", "bucket"]).append_column(
            "bits", _pack_binary(np.packbits(bits), n_bytes)
        )
        return bitmaps.filter(
            np.logical_or.reduceat(flags, lengths_to_offsets(sizes)[:-1])
        )

    def settle(self, docs: pa.Table, bitmaps: pa.Table) -> pa.Table:
        windows = _CandidateWindows(docs, self)
        cell_indices = np.searchsorted(windows.buckets, bitmaps["bucket"].to_numpy())
        sizes = np.diff(windows.edges)[cell_indices]
        bits, n_bytes = _unpack_binary(bitmaps["bits"], np.uint8)
        flags = np.unpackbits(bits).view(bool)[
            concat_ranges(8 * lengths_to_offsets(n_bytes)[:-1], sizes)
        ]
        is_duplicate = windows.occurrences() > 1
        is_duplicate[concat_ranges(windows.edges[cell_indices], sizes)] |= flags
        return docs.select(["doc_id", "text", "copies"]).append_column(
            "spans", windows.stretches(is_duplicate)
        )


class _CandidateWindows:
    """A block's candidate windows. Distinct windows are sorted so that their order is independent of row order.

    The windows from ``edges[i]`` up to ``edges[i + 1]`` form a cell, which is shuffled to ``buckets[i]``.
    """

    def __init__(self, docs: pa.Table, dedup_pass: _DedupPass):
        words = split_words(docs["text"].combine_chunks())
        spans = docs["spans"].combine_chunks()
        doc_idx = spans.value_parent_indices().to_numpy()
        start, end = (field.to_numpy() for field in spans.flatten().flatten())
        counts = (
            np.minimum(end, np.diff(words.offsets)[doc_idx])
            - start
            - dedup_pass.length
            + 1
        ).clip(0)
        self.length = dedup_pass.length
        self.offsets = words.offsets
        self.copies = docs["copies"].to_numpy()
        self.starts = concat_ranges(words.offsets[doc_idx] + start, counts)
        self.owners = np.repeat(doc_idx, counts)

        hashes = words.hashes()
        full_hashes = window_hashes(hashes, dedup_pass.length)[self.starts]
        bucket_hashes = (
            window_hashes(hashes, dedup_pass.length, seed=2**32)[self.starts]
            if dedup_pass.is_last
            else full_hashes >> 32
        )
        fingerprints = full_hashes.astype(dedup_pass.fingerprint_type)
        buckets = (bucket_hashes % dedup_pass.buckets).astype(
            np.min_scalar_type(dedup_pass.buckets)
        )
        order = np.argsort(fingerprints)
        order = order[np.argsort(buckets[order], kind="stable")]
        fingerprints = fingerprints[order]
        buckets = buckets[order]
        is_new = _run_start_mask(fingerprints) | _run_start_mask(buckets)
        self.slots = np.empty_like(order)
        self.slots[order] = np.cumsum(is_new) - 1
        self.fingerprints = fingerprints[is_new]
        buckets = buckets[is_new]
        self.edges = np.append(np.flatnonzero(_run_start_mask(buckets)), len(buckets))
        self.buckets = buckets[self.edges[:-1]].astype(np.int32)

    def occurrences(self) -> np.ndarray:
        """Count the occurrences of each distinct window within this block."""
        return np.bincount(self.slots, self.copies[self.owners])

    def stretches(self, is_selected: np.ndarray) -> pa.ListArray:
        """Return each document's word spans covered by consecutive runs of the selected distinct windows."""
        window_mask = is_selected[self.slots]
        starts = self.starts[window_mask]
        doc_idx = self.owners[window_mask]
        runs = np.flatnonzero(
            _run_start_mask(starts - np.arange(len(starts))) | _run_start_mask(doc_idx)
        )
        span_start = starts[runs] - self.offsets[doc_idx[runs]]
        span_end = span_start + np.diff(runs, append=len(starts)) - 1 + self.length
        return _build_span_lists(doc_idx[runs], span_start, span_end, len(self.copies))


def _remove_spans(docs: DataFrame) -> DataFrame:
    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _remove_spans_from_batch(batch[rows])
                for rows in slices(pc.binary_length(batch["text"]))
            )

    schema = f"doc_id bigint, n_words bigint, n_removed bigint, removed {_SPANS_TYPE}, text string, copies bigint"
    cleaned = docs.select("doc_id", "text", "copies", "spans").mapInArrow(
        clean_batches, schema
    )
    return cleaned.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


def _remove_spans_from_batch(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(docs["text"])
    doc_idx = docs["spans"].value_parent_indices().to_numpy()
    start, end = (field.to_numpy() for field in docs["spans"].flatten().flatten())
    is_new_span = _run_start_mask(doc_idx) | (start > np.roll(end, 1))
    doc_idx = doc_idx[is_new_span]
    start = start[is_new_span]
    end = end[np.roll(is_new_span, -1)]
    keep_mask = np.ones(len(words.values), bool)
    keep_mask[concat_ranges(words.offsets[doc_idx] + start, end - start)] = False
    output_offsets = lengths_to_offsets(keep_mask)[words.offsets]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(words.offsets - output_offsets),
            "removed": _build_span_lists(doc_idx, start, end, len(docs)),
            "text": pc.binary_join(
                pa.ListArray.from_arrays(
                    output_offsets, words.values.filter(keep_mask)
                ),
                " ",
            ),
            "copies": docs["copies"],
        }
    )


def _build_span_lists(
    doc_idx: np.ndarray, start: np.ndarray, end: np.ndarray, n_docs: int
) -> pa.ListArray:
    spans = pa.StructArray.from_arrays(
        [start.astype(np.int32), end.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(doc_idx, minlength=n_docs)), spans
    )


def _pack_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array whose element ``i`` holds the next ``sizes[i]`` values."""
    offsets = (values.itemsize * lengths_to_offsets(sizes)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_binary(
    packed: pa.ChunkedArray, value_type: type
) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and sizes that were passed to ``_pack_binary``."""
    (joined,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(packed)], packed.combine_chunks()), b""
    )
    values = np.frombuffer(joined.as_buffer(), value_type)
    return values, pc.binary_length(packed).to_numpy() // values.itemsize


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start

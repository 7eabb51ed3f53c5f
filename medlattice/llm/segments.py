"""Score the words in a batch of texts and find the maximal-scoring passages."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from medlattice.llm.batches import WordBatch, split_words

STEM_LENGTHS = (6, 5, 4, 3)
STEM_MARKER = "*"
PASSAGE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "log_odds": pa.float64()}
)
SCAN_TYPE = pa.struct({"n_words": pa.int64(), "passages": pa.list_(PASSAGE_TYPE)})


def lower_case_words(texts: pa.Array) -> WordBatch:
    return split_words(pc.utf8_lower(texts), r"[^\pL\pN\pM]+")


class Lexicon(NamedTuple):
    """Log-odds of words and stems, with a row per term and a column per lexicon variant. NaN marks a missing term."""

    terms: list[str]
    log_odds: np.ndarray
    neutral: float

    def scan(self, texts: pa.Array, variant_ids: np.ndarray) -> pa.Array:
        """Return each text's word count and maximal-scoring passages, using its lexicon variant."""
        words = lower_case_words(texts)
        scores = self._scores(
            words.values, np.repeat(variant_ids, np.diff(words.offsets))
        )
        bounds = pairwise(words.offsets.tolist())
        return pa.array(
            [
                (end - start, find_maximal_segments(scores[start:end]))
                for start, end in bounds
            ],
            SCAN_TYPE,
        )

    def _scores(self, words: pa.Array, variant_ids: np.ndarray) -> np.ndarray:
        """Score each word by exact match, falling back to its longest known stem and then to the neutral score."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        lengths = pc.utf8_length(distinct)
        stems = [
            pc.if_else(
                pc.greater(lengths, n), pc.utf8_slice_codeunits(distinct, 0, n), ""
            )
            for n in STEM_LENGTHS
        ]
        terms = pa.concat_arrays(
            [
                distinct,
                *(pc.binary_join_element_wise(stem, STEM_MARKER, "") for stem in stems),
            ]
        )
        term_indices = (
            pc.index_in(terms, pa.array(self.terms, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        score_table = np.full((len(distinct), self.log_odds.shape[1]), self.neutral)
        for indices in reversed(np.split(term_indices, 1 + len(stems))):
            matched_scores = self.log_odds[indices[indices >= 0]]
            score_table[indices >= 0] = np.where(
                np.isnan(matched_scores), score_table[indices >= 0], matched_scores
            )
        return score_table[encoded.indices.to_numpy(), variant_ids]


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, end and sum of the highest-scoring segment and, recursively, of those on either side of it.

    Uses the linear-time algorithm of Ruzzo and Tompa (1999). Each stack entry stores the prefix sums before and after
    its segment, and a pointer to the nearest earlier segment with a lower starting sum, its only merge candidate.
    """
    prefix_sums = np.concatenate([[0], scores.cumsum()])
    positives = np.flatnonzero(scores > 0)
    stack: list[tuple[int, int, float, float, int]] = []
    for start, low, high in zip(
        positives.tolist(),
        prefix_sums[positives].tolist(),
        prefix_sums[positives + 1].tolist(),
    ):
        end, prev_idx = start + 1, len(stack) - 1
        while prev_idx >= 0:
            prev_start, _, prev_low, prev_high, back_pointer = stack[prev_idx]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del stack[prev_idx:]
            prev_idx = back_pointer
        stack.append((start, end, low, high, prev_idx))
    return [(start, end, high - low) for start, end, low, high, _ in stack]

"""Exact token counts for every prefix of a text, computed in one dynamic programming pass.

Dropping the last token of a word's BPE encoding leaves the encoding of the preceding text. So of all tokens that end
at a given position, exactly one can follow the last token of the preceding prefix without BPE merging across the token
boundary, and ``count[end] = count[start of that token] + 1``. Once every prefix count is known, finding the truncation
point for any token budget is a lookup and needs no re-encoding.

Supports BPE tokenizers with an end-of-word suffix whose pieces never contain whitespace. Normalization and
pre-tokenization rules come from the ``tokenizers`` library.
"""

import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from tokenizers import Tokenizer, normalizers

from medlattice.llm.batches import slices
from medlattice.llm.documents import text_or_empty

_SLICE_BYTES = 20_000_000
_BOUNDARY_CACHE_SIZE = 500_000
_MAX_SHARED_LENGTH = 64
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PIECE_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
# Fast path for the most common words: Latin or Cyrillic letters, then punctuation. These split without the library.
_PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿА-я]*)(?P<marks>[!#-&(-/:;?]*)$"
# Sentinel delta for a byte that is not the last byte of a character.
_NO_DELTA = b"\x80"
_TRUNCATION_TYPE = pa.struct(
    {"budget": pa.int64(), "n_chars": pa.int64(), "n_tokens": pa.int64()}
)


def count_tokens(
    docs: DataFrame,
    tokenizer: bytes,
    budgets: Sequence[int] = (),
    prefixes: bool = False,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cuts``, a truncation point per budget.

    ``tokenizer`` is the content of a tokenizer JSON file. Special tokens are not added, but one that appears in the
    text counts as a single token. Each entry in ``cuts`` holds the ``budget`` and the ``n_chars`` and ``n_tokens`` of
    the longest prefix within it. If ``prefixes`` is set, ``prefix_tokens[i]`` is the token count of the first ``i``
    characters. Character offsets refer to the NFC-normalized text; nearly all text is already in NFC. Null and empty
    texts have zero bytes and zero tokens.
    """
    if min(budgets, default=0) < 0:
        raise ValueError("A budget cannot be negative")
    _validate_tokenizer(json.loads(tokenizer))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)
    result_type = pa.struct(
        {
            "n_tokens": pa.int64(),
            "cuts": pa.list_(_TRUNCATION_TYPE),
            "prefix_tokens": pa.list_(pa.int32()),
        }
    )

    def build_result(counts: np.ndarray) -> tuple:
        # Counts can decrease as a word grows, so the longest prefix within budget may come after one that exceeds it.
        lengths = [np.flatnonzero(counts <= budget)[-1] for budget in budgets]
        return (
            counts[-1],
            list(zip(budgets, lengths, counts[lengths])),
            counts if prefixes else None,
        )

    @F.arrow_udf(from_arrow_type(result_type))
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixCounter(tokenizer_broadcast.value)
        for texts in batches:
            for rows in slices(pc.binary_length(texts), _SLICE_BYTES):
                yield pa.array(
                    list(map(build_result, counter.counts(texts[rows]))), result_type
                )

    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    counts_df = docs.select(
        "doc_id", n_bytes.alias("n_bytes"), count(text_or_empty()).alias("counted")
    )
    return counts_df.select("doc_id", "n_bytes", "counted.*").drop(
        *([] if prefixes else ["prefix_tokens"])
    )


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    normalizer_steps = (config.get("normalizer") or {}).get("normalizers")
    pre_tokenizer = (config.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
    if not (
        model.get("end_of_word_suffix")
        and normalizer_steps == _NORMALIZERS
        and pre_tokenizer.get("pattern") == _PIECE_PATTERN
    ):
        raise ValueError(
            "Only lower-casing BPE tokenizers with word ends, which drop white space, are supported"
        )


class PrefixCounter:
    """Computes prefix token counts for a given tokenizer.

    Counts are delta-encoded internally: one signed byte per character holds the change in token count. Words are
    tokenized independently, so a text's deltas are the concatenated deltas of its words, and each distinct word is
    processed once.
    """

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        vocabulary = config["model"]["vocab"]
        word_suffix = config["model"]["end_of_word_suffix"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._births = {
            vocabulary["".join(merges[rank])]: (rank, *parts)
            for parts, rank in self._ranks.items()
        }
        self._seams: dict[tuple[int | None, int], bool] = {}

        byte_decoder = _byte_alphabet()
        special_tokens = [token["content"] for token in config["added_tokens"]]
        tokens = {
            name.translate(byte_decoder).encode("latin-1"): (
                vocabulary.get(name),
                vocabulary.get(name + word_suffix),
            )
            for name in {
                name.removesuffix(word_suffix) for name in vocabulary
            }.difference(special_tokens)
        }
        # Map every token prefix to its (mid-piece, end-of-piece) token ids, with None where there is no such token.
        self._spellings = {
            token[:end]: (None, None)
            for token in tokens
            for end in range(1, len(token))
        } | tokens
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._rules = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )

    def counts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each text, yield the token counts of the first 0, 1, 2, ... characters of its NFC form."""
        normalized = pa.array(
            (" " + self._composed(text.as_py()).replace("\n", " ") for text in texts),
            pa.string(),
        )
        words = pc.split_pattern(normalized, " ")
        encoded = words.values.dictionary_encode()
        word_deltas = pa.ListArray.from_arrays(
            words.offsets, self._word_steps(encoded.dictionary).take(encoded.indices)
        )
        for deltas in pc.binary_join(word_deltas, b"\0"):
            yield np.frombuffer(deltas.as_buffer(), np.int8).cumsum(dtype=np.int32)

    def _composed(self, text: str) -> str:
        if unicodedata.is_normalized("NFC", text):
            return text
        return "".join(map(normalizers.NFC().normalize_str, self._specials.split(text)))

    def _word_steps(self, words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        pieces = (
            pa.concat_arrays([pc.utf8_lower(letters), punctuation])
            .cast(pa.binary())
            .dictionary_encode()
        )
        order = pc.sort_indices(pieces.dictionary)
        piece_deltas = pa.array(
            self._piece_steps(pieces.dictionary.take(order).to_numpy(False)),
            pa.binary(),
        )
        deltas = piece_deltas.take(np.argsort(order)).take(pieces.indices)
        plain_deltas = pc.binary_join_element_wise(
            deltas[: len(words)], deltas[len(words) :], b""
        )
        fallback_deltas = map(
            self._steps_with_specials, words.filter(plain_deltas.is_null()).to_pylist()
        )
        return pc.replace_with_mask(
            plain_deltas, plain_deltas.is_null(), pa.array(fallback_deltas, pa.binary())
        )

    def _steps_with_specials(self, word: str) -> bytes:
        *parts, suffix = self._specials.split(word)
        deltas = []
        for prefix, special_token in zip(parts[::2], parts[1::2]):
            # A special token is tokenized as ordinary text until its last character makes it a single token.
            partial_deltas = self._ordinary_steps(prefix + special_token[:-1])
            deltas += [*partial_deltas, 1 - sum(partial_deltas[len(prefix) :])]
        return array("b", deltas + self._ordinary_steps(suffix)).tobytes()

    def _ordinary_steps(self, word: str) -> list[int]:
        char_forms = (
            word.lower()
            if word.isascii()
            else list(map(self._rules.normalizer.normalize_str, word))
        )
        normalized = "".join(char_forms)
        spans = [
            span for _, span in self._rules.pre_tokenizer.pre_tokenize_str(normalized)
        ]
        deltas = [0] * len(normalized)
        for (start, end), piece_deltas in zip(
            spans,
            self._piece_steps(normalized[start:end].encode() for start, end in spans),
        ):
            deltas[start:end] = array("b", piece_deltas)
            if (
                end - start == 3
                and normalized[start] == "'"
                and normalized[start + 1].isalpha()
            ):
                # A partial contraction, such as 'r from 're, splits into two single-token pieces.
                deltas[start + 1 : end] = 1, sum(deltas[start:end]) - 2
        if len(normalized) == len(word):
            return deltas
        return [
            sum(deltas[end - len(form) : end])
            for form, end in zip(char_forms, accumulate(map(len, char_forms)))
        ]

    def _piece_steps(self, pieces: Iterable[bytes]) -> Iterator[bytes]:
        """Yield each piece's token count deltas, computed by dynamic programming.

        Each prefix is counted twice: as the start of a longer piece, and as a complete piece. Results for the prefix
        shared with the previous piece are reused, so sorted input is fastest. ``min_starts`` holds the earliest
        possible start of a token ending at each position, and is non-decreasing.
        """
        token_lookup = self._spellings
        can_follow = self._can_follow
        cached_prefix = b""
        last_token = [None]
        inner_counts = [0]
        final_counts = [0]
        deltas = bytearray(_NO_DELTA)
        min_starts = [0]
        for piece in pieces:
            while not piece.startswith(cached_prefix):
                cached_prefix = cached_prefix[:-1]
            n_cached = len(cached_prefix) + 1
            del (
                last_token[n_cached:],
                inner_counts[n_cached:],
                final_counts[n_cached:],
                deltas[n_cached:],
                min_starts[n_cached:],
            )
            for end in range(n_cached, len(piece) + 1):
                if b"\x80" <= piece[end : end + 1] < b"\xc0":
                    final_counts.append(final_counts[-1])
                    deltas += _NO_DELTA
                start = min_starts[-1]
                while piece[start:end] not in token_lookup:
                    start += 1
                min_starts.append(start)
                while len(inner_counts) == end or len(final_counts) == end:
                    inner_id, final_id = token_lookup.get(
                        piece[start:end], (None, None)
                    )
                    if (
                        len(inner_counts) == end
                        and inner_id is not None
                        and can_follow(last_token[start], inner_id)
                    ):
                        last_token.append(inner_id)
                        inner_counts.append(inner_counts[start] + 1)
                    if (
                        len(final_counts) == end
                        and final_id is not None
                        and can_follow(last_token[start], final_id)
                    ):
                        final_counts.append(inner_counts[start] + 1)
                        deltas.append((final_counts[-1] - final_counts[-2]) % 256)
                    start += 1
            cached_prefix = piece[:_MAX_SHARED_LENGTH]
            yield bytes(deltas).replace(_NO_DELTA, b"")

    def _can_follow(self, left: int | None, right: int) -> bool:
        """Return whether BPE leaves this pair of adjacent tokens unchanged. Any token can start a piece."""
        if (is_valid := self._seams.get((left, right))) is None:
            if len(self._seams) >= _BOUNDARY_CACHE_SIZE:
                self._seams.clear()
            is_valid = self._seams[left, right] = not self._merges_across(left, right)
        return is_valid

    def _merges_across(self, left: int | None, right: int) -> bool:
        """Undo both tokens' merges in reverse order and check whether a merge across their boundary takes priority.

        Ties in rank go to the leftmost merge.
        """
        rank_limit = len(self._ranks)
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_suffix = self._births.get(left, (-1, None, None))
            right_rank, right_prefix, _ = self._births.get(right, (-1, None, None))
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return False
        return True


def _byte_alphabet() -> dict[int, int]:
    """Return a translation table from byte-level BPE code points to bytes.

    Visible bytes represent themselves and need no entry. The rest are assigned code points starting at 256.
    """
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return dict(enumerate(remapped_bytes, 256))

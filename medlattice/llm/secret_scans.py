"""Detect credentials in text, including under nested URL, Unicode, HTML, base64 and compression encodings.

Each text is processed with a queue of layers. A dequeued layer is scanned, and any decodable content is enqueued as
further layers until no new ones appear. Each layer maps its offsets to its parent's, so a secret at any depth is
reported at the span of the original text that encodes it.
"""

import binascii
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from html.entities import html5
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from medlattice.llm.documents import text_or_empty

Span = tuple[int, int]


class SecretRule(NamedTuple):
    """A match of ``pattern`` is a secret if its ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: re.Pattern
    shortest: int = 0
    group: int = 0


# Match assignments to credential-like names, cloud access key ids, and long hexadecimal keys.
_ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    SecretRule(
        "assign", re.compile(_ASSIGNMENT, re.ASCII | re.IGNORECASE), shortest=6, group=2
    ),
    SecretRule("access", re.compile(r"AKIA[A-Z0-9]{16,}")),
    SecretRule("hex", re.compile(r"[0-9a-f]{24,}")),
)

# The matching group's name determines how an escape is decoded; unnamed groups capture a hexadecimal code point.
_ESCAPES = {
    "url": re.compile(r"%([0-9A-Fa-f]{2})"),
    "unicode": re.compile(
        r"\\(?:x([0-9A-Fa-f]{2})|u([0-9A-Fa-f]{4})|u\{([0-9A-Fa-f]{1,5})\}|U000([0-9A-Fa-f]{5})"
        r"""|(?P<quoted>["'/\\nrt]))"""
    ),
    "html": re.compile(
        r"&(?:#[xX]([0-9A-Fa-f]{1,5})|#(?P<decimal>[0-9]{1,6})|(?P<entity>[A-Za-z]{2,8}));"
    ),
    # Full-width ASCII variants and zero-width characters.
    "lookalike": re.compile(r"(?P<lookalike>[\uff01-\uff5e\u200b-\u200f\u2060\ufeff])"),
    # Null bytes interleaved with ASCII characters in UTF-16 text.
    "utf16": re.compile(
        r"(?P<padding>\x00)(?:(?=[ -~]\x00[ -~]\x00)|(?<=\x00[ -~]\x00[ -~]\x00))"
    ),
}
_FULLWIDTH_TO_ASCII = {chr(code + 0xFEE0): chr(code) for code in range(0x21, 0x7F)}
_WHITESPACE_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
# Standard or URL-safe base64, either as a single run or as a line-wrapped block including its final partial line.
_BASE64 = re.compile(
    r"(?<![\w+/-])(?=[\w+/-]{16})(?:[\w+/-]{60,76}\r?\n)*[\w+/-]+", re.ASCII
)
_PRINTABLE_RUN = re.compile(rb"(?:[\x20-\x7e]\x00?){12}")
_COMPRESSIONS = {
    "gzip": ((b"\x1f\x8b",), lambda: zlib.decompressobj(31)),
    "zlib": ((b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"), zlib.decompressobj),
    "bzip2": ((b"BZh",), bz2.BZ2Decompressor),
    "xz": ((b"\xfd7zXZ",), lzma.LZMADecompressor),
}
_MAGIC_NUMBERS = tuple(
    magic for magics, _ in _COMPRESSIONS.values() for magic in magics
)
_STREAM_START = re.compile(
    "|".join(
        f"(?P<{name}>{'|'.join(re.escape(magic.decode('latin-1')) for magic in magics)})"
        for name, (magics, _) in _COMPRESSIONS.items()
    )
)
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "layers": pa.list_(pa.string()),
    }
)
_RESULT_TYPE = pa.struct({"findings": pa.list_(_FINDING_TYPE), "complete": pa.bool_()})


class Layer(NamedTuple):
    """Decoded content, with bytes as code points 0 to 255, and the span mappings back to the original text."""

    text: str
    encodings: tuple[str, ...] = ()
    ways_back: tuple[Callable[[int, int], Span], ...] = ()

    def unwrap(
        self, encoding: str, text: str, map_span: Callable[[int, int], Span]
    ) -> "Layer":
        return Layer(text, (*self.encodings, encoding), (map_span, *self.ways_back))

    def origin(self, start: int, end: int) -> Span:
        for map_span in self.ways_back:
            start, end = map_span(start, end)
        return start, end


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, max_expansion: int = 1 << 24
) -> DataFrame:
    """Return one row per document: ``doc_id``, its ``findings``, and whether the scan was ``complete``.

    A finding has a ``kind``, the span ``start`` to ``end`` of the whole match (code points, end exclusive) and its
    encoding ``layers``, outermost first and empty for plain text. Findings are sorted by start, then by rule order.
    Null and empty texts have none. The original text is always scanned in full. To guard against decompression bombs,
    decoding stops once the layers exceed ``max_expansion + 16 * len(text)`` characters; ``complete`` is then false.
    """

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text.as_py(), rules, max_expansion) for text in texts],
            _RESULT_TYPE,
        )

    return docs.select("doc_id", scan(text_or_empty()).alias("scan")).select(
        "doc_id", "scan.*"
    )


def find_secrets(
    text: str, rules: Sequence[SecretRule], max_expansion: int
) -> tuple[list[tuple], bool]:
    """Return the findings in one text, and whether every layer was decoded."""
    matches: dict[tuple[int, int, int], tuple[str, ...]] = {}
    queue, seen = deque([Layer(text)]), set()
    char_budget = max_expansion + 16 * len(text)
    while queue:
        layer = queue.popleft()
        for rule_idx, rule in enumerate(rules):
            for match in rule.pattern.finditer(layer.text):
                if len(match[rule.group]) >= rule.shortest:
                    start, end = layer.origin(*match.span())
                    matches.setdefault((start, rule_idx, end), layer.encodings)
        for inner in _inner_layers(layer, char_budget) if char_budget >= 0 else ():
            # Skip content already seen at the same source span, through a cycle or a different decoding order.
            dedup_key = (inner.text, inner.origin(0, len(inner.text)))
            if dedup_key not in seen:
                seen.add(dedup_key)
                queue.append(inner)
                char_budget -= len(inner.text)
            if char_budget < 0:
                break
    findings = [
        (rules[idx].kind, start, end, list(layers))
        for (start, idx, end), layers in sorted(matches.items())
    ]
    return findings, char_budget >= 0


def _inner_layers(layer: Layer, char_budget: int) -> Iterator[Layer]:
    for encoding, pattern in _ESCAPES.items():
        if pattern.search(layer.text):
            yield _unescape_layer(layer, encoding, pattern)
    for run in _BASE64.finditer(layer.text):
        yield from _decode_base64_layers(layer, run)
    # Raw compressed bytes can only occur in a decoded layer, not in the original text.
    for stream in _STREAM_START.finditer(layer.text) if layer.encodings else ():
        yield from _decompress_layers(
            layer, stream.lastgroup, stream.start(), char_budget
        )


def _unescape_layer(layer: Layer, encoding: str, pattern: re.Pattern) -> Layer:
    """Unescape the whole layer, so that partially escaped secrets are also found."""
    decoded_ends, shifts = [0], [0]

    def replace_escape(escape: re.Match) -> str:
        decoded = _decode_escape(escape)
        shifts.append(shifts[-1] + len(escape[0]) - len(decoded))
        decoded_ends.append(escape.end() - shifts[-1])
        return decoded

    def map_span(start: int, end: int) -> Span:
        last_pos = end - 1 + shifts[bisect_right(decoded_ends, end - 1) - 1]
        escape = pattern.match(layer.text, last_pos)
        return start + shifts[bisect_right(decoded_ends, start) - 1], (
            escape.end() if escape else last_pos + 1
        )

    return layer.unwrap(encoding, pattern.sub(replace_escape, layer.text), map_span)


def _decode_escape(escape: re.Match) -> str:
    value = escape[escape.lastindex]
    match escape.lastgroup:
        case "quoted":
            return _WHITESPACE_ESCAPES.get(value, value)
        case "entity":
            return html5.get(f"{value};", escape[0])
        case "lookalike":
            return _FULLWIDTH_TO_ASCII.get(value, "")
        case "padding":
            return ""
        case "decimal":
            return chr(int(value))
        case _:
            return chr(int(value, 16))


def _decode_base64_layers(layer: Layer, run: re.Match) -> Iterator[Layer]:
    """Decode a base64 run at all four alignments, since the match may include a leading path or prefix."""
    encoded = "".join(run[0].split()).replace("-", "+").replace("_", "/")
    for offset in range(4):
        payload = encoded[offset:]
        data = binascii.a2b_base64(
            payload[:-1] if len(payload) % 4 == 1 else payload + "=="
        )
        if _PRINTABLE_RUN.search(data) or data.startswith(_MAGIC_NUMBERS):
            positions = range(*run.span())
            if len(encoded) < len(positions):
                positions = [pos for pos in positions if not layer.text[pos].isspace()]
            yield layer.unwrap(
                "base64",
                data.decode("latin-1"),
                _base64_span_mapper(positions[offset:]),
            )


def _base64_span_mapper(positions: Sequence[int]) -> Callable[[int, int], Span]:
    """Return a mapper from decoded spans to source ``positions``, at four base64 characters per three bytes."""
    return lambda start, end: (
        positions[4 * start // 3],
        positions[(4 * end - 1) // 3] + 1,
    )


def _decompress_layers(
    layer: Layer, encoding: str, start: int, char_budget: int
) -> Iterator[Layer]:
    """Decompress a stream, keeping partial output if it is truncated or corrupt. Any span maps to the whole stream."""
    decompressor = _COMPRESSIONS[encoding][1]()
    content, end = bytearray(), start
    while (
        end < len(layer.text) and not decompressor.eof and len(content) <= char_budget
    ):
        chunk = layer.text[end : end + 256].encode("latin-1", "replace")
        try:
            content += decompressor.decompress(chunk, char_budget + 1 - len(content))
        except (zlib.error, lzma.LZMAError, OSError):
            break
        end += len(chunk) - len(decompressor.unused_data)
    if content:
        yield layer.unwrap(encoding, content.decode("latin-1"), lambda *_: (start, end))

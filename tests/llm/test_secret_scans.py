"""All credentials in these tests are synthetic."""

import base64
import bz2
import gzip
import json
import lzma
import zlib
from itertools import product
from urllib.parse import quote

import pytest

from medlattice.llm import secret_scans
from medlattice.llm.secret_scans import RULES, find_secrets, scan_secrets
from tests.llm.support import assert_rows_equal, make_corpus

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
ENCODERS = {
    ("url",): lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    ("unicode",): lambda text: "".join(
        f"\\u{ord(character):04X}" for character in text
    ),
    ("html",): lambda text: "".join(
        f"&#{ord(c)};" if c.isupper() else f"&#x{ord(c):X};" for c in text
    ),
    ("base64",): lambda text: base64.encodebytes(text.encode()).decode().strip(),
    ("base64", "gzip"): lambda text: base64.urlsafe_b64encode(
        gzip.compress(text.encode(), mtime=0)
    ).decode(),
    ("base64", "bzip2"): lambda text: base64.b64encode(
        bz2.compress(text.encode())
    ).decode(),
    ("base64", "xz"): lambda text: base64.b64encode(
        lzma.compress(text.encode() + bytes(9999), preset=0)
    ).decode(),
    ("url", "zlib"): lambda text: quote(zlib.compress(text.encode())),
}


def findings(text):
    matches, complete = find_secrets(text, RULES, 1 << 20)
    assert complete
    return matches


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ('😀 API_Key" :  "abc.de" x', [("assign", 2, 21)]),
        ("token=abcde", []),
        ("token=token: abcdefgh", []),
        ("to\u212aen=abcdefgh ſecret=abcdefgh passwd\t=abcdefgh", []),
        (f"{ACCESS_KEY[:-1]} x{ACCESS_KEY}Zz", [("access", 21, 42)]),
        ("0f" * 12 + "F" + "a" * 23, [("hex", 0, 24)]),
        ("secret=" + "1" * 24, [("assign", 0, 31), ("hex", 7, 31)]),
    ],
)
def test_detects_plaintext_secrets(text, spans):
    assert findings(text) == [(*span, []) for span in spans]


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(depth):
    for nesting in product(ENCODERS, repeat=depth):
        encoded = f"key {ACCESS_KEY} end"
        for layers in reversed(nesting):
            encoded = ENCODERS[layers](encoded)
        ((_, start, end, decoded_layers),) = [
            match for match in findings(f"é, {encoded} .") if match[0] == "access"
        ]
        assert 3 <= start < end <= 3 + len(encoded)
        assert decoded_layers == [layer for layers in nesting for layer in layers]


def test_spans_cover_only_the_encoded_secret():
    text = "see %C3%A9?password%3D%22hunter\\x32\\u{32}%22 now"
    assert [text[start:end] for _, start, end, _ in findings(text)][
        -1
    ] == "password%3D%22hunter\\x32\\u{32}"
    blob = (
        "/files/"
        + base64.b64encode(f"{'.' * 30}{ACCESS_KEY}Z{'.' * 30}".encode()).decode()
    )
    assert [
        base64.b64decode(blob[start:end]).decode()
        for _, start, end, _ in findings(blob)
    ] == [ACCESS_KEY + "Z"]


@pytest.mark.parametrize(
    ("text", "secret", "layers"),
    [
        (
            json.dumps(json.dumps({"password": "made/up"})).replace("/", r"\/"),
            r"password\": \"made\/up",
            ["unicode"],
        ),
        (
            json.dumps(json.dumps('token="madeup"')),
            r"token=\\\"madeup",
            ["unicode", "unicode"],
        ),
        ("&nosuch; &fjlig; token=&quot;madeup&quot;", "token=&quot;madeup", ["html"]),
        (
            "a &amp; token&amp;equals;madeup&lt;",
            "token&amp;equals;madeup",
            ["html", "html"],
        ),
        (
            "\ufeff\u200bto\u200bken=made\u2060up\u200d!",
            "to\u200bken=made\u2060up",
            ["lookalike"],
        ),
        ("（ｔｏｋｅｎ：ｍａｄｅｕｐ）", "ｔｏｋｅｎ：ｍａｄｅｕｐ", ["lookalike"]),
    ],
)
def test_detects_secrets_obfuscated_by_escapes_entities_and_confusables(
    text, secret, layers
):
    assert [
        (text[start:end], decoded_layers)
        for _, start, end, decoded_layers in findings(text)
    ] == [(secret, layers)]


@pytest.mark.parametrize("encoding", ["utf-16", "utf-16-le", "utf-16-be"])
def test_detects_utf16_secret_inside_base64(encoding):
    command = (
        "run -enc "
        + base64.b64encode(f"key {ACCESS_KEY} end".encode(encoding)).decode()
    )
    assert [(kind, layers) for kind, _, _, layers in findings(command)] == [
        ("access", ["base64", "utf16"])
    ]


def test_plaintext_findings_are_deduplicated_across_decoded_layers():
    assert findings(f"%2541 {ACCESS_KEY} \\u0041") == [("access", 6, 26, [])]
    assert findings(f"\u200b{ACCESS_KEY}\u200b\x00 &amp;") == [("access", 1, 21, [])]


def test_scan_terminates_when_a_layer_decodes_to_itself(monkeypatch):
    def decode_identity(layer, _):
        yield layer.unwrap("same", layer.text, lambda *span: span)

    monkeypatch.setattr(secret_scans, "_inner_layers", decode_identity)
    assert findings(ACCESS_KEY) == [("access", 0, 20, [])]


def test_handles_edge_case_rows_and_decompression_bomb(spark):
    bomb = f"{ACCESS_KEY} {ENCODERS['base64', 'bzip2'](' ' * 5_000_000)}"
    rows = [
        (1, None),
        (2, ""),
        (None, "word " * 200_000 + ACCESS_KEY),
        (3, bomb),
        (3, bomb),
        (4, "\\ud800 %FF"),
    ]
    scanned_df = scan_secrets(make_corpus(spark, rows), max_expansion=10_000).select(
        "doc_id", "findings.start", "complete"
    )
    expected = [
        (1, [], True),
        (2, [], True),
        (None, [1_000_000], True),
        *[(3, [0], False)] * 2,
        (4, [], True),
    ]
    assert_rows_equal(scanned_df, expected)

import random
import re
from itertools import pairwise

import pytest

from medlattice.llm.license_templates import TEMPLATES
from medlattice.llm.licenses import LicenseSearchConfig, scan_licenses
from tests.llm.support import assert_rows_equal, make_corpus, make_unique_words
from tests.support import collect_by_key


def test_detects_each_template_at_every_offset_without_matching_similar_licenses(spark):
    cases = [
        (name, text, offset)
        for name in TEMPLATES
        for text in TEMPLATES[name]
        for offset in (*range(8), 890, 895)
    ]
    rows = [
        (
            n,
            make_unique_words(n, offset)
            + [text.upper()]
            + make_unique_words(-n, n % 2 * 20),
        )
        for n, (_, text, offset) in enumerate(cases)
    ]
    result = collect_by_key(
        scan_licenses(make_corpus(spark, rows)), "doc_id", "licenses"
    )
    assert result == {n: [name] for n, (name, _, _) in enumerate(cases)}


def test_containment_of_edited_texts_is_exact(spark):
    rng = random.Random(2)
    words = re.findall(r"[a-z]+", TEMPLATES["MIT"][1].lower())
    texts = [
        [word if rng.random() > 0.07 else "edited" for word in words]
        for _ in range(150)
    ]
    containments = [
        len(set(pairwise(text)) & set(pairwise(words))) / len(set(pairwise(words)))
        for text in texts
    ]
    result = collect_by_key(
        scan_licenses(
            make_corpus(
                spark,
                [(n, make_unique_words(n, n) + text) for n, text in enumerate(texts)],
            )
        ),
        "doc_id",
    )
    for n, containment in enumerate(containments):
        assert [match.containment for match in result[n].matches] == (
            [containment] if containment >= 0.85 else []
        )
    assert 30 < sum(containment >= 0.85 for containment in containments) < 120


def test_handles_edge_case_rows(spark, many_partitions):
    dual_licensed = (
        make_unique_words(1, 100_000)
        + ["CC BY-SA 4.0;"]
        + make_unique_words(2, 50)
        + ["under the\nMIT license"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "rights"),
        (4, dual_licensed),
        *[(None, "CC BY 4.0")] * 2,
        (None, "CC BY 3.0 or MIT"),
    ]
    result = scan_licenses(make_corpus(spark, rows)).select(
        "doc_id", "licenses", "matches.start", "matches.end"
    )
    expected = [(doc_id, [], [], []) for doc_id in (1, 2, 3, None)] + [
        (None, ["CC-BY-4.0"], [0], [4])
    ] * 2
    assert_rows_equal(
        result,
        [
            *expected,
            (4, ["CC-BY-SA-4.0", "MIT"], [100_000, 100_055], [100_005, 100_059]),
        ],
    )


@pytest.mark.parametrize("smallest_piece", [1, 2, 4])
def test_banding_meets_target_recall(smallest_piece):
    config = LicenseSearchConfig()
    assert (
        config.banding(smallest_piece).collision_probability(
            smallest_piece / config.window
        )
        >= config.recall
    )


def test_custom_templates(spark):
    docs = make_corpus(
        spark, [(1, "Note: for internal use only, please"), (2, "for use")]
    )
    result = scan_licenses(docs, {"internal": ["for internal use only please"]})
    assert collect_by_key(result, "doc_id", "licenses") == {1: ["internal"], 2: []}
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(docs, {"terse": ["confidential"]})

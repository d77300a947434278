"""Test the license scan against a brute-force comparison of every block with every template."""

import random
import textwrap
from fractions import Fraction
from itertools import pairwise

import pytest

from tallymart.llm.license_notices import TEMPLATES
from tallymart.llm.licenses import matching_blocks, scan_licenses
from tallymart.operators.frames import create_literal_df
from tests.compare import rows_of
from tests.llm.corpora import make_df, generate_text


@pytest.mark.parametrize("threshold", ["0.4", "0.7", "1"])
def test_candidate_filters_drop_no_matching_blocks(spark, threshold):
    rng = random.Random(threshold)
    texts = [
        rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randrange(70)) for _ in range(60)
    ]
    templates = [
        rng.choices("abcde", [8, 4, 2, 1, 1], k=size)
        for size in (1, 2, 3, 5, 6, 8, 11, 11)
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        for start in range(0, len(words), 11):
            for template_id, bigrams in enumerate(
                set(pairwise(template)) for template in templates
            ):
                overlap = len(bigrams & set(pairwise(words[start : start + 23])))
                if bigrams and Fraction(overlap, len(bigrams)) >= Fraction(threshold):
                    expected.append(
                        (doc_id, start, str(template_id), overlap / len(bigrams))
                    )

    docs = make_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    template_rows = [
        (str(template_id), " ".join(words))
        for template_id, words in enumerate(templates)
    ]
    template_rows += [template_rows[3], (None, "a a"), ("textless", None)]
    matches_df = matching_blocks(
        docs,
        create_literal_df(spark, template_rows, "label string, text string"),
        float(threshold),
    )
    assert (
        rows_of(matches_df.select("key.doc_id", "start", "label", "containment"))
        == expected
    )


def test_detects_wrapped_reworded_and_embedded_notices_without_python_udfs(
    spark, capsys
):
    bsd = dict(TEMPLATES)["bsd"]
    cases = [
        (textwrap.indent(textwrap.fill(bsd, 30), " * "), ["bsd"], 1.0),
        (
            f"{generate_text(1, 50_000)} {bsd.replace('permitted', 'allowed')} {generate_text(2, 99)}",
            ["bsd"],
            18 / 20,
        ),
        (
            "Released under the MIT License. All rights reserved.",
            ["mit", "reserved"],
            1.0,
        ),
        ("Licensed under CC BY-NC 4.0.", ["cc-by", "cc-by-nc"], 1.0),
        ("The license office is under a bridge near MIT.", [], 0.0),
        (None, [], 0.0),
    ]
    scanned_df = scan_licenses(
        make_df(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    )
    assert [(row.labels, row.score) for row in sorted(scanned_df.collect())] == [
        case[1:] for case in cases
    ]
    scanned_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "InArrow" not in plan

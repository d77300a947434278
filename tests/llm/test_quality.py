"""Test the CRF against enumeration of all label sequences, and the quality rules on held-out documents."""

import textwrap
from itertools import pairwise, product

import numpy as np
import pytest

from tallymart.llm.crf import LineCrf
from tallymart.llm.quality import fit_line_model, evaluate_quality
from tallymart.llm.queries import read_table
from tests.llm.corpora import make_df, generate_text


def make_navigation_line(seed, n_words=40):
    """Generate a line of synthetic navigation links in which every other word is a pipe separator."""
    return " ".join(f"{link} |" for link in generate_text(seed, n_words // 2).split())


@pytest.mark.parametrize("n_lines", range(1, 8))
def test_viterbi_and_forward_backward_agree_with_enumeration(n_lines):
    rng = np.random.default_rng(n_lines)
    model = LineCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(n_lines, 3))
    paths = np.array(list(product([0, 1], repeat=n_lines)))
    transition_counts = [
        np.bincount([2 * a + b for a, b in pairwise(path)], minlength=4)
        for path in paths
    ]
    counts = np.hstack([paths @ features, transition_counts])
    weights = np.exp(counts @ np.append(model.weights, model.transitions))

    assert (
        model.decode((features @ model.weights).tolist())
        == paths[weights.argmax()].tolist()
    )
    log_partition, expected_counts = model.expectations(features[None])
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert expected_counts == pytest.approx(weights @ counts / weights.sum())


def test_filters_documents_by_content_share(spark):
    examples = [
        (
            n,
            (
                generate_text(n, 60)
                if n % 3
                else f"{make_navigation_line(n)}\n{make_navigation_line(-n, 9)}"
            ),
        )
        for n in range(90)
    ]
    labels = make_df(
        spark,
        [(n, int(n % 3 > 0)) for n in range(90)] + [(None, 1), (4, None), (5, 1)],
        "labels",
    )
    model = fit_line_model(make_df(spark, examples), labels)

    article = generate_text("article", 100).replace("\n", " ")
    texts = [
        article,
        f"{make_navigation_line(1)}\n\n{article}\n{make_navigation_line(2)}",
        f"{make_navigation_line(3, 200)}\n{article}",
        "Too short.",
        None,
    ]
    actual = sorted(
        evaluate_quality(make_df(spark, list(enumerate(texts))), model).collect()
    )
    assert [row.boilerplate_lines for row in actual] == [[], [0, 3], [0], [], []]
    assert [row.content_share for row in actual] == pytest.approx(
        [1, 100 / 180, 100 / 300, 1, 0]
    )
    assert [row.kept for row in actual] == [True, True, False, False, False]


def test_classifies_all_lines_as_content_without_labels(spark):
    docs = make_df(spark, [(1, make_navigation_line(1))])
    assert (
        evaluate_quality(docs, fit_line_model(docs, make_df(spark, [], "labels")))
        .first()
        .content_share
        == 1
    )


def test_separates_low_and_high_quality_held_out_documents(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = fit_line_model(docs, labels.filter("doc_id % 2 = 0"))
    evaluated_df = evaluate_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("NOT base_failed")
    keep_rates = dict(
        evaluated_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05

    unseen_styles = [
        textwrap.fill(generate_text(1, 300), 50),
        generate_text(2, 300).replace(".", "").replace(",", ""),
    ]
    assert all(
        row.kept
        for row in evaluate_quality(
            make_df(spark, list(enumerate(unseen_styles))), model
        ).collect()
    )

"""Tests for the repetition filters and the RuleFit quality classifier."""

import json
import random
from dataclasses import asdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import create_df, collect_rows
from viewtide.llm import queries
from viewtide.llm.arrays import TextBuffer, Words
from viewtide.llm.corpus import read_table
from viewtide.llm.lasso import fit_lasso
from viewtide.llm.repetition import (
    get_count_column_names,
    evaluate_repetition,
    repetition_counts,
)
from viewtide.llm.rule_ensemble import RuleEnsemble, RuleFit, tree_paths


@given(st.lists(st.text("aé \n", max_size=60), max_size=4))
@settings(deadline=None)
def test_repetition_counts_match_brute_force(texts):
    lengths = [1, 2, 4]
    count_columns = repetition_counts(
        Words(TextBuffer([text.encode() for text in texts])), lengths
    )
    for text, values in zip(texts, zip(*count_columns)):
        counts, lines = dict(zip(get_count_column_names(lengths), values)), text.split(
            "\n"
        )
        duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
        assert counts["dup_line_chars"] == len(
            "".join(duplicate_lines).replace(" ", "")
        )
        for length in lengths:
            repeated_words = brute_force.find_repeated_words(text.split(), length)
            assert counts[f"repeat_words_{length}"] == len(repeated_words)
            assert counts[f"repeat_chars_{length}"] == sum(map(len, repeated_words))


def test_repetition_rules_at_threshold_boundaries(spark):
    def make_unique_words(count, prefix):
        return " ".join(f"{prefix}{i:07}" for i in range(count))

    phrase, line = "a b c d e f g h i", "x" * 80
    expected = {
        make_unique_words(19, "p"): (True, False),
        make_unique_words(20, "p"): (False, True),
        f"{phrase} {make_unique_words(42, 'p')} {phrase}": (False, True),
        f"{phrase} {make_unique_words(41, 'p')} {phrase}": (True, False),
        f"{line}\n{make_unique_words(30, 'p')}\n{line}": (False, True),
        f"{line}\n{make_unique_words(29, 'p')}\n{line}": (False, False),
        " ".join(f"buy cheap watches {i}" for i in range(10)): (False, False),
        generate_text("ordinary", 20_000): (False, True),
    }
    actual = collect_rows(
        evaluate_repetition(create_documents_df(spark, list(expected))),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_tree_paths_yields_conjunctions_with_tightest_bounds():
    debug_string = """A model of depth 2
  If (feature 1 <= 5.0)
   If (feature 1 <= 1.0E-4)
    Predict: 0.0
   Else (feature 1 > 1.0E-4)
    Predict: 1.0
  Else (feature 1 > 5.0)
   Predict: 0.0
"""
    assert list(tree_paths(debug_string, "xy")) == [
        "y <= 5.0D",
        "y <= 0.0001D",
        "y <= 5.0D AND y > 0.0001D",
        "y > 5.0D",
    ]


@pytest.mark.parametrize("noise", [0, 1])
@pytest.mark.parametrize("penalty", [0.001, 0.02])
def test_lasso_satisfies_kkt_conditions(noise, penalty):
    rng = np.random.default_rng(5)
    base_features = rng.random((500, 20)) < 0.3
    features = np.column_stack(
        [
            base_features,
            base_features[:, 0],
            ~base_features[:, 1],
            np.zeros(500),
            np.ones(500),
        ]
    )
    labels = (
        3.0 * base_features[:, 0]
        - 2.0 * base_features[:, 1]
        + noise * rng.logistic(size=500)
        > 0.5
    )
    counts = rng.integers(1, 9, 500)
    intercept, weights = fit_lasso(features, labels, counts, penalty)

    residuals = (
        counts
        / counts.sum()
        * (labels - 1 / (1 + np.exp(-intercept - features @ weights)))
    )
    gradient = residuals @ features
    active_mask = weights != 0
    assert residuals.sum() == pytest.approx(
        0, abs=1e-6
    ) and 0 < active_mask.sum() < len(active_mask)
    assert gradient[active_mask] == pytest.approx(
        penalty * np.sign(weights[active_mask]), abs=1e-6
    )
    assert np.abs(gradient).max() <= penalty + 1e-6


def test_rulefit_learns_sparse_model_of_conjunction_from_capped_sample(spark):
    rng = random.Random(8)
    records = [(doc_id, rng.random(), rng.random()) for doc_id in range(3000)]
    features_df = create_df(spark, "doc_id long, x double, y double", records)
    label_col = ((col("x") > 0.3) & (col("y") <= 0.6)).cast("int")
    model = RuleFit(lasso=0.01, max_examples=1000).fit(
        features_df, features_df.select("doc_id", label_col.alias("label")), "xy"
    )
    restored = RuleEnsemble(**json.loads(json.dumps(asdict(model))))
    assert 0 < len(restored.weights) <= 25
    assert (
        features_df.filter((restored.score() > 0.5).cast("int") != label_col).count()
        < 60
    )


def test_quality_model_is_accurate_on_holdout_and_filters_keep_good_documents(
    spark, large_archive_dir
):
    labels_df = read_table(spark, large_archive_dir, "labels")
    scored_df = (
        queries.quality_scores(spark, large_archive_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    quality, score, predicted = np.array(
        collect_rows(scored_df, "quality", "score", "predicted")
    ).T
    assert np.mean(predicted == quality) > 0.93 > np.mean(quality)
    assert np.mean(score) == pytest.approx(np.mean(quality), abs=0.02)

    high_quality_df = queries.repetition_verdicts(spark, large_archive_dir).join(
        labels_df.filter("quality = 1"), "doc_id"
    )
    assert (
        np.mean(collect_rows(high_quality_df.filter("NOT base_failed"), "kept")) > 0.995
    )

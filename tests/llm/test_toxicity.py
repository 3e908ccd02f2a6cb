"""Test toxicity model training on labeled data and scoring on held-out documents.

The insults are nonsense words made up for the tests.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import IsotonicRegression

from tallyflow.llm.toxicity import fit_toxicity
from tallyflow.llm.toxicity_features import FEATURES, Lexicon
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    TOXIC_WORDS,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_toxicity_example,
    is_toxic,
    get_physical_plan,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [
        (n, f"grolch harmlessword {generate_text('copied', 40)}")
        for n in range(1_000, 1_300)
    ]
    rows = [
        *((n, make_toxicity_example(n)) for n in [*range(600), 1]),
        *duplicates,
        (600, None),
        (None, "x"),
    ]
    labels = [(n, int(is_toxic(n))) for n in range(600)] + [
        (n, 1) for n, _ in duplicates
    ]
    edge_case_labels = [(None, 1), (600, 0), (1, None), (2, 7), (6, 0), (9_999, 1)]
    docs_df = make_documents_df(spark, rows, "label", "fold", "toxic")
    return fit_toxicity(
        docs_df, make_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


def test_computes_expected_feature_values():
    lexicon = Lexicon(pa.array(["grolch", "grol-"]), np.array([[1.0, 0.5]]))
    texts = pa.array(["You are GR0LCH!! grolching", "grolch", "you, sooo calm", ""])
    features = lexicon.features(texts, editions=np.zeros(4, int))
    toxic, single_word, clean, empty = (dict(zip(FEATURES, row)) for row in features)
    assert (toxic["word_density"], toxic["stem_density"], toxic["stem_variety"]) == (
        0.25,
        0.25,
        0.5,
    )
    assert (
        toxic["second_person_proximity"],
        single_word["second_person_proximity"],
    ) == (0.5, 0)
    assert (toxic["capitals_rate"], toxic["exclamation_rate"]) == (0.25, 0.5)
    assert clean["obfuscation_rate"] == clean["punctuation_rate"] == 1 / 3
    assert (clean["second_person_rate"], clean["second_person_proximity"]) == (1 / 3, 0)
    assert not any(empty.values())


def test_classifies_held_out_documents_accurately(spark, model):
    holdout_df = make_documents_df(
        spark, [(n, make_toxicity_example(n)) for n in range(2_000, 2_300)]
    )
    scores = collect_rows(model.score(holdout_df).select("doc_id", "score"))
    assert all(0 <= score <= 1 for _, score in scores)
    assert np.mean([(score >= 0.5) == is_toxic(n) for n, score in scores]) >= 0.99
    assert np.mean([(score - is_toxic(n)) ** 2 for n, score in scores]) < 0.01


def test_preserves_ranking_within_flat_calibration_segment(spark, model):
    points_df = make_df(
        spark, {"raw": "double", "label": "double"}, [(0.0, 0.25), (1.0, 0.25)]
    )
    flat_calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
        points_df
    )
    docs_df = make_documents_df(
        spark, [(n, make_toxicity_example(n)) for n in (2_004, 2_005)]
    )
    toxic, clean = (
        replace(model, calibration=flat_calibration)
        .score(docs_df)
        .orderBy("doc_id")
        .collect()
    )
    assert 0.249 < clean.score < toxic.score < 0.251


def test_scores_edge_case_rows_on_full_text_only(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a harmlessword"),
        (7, generate_text(1, 99)),
        (7, generate_text(1, 99)),
    ]
    toxic_rows = [
        (None, "you Z0RKHEAD!"),
        (8, f"{generate_text(2, 400_000)} {' '.join(TOXIC_WORDS * 2_000)}"),
    ]
    extra_columns = ("score", "features", "probability", "row", "a.b")
    docs_df = make_documents_df(spark, clean_rows + toxic_rows, *extra_columns)
    clean_df = model.keep_clean(docs_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df, [(*row, *["extra"] * len(extra_columns)) for row in clean_rows]
    )
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)
    assert dict(model.score(docs_df).dtypes)["score"] == "double"
    assert model.score(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("labels", "prior"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    docs_df = make_documents_df(spark, [(1, "text"), (2, None)])
    scored_df = fit_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels)).score(
        docs_df
    )
    assert collect_rows(scored_df.select("score")) == [(prior,)] * 2

"""Tests for language identification and the quality classifier on unseen texts."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsemart.llm import queries
from pulsemart.llm.additive_model import fit_additive_model
from pulsemart.llm.language_id import identify_languages, train_language_model
from pulsemart.llm.quality_classifier import score_quality, train_quality_model
from tests.llm.support import create_documents_df, make_document_rows, generate_text
from tests.support import create_df, collect_sorted_rows

# Syllables for three synthetic languages.
LANGUAGE_SYLLABLES = {
    "aa": "ba ko mi ne ru",
    "bb": "sch ung ei tz ör",
    "cc": "жи ла но ст ре",
}
LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def labelled(spark):
    languages = list(LANGUAGE_SYLLABLES)
    rows = [
        (
            i,
            generate_text(i, 60, LANGUAGE_SYLLABLES[languages[i % 3]]),
            languages[i % 3],
        )
        for i in range(300)
    ]
    edge_case_rows = [
        (900, None, "aa"),
        (901, "", "dd"),
        (902, "12 34", "aa"),
        (None, "ba", None),
        rows[0],
    ]
    return create_documents_df(spark, rows + edge_case_rows, ", lang string")


@pytest.fixture(scope="module")
def language_model(labelled):
    return train_language_model(labelled, sample_size=200)


def test_identifies_language_of_unseen_texts_of_any_length(spark, language_model):
    cases = [
        (lang, num_words)
        for lang in LANGUAGE_SYLLABLES
        for num_words in (3, 40, 100_000)
    ]
    rows = [
        (i, generate_text(1000 + i, num_words, LANGUAGE_SYLLABLES[lang]))
        for i, (lang, num_words) in enumerate(cases)
    ]
    predictions = collect_sorted_rows(
        identify_languages(create_documents_df(spark, rows), language_model).drop(
            "document"
        )
    )
    assert [row[1] for row in predictions] == [lang for lang, _ in cases]
    assert all(score > 0.9 and not rejected for _, _, score, rejected in predictions)


def test_uses_full_text_and_rejects_unknown_scripts(spark, language_model):
    mixed_text = f"{generate_text(0, 2000, LANGUAGE_SYLLABLES['aa'])} {generate_text(0, 20_000, LANGUAGE_SYLLABLES['bb'])}"
    documents_df = create_documents_df(spark, [(1, mixed_text), (2, "言語")])
    predictions = (
        identify_languages(documents_df, language_model, min_score=0.8)
        .orderBy("doc_id")
        .collect()
    )
    assert predictions[0].lang_pred == "bb"
    assert predictions[1].rejected and predictions[1].lang_pred in LANGUAGE_SYLLABLES


def test_only_texts_without_letters_are_undetermined(spark, language_model):
    documents_df = create_documents_df(
        spark, make_document_rows(["ba ko", "ei tz", "жи"])
    )
    predictions_df = identify_languages(documents_df, language_model)
    assert collect_sorted_rows(
        predictions_df.select("document.*")
    ) == collect_sorted_rows(documents_df)
    for row in predictions_df.collect():
        has_letter = any(map(str.isalpha, row.document.text or ""))
        assert row.lang_pred in (LANGUAGE_SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter and (row.rejected or has_letter)


def test_training_is_independent_of_partitioning(labelled, language_model):
    retrained_model = train_language_model(labelled.repartition(5), sample_size=200)
    assert np.array_equal(retrained_model.embeddings, language_model.embeddings)


def test_models_handle_empty_input(spark):
    empty_df = create_documents_df(spark, [], ", lang string")
    single_row_df = create_documents_df(spark, [(1, "ba ko")])
    lang_model = train_language_model(empty_df)
    assert collect_sorted_rows(
        identify_languages(single_row_df, lang_model).drop("document")
    ) == [(1, "und", 0.0, True)]
    assert collect_sorted_rows(identify_languages(empty_df, lang_model)) == []
    quality_model = train_quality_model(
        single_row_df, create_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        score_quality(single_row_df, quality_model), "score"
    ) == [(0.5,)]
    assert collect_sorted_rows(score_quality(empty_df, quality_model)) == []


def test_interaction_terms_outperform_main_effects_on_xor():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def compute_accuracy(model) -> float:
        return ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean()

    assert (
        compute_accuracy(fit_additive_model(features[:3000], labels[:3000], pairs=0))
        < 0.6
    )
    model = fit_additive_model(features[:3000], labels[:3000], pairs=1)
    assert model.terms[-1].features == (1, 3) and compute_accuracy(model) > 0.95


def test_quality_model_handles_duplicate_null_and_unmatched_labels(spark):
    def make_text(i: int) -> str:
        return (
            generate_text(i, 80)
            if i % 4
            else generate_text(i, 80).upper().replace(" ", "!! ")
        )

    labels = [(i, int(i % 4 > 0)) for i in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (5000, 0),
    ]
    documents_df = create_documents_df(
        spark, [(i, make_text(i)) for i in [*range(240), 1, 1]]
    )
    model = train_quality_model(
        documents_df, create_df(spark, labels, LABELS_SCHEMA), sample_size=150
    )
    scores = collect_sorted_rows(score_quality(documents_df, model), "doc_id", "score")
    assert len(scores) == 242 and all(
        (score > 0.5) == (i % 4 > 0) for i, score in scores
    )
    edge_case_rows = make_document_rows(
        [make_text(1), make_text(4), generate_text(0, 200_000)]
    )
    scores = collect_sorted_rows(
        score_quality(create_documents_df(spark, edge_case_rows), model), "score"
    )
    assert len(scores) == len(edge_case_rows) and all(
        0 <= score <= 1 for (score,) in scores
    )


@pytest.mark.parametrize(
    ("job", "table", "truth", "predicted"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred"),
        (queries.quality_scores, "labels", "quality", "predicted"),
    ],
)
def test_jobs_are_accurate_on_held_out_set_without_label_leakage(
    spark, medium, tmp_path, job, table, truth, predicted
):
    labels_by_id = dict(
        collect_sorted_rows(queries.read_table(spark, medium, table), "doc_id", truth)
    )
    held_out_ids = [i for i in labels_by_id if zlib.crc32(str(i).encode()) % 5 == 0]
    rows = job(spark, medium).collect()
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels_by_id]
    assert sorted(row.doc_id for row in eval_rows) == held_out_ids
    assert (
        np.mean([row[predicted] == labels_by_id[row.doc_id] for row in eval_rows])
        > 0.97
    )

    for name in ("documents", "labels"):
        df = queries.read_table(spark, medium, name)
        if name == table:
            df = df.withColumn(
                truth, F.when(~F.col("doc_id").isin(held_out_ids), F.col(truth))
            )
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    masked_label_rows = sorted(job(spark, str(tmp_path)).collect())
    assert [row.score for row in masked_label_rows] == pytest.approx(
        [row.score for row in sorted(rows)]
    )

"""Tests for language identification, including accuracy on held-out documents."""

import zlib
from collections import Counter

import numpy as np
import pytest

from airtally.llm.language_id import (
    TrainingConfig,
    filter_by_language,
    predict_language,
    train_language_classifier,
)
from airtally.llm.queries import predicted_languages
from tests.llm.corpora import (
    SYLLABLES,
    create_df,
    make_edge_case_rows,
    generate_text,
    count_by_columns,
    with_conflicting_columns,
    write_dataset,
)


def make_labelled_rows(seeds: range, n_words: int = 40) -> list[tuple]:
    languages = {seed: list(SYLLABLES)[seed % 3] for seed in seeds}
    return [
        (seed, generate_text(seed, n_words, lang), lang, "site", 0)
        for seed, lang in languages.items()
    ]


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_language_of_held_out_documents(spark, mixed_dir, mixed_rows):
    predictions = predicted_languages(spark, mixed_dir).collect()
    expected = Counter(
        (doc_id, is_held_out(doc_id), any(map(str.isalpha, text or "")))
        for doc_id, text, *_ in mixed_rows
    )
    assert (
        Counter(
            (row.doc_id, row.held_out, row.lang_pred != "und") for row in predictions
        )
        == expected
    )
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in predictions
    )
    labels = {
        doc_id: lang
        for doc_id, _, lang, *_ in mixed_rows[: -len(make_edge_case_rows())]
    }
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows]) > 0.98
    )


def test_predictions_ignore_held_out_labels_sources_and_row_order(
    spark, tmp_path_factory
):
    rows = make_labelled_rows(range(90))
    altered_rows = [
        (doc_id, text, "xx" if is_held_out(doc_id) else lang, f"other{doc_id}", 1)
        for doc_id, text, lang, *_ in rows
    ]
    baseline, actual = (
        count_by_columns(
            predicted_languages(
                spark, write_dataset(tmp_path_factory.mktemp("labels"), input_rows)
            )
        )
        for input_rows in (rows, altered_rows[::-1])
    )
    assert baseline == actual


def test_calibrated_scores_match_accuracy(spark):
    # 30% of the labels are deliberately wrong, so a well-calibrated confidence is about 0.7.
    english_rows = make_labelled_rows(range(0, 6_000, 3))
    rows = [
        (doc_id, text, "de" if doc_id % 10 < 3 else "en", "site", 0)
        for doc_id, text, *_ in english_rows
    ]
    model = train_language_classifier(create_df(spark, rows))
    held_out_df = create_df(spark, make_labelled_rows(range(9_000, 9_900, 3)))
    scores = [
        row.score
        for (row,) in held_out_df.select(predict_language(spark, model)).collect()
    ]
    assert model.temperature > 1 and np.mean(scores) == pytest.approx(0.68, abs=0.05)


def test_l1_penalty_produces_sparse_weights(spark):
    docs_df = create_df(spark, make_labelled_rows(range(150)))
    dense_model, sparse_model = (
        train_language_classifier(docs_df, TrainingConfig(l1=l1, max_examples=90))
        for l1 in (0.0, 0.1)
    )
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(dense_model.weights) / 3
    )
    predictions = docs_df.select(
        "lang", predict_language(spark, sparse_model)["lang_pred"]
    ).collect()
    assert all(lang == lang_pred for lang, lang_pred in predictions)


def test_duplicates_do_not_skew_training_sample(spark):
    duplicates = [
        (doc_id, generate_text(0, 10, "de"), "de", "mirror", 0)
        for doc_id in range(1_000, 21_000)
    ]
    model = train_language_classifier(
        create_df(spark, make_labelled_rows(range(90)) + duplicates),
        TrainingConfig(max_examples=90),
    )
    held_out_df = create_df(spark, make_labelled_rows(range(500, 560)))
    predictions = held_out_df.select(
        "lang", predict_language(spark, model)["lang_pred"]
    ).collect()
    assert all(lang == lang_pred for lang, lang_pred in predictions)


def test_filter_keeps_requested_languages_regardless_of_label(spark):
    model = train_language_classifier(create_df(spark, make_labelled_rows(range(150))))
    texts = [generate_text(500), generate_text(501, lang="fr"), None, "", "12 34"]
    unlabelled_rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(create_df(spark, unlabelled_rows * 2))
    assert filter_by_language(docs_df, model).columns == docs_df.columns
    assert count_by_columns(filter_by_language(docs_df, model), "doc_id") == {
        (0,): 2,
        (1,): 2,
    }
    assert count_by_columns(
        filter_by_language(docs_df, model, languages=["fr"]), "doc_id"
    ) == {(1,): 2}
    untrained_model = train_language_classifier(docs_df)
    assert count_by_columns(filter_by_language(docs_df, untrained_model), "doc_id") == {
        (0,): 2,
        (1,): 2,
    }
    assert count_by_columns(
        docs_df.select(predict_language(spark, untrained_model))
    ) == {(("und", 0.0),): 10}


def test_single_example_empty_input_and_too_many_languages(spark, empty_dir):
    docs_df = create_df(spark, make_labelled_rows(range(1)))
    assert docs_df.select(
        predict_language(spark, train_language_classifier(docs_df))
    ).first()[0] == ("en", 1.0)
    assert predicted_languages(spark, empty_dir).isEmpty()
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_classifier(
            create_df(spark, make_labelled_rows(range(3))),
            TrainingConfig(max_languages=2),
        )

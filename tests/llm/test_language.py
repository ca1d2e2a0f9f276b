import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from orderloom.llm import queries
from orderloom.llm.language import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import to_multiset, create_df, collect_tuples, values

LABELLED_TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def corpus(spark, medium_dir):
    return queries.read_table(spark, medium_dir, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus.filter("doc_id < 600"))


def test_predicts_language_of_held_out_documents(spark, corpus, medium_dir):
    predictions = (
        queries.predicted_languages(spark, medium_dir).join(corpus, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert len(predictions) == corpus.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.97
    )


def test_held_out_labels_do_not_affect_predictions(spark, corpus, medium_dir, tmp_path):
    corrupted_label = when(
        crc32(col("doc_id").cast("string")) % 3 == 1, "xx"
    ).otherwise(col("lang"))
    corpus.withColumn("lang", corrupted_label).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual_df, expected_df = (
        queries.predicted_languages(spark, data_dir)
        for data_dir in (str(tmp_path), medium_dir)
    )
    assert to_multiset(actual_df.drop("score")) == to_multiset(
        expected_df.drop("score")
    )


def test_single_word_scores_are_calibrated_and_rejection_improves_accuracy(
    spark, corpus, model
):
    rng = random.Random(1)
    held_out_rows = collect_tuples(
        corpus.filter("doc_id >= 600").select("text", "lang")
    )
    words = [(rng.choice(text.split()), lang) for text, lang in held_out_rows * 5]
    predictions = identify_languages(
        documents(spark, enumerate(word for word, _ in words)), model
    ).collect()
    correct = np.array([row.lang_pred == words[row.doc_id][1] for row in predictions])
    scores = np.array([row.score for row in predictions])
    accepted = np.array([row.accepted for row in predictions])
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.1)
    assert (
        correct[accepted].mean() > 0.97
        and correct[~accepted].mean() < correct[accepted].mean() - 0.05
    )


def test_accepts_full_documents_and_rejects_unseen_scripts(spark, corpus, model):
    assert (
        np.mean(
            values(
                identify_languages(corpus.filter("doc_id >= 600"), model), "accepted"
            )
        )
        > 0.97
    )
    unseen_scripts_df = documents(
        spark, enumerate(["日本語のテキストです" * 50, "это совсем другой язык " * 50])
    )
    assert values(identify_languages(unseen_scripts_df, model), "accepted") == [
        False,
        False,
    ]


def test_edge_case_texts_are_classified_or_marked_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15!", "́"]
    rows = [*enumerate(texts), (None, "the"), (None, "the")]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    undetermined_ids = {
        row.doc_id for row in predictions if row[1:] == ("und", 0.0, False)
    }
    assert undetermined_ids == {
        n for n, text in enumerate(texts) if not any(map(str.isalpha, text or ""))
    }
    assert sum(row.lang_pred in model.languages for row in predictions) == len(
        rows
    ) - len(undetermined_ids)
    assert identify_languages(documents(spark, []), model).count() == 0


def test_prediction_does_not_truncate_long_text(spark, corpus, model):
    english, french = (
        corpus.filter(f"lang = '{lang}' AND n_chars > 3000").first().text[:3000]
        for lang in ("en", "fr")
    )
    predictions_df = identify_languages(
        documents(spark, [(1, english * 100 + french * 900)]), model
    )
    assert predictions_df.first().lang_pred == "fr"


def test_training_and_calibration_use_full_texts(spark):
    # Synthetic languages whose long texts differ only in their suffix.
    suffixes = {"greek": "ξένες λέξεις ", "russian": "другой язык "}
    prefix = "common words " * 3000
    rows = [
        (f"{prefix}{'a' * n} {suffix}", lang)
        for lang, suffix in suffixes.items()
        for n in range(5)
    ]
    suffix_model = train_language_model(create_df(spark, rows, LABELLED_TEXT_SCHEMA))
    predictions_df = identify_languages(
        documents(spark, enumerate(suffixes.values())), suffix_model
    )
    assert to_multiset(predictions_df.select("doc_id", "lang_pred")) == to_multiset(
        list(enumerate(suffixes))
    )
    assert all(score > 0.5 for score in values(predictions_df, "score"))

    full_text_model = train_language_model(
        create_df(spark, rows, LABELLED_TEXT_SCHEMA),
        TrainingConfig(excerpt_characters=()),
    )
    assert full_text_model.calibrated_subwords > 3 * len(prefix)


def test_rejects_long_texts_in_unseen_scripts(spark, model):
    unseen_scripts_df = documents(
        spark,
        enumerate(
            ["日本語のテキストです" * 20_000, "это совсем другой язык " * 20_000]
        ),
    )
    assert values(identify_languages(unseen_scripts_df, model), "accepted") == [
        False,
        False,
    ]


def test_bounded_training_sample_includes_rare_language(spark):
    rows = [(f"common words {'a' * n}", "big") for n in range(300)] + [
        ("ξένες λέξεις", "rare")
    ] * 2
    model = train_language_model(
        create_df(spark, rows, LABELLED_TEXT_SCHEMA),
        TrainingConfig(max_documents=10, epochs=20),
    )
    assert model.languages == ["big", "rare"]
    assert (
        identify_languages(documents(spark, [(1, "λέξεις")]), model).first().lang_pred
        == "rare"
    )


@pytest.mark.parametrize(
    "rows, language",
    [([], "und"), ([(None, "en"), ("a", None)], "und"), ([("a", "en")], "en")],
)
def test_training_handles_empty_and_minimal_input(spark, rows, language):
    model = train_language_model(create_df(spark, rows, LABELLED_TEXT_SCHEMA))
    assert (
        identify_languages(documents(spark, [(1, "text")]), model).first().lang_pred
        == language
    )

"""Test language identification accuracy on held-out synthetic texts and on the input documents."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from tallyloom.llm.jobs import document_languages
from tallyloom.llm.language import drop_unidentified, fit_language_model, hash_subwords
from tests.llm.support import SYLLABLES, generate_text
from tests.support import assert_rows_equal, get_input_data_dir, write_table

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def generate_labelled_rows(seed, count, most_words=80):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=count)
    return [
        (doc_id, generate_text(rng, rng.randint(1, most_words), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(table):
    invalid_rows = [(None, None, "aa"), (1, "12", "bb"), (2, "x", None)]
    return fit_language_model(
        table(generate_labelled_rows(0, 400) + invalid_rows, LABELLED_SCHEMA)
    )


def predictions(table, model, texts):
    predictions_df = table(enumerate(texts), "number int, text string").select(
        "number", model.predict("text").alias("found")
    )
    return [row.found for row in predictions_df.orderBy("number").collect()]


def test_subwords_respect_word_boundaries_and_ignore_case_and_punctuation():
    assert len(hash_subwords("ab")) == len([" a", "ab", "b ", " ab", "ab ", " ab "])
    assert sorted(hash_subwords("Éa, 12 bc!")) == sorted(
        [*hash_subwords("éa"), *hash_subwords("bc")]
    )


def test_identifies_unseen_texts_with_calibrated_scores(table, model):
    rows = generate_labelled_rows(1, 600, most_words=6)
    preds = predictions(table, model, [text for _, text, _ in rows])
    accuracy = np.mean(
        [pred.lang_pred == lang for pred, (_, _, lang) in zip(preds, rows)]
    )
    assert accuracy > 0.98
    assert abs(np.mean([pred.score for pred in preds]) - accuracy) < 0.03


def test_noisy_labels_lower_the_calibrated_scores(table):
    rng = random.Random(5)
    rows = generate_labelled_rows(2, 900)
    noisy_rows = [
        (*row[:2], row[2] if rng.random() < 0.7 else rng.choice(list(SYLLABLES)))
        for row in rows
    ]
    preds = predictions(
        table,
        fit_language_model(table(noisy_rows, LABELLED_SCHEMA)),
        [row[1] for row in generate_labelled_rows(3, 200)],
    )
    assert np.mean([pred.score for pred in preds]) == pytest.approx(0.8, abs=0.08)


def test_texts_without_letters_or_in_unknown_scripts_are_rejected(table, model):
    *no_letter_preds, unknown_script_pred = predictions(
        table, model, [None, "", "12 + 3 = ? 😀", "совершенно другой язык без обучения"]
    )
    assert no_letter_preds == [("und", 0.0, True)] * 3
    assert unknown_script_pred.rejected and unknown_script_pred.lang_pred in SYLLABLES


def test_long_texts_are_not_truncated(table, model):
    rng = random.Random(4)
    assert (
        predictions(
            table,
            model,
            [f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 150_000, 'cc')}"],
        )[0].lang_pred
        == "cc"
    )


def test_drop_unidentified_preserves_valid_rows_and_columns(table, model):
    valid_rows = [
        (None, "kaki tona", None, 1),
        (2, "berung einlich", "x", 2),
        (2, "berung einlich", "x", 2),
    ]
    docs_df = table(
        [*valid_rows, (3, None, "aa", 3), (4, "404", "aa", 4)],
        f"{LABELLED_SCHEMA}, rejected int",
    )
    assert_rows_equal(drop_unidentified(docs_df, model), valid_rows)
    assert drop_unidentified(docs_df.limit(0), model).isEmpty()


def test_model_without_labels_predicts_undetermined_and_accepts_prose(table):
    model = fit_language_model(table([], LABELLED_SCHEMA))
    assert predictions(table, model, ["kaki", "1"]) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]


def test_model_fit_on_bounded_sample_is_independent_of_partitioning(table):
    train_df = table(generate_labelled_rows(6, 900), LABELLED_SCHEMA)
    first_model, second_model = (
        fit_language_model(train_df.repartition(n_partitions), max_documents=90)
        for n_partitions in (1, 7)
    )
    assert first_model.languages == list(SYLLABLES) and np.array_equal(
        first_model.embeddings, second_model.embeddings
    )


def test_duplicate_training_rows_do_not_affect_model(table):
    train_df = table(generate_labelled_rows(8, 30), LABELLED_SCHEMA)
    duplicated_df = train_df.selectExpr("*", "explode(sequence(1, 2000))")
    baseline_model, duplicates_model = (
        fit_language_model(df, max_documents=90) for df in (train_df, duplicated_df)
    )
    assert baseline_model.languages == duplicates_model.languages == list(SYLLABLES)
    assert np.array_equal(baseline_model.embeddings, duplicates_model.embeddings)


def test_scores_match_naive_subword_averaging(table, model):
    texts = [text for _, text, _ in generate_labelled_rows(9, 20, most_words=2)]
    for text, pred in zip(texts, predictions(table, model, texts)):
        words = [f" {word} ".encode() for word in text.split()]
        ngrams = [
            word[start : start + size]
            for word in words
            for size in (2, 3, 4)
            for start in range(len(word) - size + 1)
        ]
        mean_embedding = np.mean(
            [
                model.embeddings[int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 16]
                for ngram in ngrams
            ],
            axis=0,
        )
        logit_scale = (
            model.sharpness * len(ngrams) / (len(ngrams) + model.half_evidence)
        )
        exp_logits = np.exp(mean_embedding.astype(float) @ model.weights * logit_scale)
        assert pred[:2] == (
            model.languages[exp_logits.argmax()],
            pytest.approx(exp_logits.max() / exp_logits.sum(), rel=1e-5),
        )


def test_job_does_not_train_on_held_out_labels(spark, tmp_path):
    rows = generate_labelled_rows(7, 300)
    held_out_ids = {
        doc_id for doc_id, _, _ in rows if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    poisoned_rows = [
        (doc_id, text, "zz" if doc_id in held_out_ids else lang)
        for doc_id, text, lang in rows
    ]
    result_df = document_languages(
        spark, write_table(tmp_path, "documents", LABELLED_SCHEMA, poisoned_rows)
    )
    expected = [(doc_id, doc_id in held_out_ids, lang) for doc_id, _, lang in rows]
    assert_rows_equal(result_df.select("doc_id", "held_out", "lang_pred"), expected)


def test_identifies_held_out_prose_in_input_documents(spark):
    data_dir = get_input_data_dir("sf0.01")
    docs_pdf = pd.read_parquet(f"{data_dir}/documents.parquet").merge(
        document_languages(spark, data_dir).toPandas()
    )
    is_prose = (docs_pdf.text.str.len() > 200) & (
        docs_pdf.text.str.count(r"[^\W\d]") > 0.7 * docs_pdf.text.str.len()
    )
    eval_pdf = docs_pdf[docs_pdf.held_out & is_prose]
    assert (
        eval_pdf.lang == eval_pdf.lang_pred
    ).mean() > 0.97 and eval_pdf.rejected.mean() < 0.02

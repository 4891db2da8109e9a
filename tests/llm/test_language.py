"""Tests for language identification: held-out accuracy and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fragledger.llm import queries
from fragledger.llm.language import (
    NgramVocabulary,
    fit_language_model,
    identify_language,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)

LABELLED_TEXTS = [
    ("the weather is nice and the children are playing outside", "en"),
    ("she thought that they would have finished their work", "en"),
    ("das wetter ist schön und die kinder spielen draußen", "de"),
    ("ich habe nicht gewusst dass sie schon zurück sind", "de"),
    ("сегодня хорошая погода и дети играют на улице", "ru"),
    (None, "xx"),
    ("12345", "xx"),
    ("no label here", None),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = LABELLED_TEXTS + LABELLED_TEXTS[:1] * 50
    return fit_language_model(spark.createDataFrame(rows, "text STRING, lang STRING"))


def test_held_out_accuracy_exceeds_threshold(spark, medium_dir):
    labels = dict(read_sample_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        return {
            text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)
        } - {" "}

    presence, _ = NgramVocabulary(3, np.arange(2**20)).presence(
        pa.array(["Banana, band!", "bandana"])
    )
    left = extract_ngrams(" banana band ")
    right = extract_ngrams(" bandana ")
    expected = len(left & right) / (len(left) * len(right)) ** 0.5
    assert presence @ presence.T == pytest.approx(
        np.array([[1, expected], [expected, 1]])
    )


def test_classifies_unseen_sentences_across_scripts(model):
    texts = ["THEY ARE WORKING", "die kinder sind nicht schön", "дети на улице"]
    assert model.languages == ("de", "en", "ru")
    assert model.predict(pa.array(texts))[0].tolist() == ["en", "de", "ru"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = identify_language(
        with_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows()), "score"
        ),
        model,
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs_df = make_documents_df(spark, [(1, "some words")]).withColumn(
        "lang", F.lit(None)
    )
    (row,) = identify_language(docs_df, fit_language_model(docs_df)).collect()
    assert (row.lang_pred, row.score) == ("und", 0)

"""Tests for TF-IDF weighting when only the vocabulary's common terms are broadcast."""

import math

from tallyloom.execution import as_table
from tallyloom.operators.text import terms
from tests.support import assert_rows_equal


def test_tf_idf_does_not_shuffle_term_counts(table, configure, monkeypatch, capsys):
    monkeypatch.setattr(terms, "COMMON_TERMS", 2)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (doc_id, term, doc_id + 1)
        for doc_id, text in enumerate(["abc", "ab", "ad", "e"])
        for term in text
    ]
    counts_df = as_table(table(rows, "id int, term string, tf bigint"))
    weights_df = terms.tf_idf(
        counts_df, as_table(terms.vocabulary(counts_df, 4).where("term != 'e'"))
    )
    doc_freq = {"a": 3, "b": 2, "c": 1, "d": 1}
    expected = [
        (doc_id, term, tf * math.log(4 / doc_freq[term]))
        for doc_id, term, tf in rows
        if term in doc_freq
    ]
    weights_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_rows_equal(weights_df.select("id", "term", "weight"), expected)

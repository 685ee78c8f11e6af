"""Test shuffle behavior when building and searching an index."""

import math

from tallyloom.operators.text import postings
from tests.support import assert_rows_equal, write_table

TEXTS = ["red fox red", "red hen", "red fox owl", "elk"]


def test_small_query_set_does_not_shuffle_postings(table, shuffled):
    posting_rows = [
        (doc_id, term, 1.0)
        for doc_id, text in enumerate(TEXTS)
        for term in set(text.split())
    ]
    queries_df = table([(1, "fox"), (2, "fox"), (2, "yak")], "item_id int, term string")
    result_df = postings.lookup_postings(
        table(posting_rows, "doc_id int, term string, weight double"), queries_df
    ).checkpoint()
    assert_rows_equal(result_df.select("doc_id", "term"), [(0, "fox"), (2, "fox")])
    assert not any("doc_id" in columns for columns in shuffled)

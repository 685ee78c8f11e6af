"""Test the corpus pipeline on synthetic documents with bad records injected for each stage."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tallyloom.llm.bpe import Vocabulary, decode
from tallyloom.llm.documents import materialize
from tests.llm.support import SYLLABLES, generate_text
from tests.support import assert_rows_equal, write_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, row int"
)


def write_corpus(data_dir, docs, benchmark_items):
    write_table(
        data_dir, "benchmark", "item_id bigint, text string", enumerate(benchmark_items)
    )
    return write_table(
        data_dir, "documents", DOCUMENTS_SCHEMA, [(*doc, None, -1, 0) for doc in docs]
    )


def test_each_stage_removes_only_its_bad_records(spark, tmp_path):
    rng = random.Random(0)
    clean_docs = [
        (doc_id, generate_text(rng, 300, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 15)
    ]
    clean_docs += [
        (None, generate_text(rng, 50), None),
        (50, generate_text(rng, 60_000), "aa"),
    ]
    benchmark_item = generate_text(rng, 40)
    unique_text = generate_text(rng, 200)
    bad_docs_by_stage = [
        [(100, None, "aa"), (101, "", None), (102, "404 - 500", "bb")],
        [
            (110, clean_docs[0][1].upper(), "aa"),
            (111, clean_docs[-1][1] + " kaki", "aa"),
            clean_docs[1],
        ],
        [(120, clean_docs[3][1][:500], "aa")],
        [(130, f"{generate_text(rng, 90)} {benchmark_item}", "aa")],
    ]
    quoting_doc = (140, f"{unique_text}#{clean_docs[6][1][200:700]}#", "aa")
    data_dir = write_corpus(
        tmp_path,
        [*clean_docs, quoting_doc, *sum(bad_docs_by_stage, [])],
        [benchmark_item],
    )

    docs_df = original_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for n_completed, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == original_df.dtypes
        assert_rows_equal(
            docs_df.select("doc_id"),
            [
                row[:1]
                for row in [
                    *clean_docs,
                    quoting_doc,
                    *sum(bad_docs_by_stage[n_completed:], []),
                ]
            ],
        )
    assert docs_df.where(F.col("n_chars") != F.length("text")).isEmpty()

    decoded_df = corpus_pipeline.run(spark, data_dir).select(
        "doc_id", decode("ids", Vocabulary.load()).cast("string")
    )
    assert_rows_equal(
        decoded_df, [*(row[:2] for row in clean_docs), (140, f"{unique_text}##")]
    )


def test_removes_benchmark_leak_after_passage_deduplication(spark, tmp_path):
    rng = random.Random(1)
    words = generate_text(rng, 100).split()
    quotes = [words[:30], words[70:], words]
    docs = [
        (doc_id, " ".join([generate_text(rng, 200), *quote]), "aa")
        for doc_id, quote in enumerate(quotes)
    ]
    data_dir = write_corpus(tmp_path, docs, [" ".join(words)])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    deduplicated_df = materialize(
        corpus_pipeline.remove_repeated_passages(spark, docs_df, data_dir)
    )
    assert_rows_equal(
        corpus_pipeline.remove_benchmark_leaks(spark, deduplicated_df, data_dir).select(
            "doc_id"
        ),
        [(0,), (1,)],
    )


def test_empty_corpus_returns_no_rows_and_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
    assert spark.conf.getAll == original_conf

"""Jobs that run the corpus operators with production parameters on the standard tables in a data directory."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.execution import spread
from tallyloom.functions.numbers import finite_or_null
from tallyloom.llm.bpe import Vocabulary, decode, encode
from tallyloom.llm.chat import digest_chats, events_from_turns, format_chats
from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.documents import null_to_empty, materialize
from tallyloom.llm.extraction import extract_main_text, fit_block_labeller
from tallyloom.llm.fixity import MerkleTrees
from tallyloom.llm.language import fit_language_model
from tallyloom.llm.lexical_index import LexicalIndex
from tallyloom.llm.repeats import find_repeats
from tallyloom.llm.sharding import assign_shards, text_size, write_shards
from tallyloom.llm.simhash import find_near_duplicate_groups
from tallyloom.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rules_df
from tallyloom.llm.va_file import VectorApproximationFile
from tallyloom.llm.warc import (
    load_archives,
    rename_archive_files,
    pack_archives,
    save_archives,
)
from tallyloom.llm.whitening import Whitening, fit_whitening, is_finite_vector
from tallyloom.operators.joins import join_group_summary
from tallyloom.sources.tables import read_table, small_table

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
FIXED_POINT_SCALE = 256
QUERY_STRIDE = 50
RESULTS_PER_QUERY = 5
DOCUMENTS_PER_ITEM = 10
# Embeddings are whitened as integers with a large offset, so results are only accurate if the data is centred first.
WHITENING_SCALE, WHITENING_OFFSET = 64, 1_000_000
NUM_WHITENED_COMPONENTS = 32
NUM_SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "size")


def is_held_out() -> Column:
    """Return whether a document is in the language test split: one third of the documents, selected by id hash."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


def conversation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's turns as the loss mask."""
    return format_chats(events_from_turns(read_table(spark, data_dir, "conversations")))


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format and re-parse each conversation, returning digests of its turns and of the text under the loss mask."""
    return digest_chats(events_from_turns(read_table(spark, data_dir, "conversations")))


def document_tokens(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = Vocabulary.load(ranks_path)
    digests = encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2(decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )
    return materialize(digests)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out split."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~is_held_out()))
    predictions = spread(docs).select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.predict("text").alias("language"),
    )
    return predictions.select("doc_id", "held_out", "language.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order, and identify the item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return (
        find_contamination(docs, benchmark)
        .withColumn("n_tiles", F.zeroifnull(F.array_size("tiles")))
        .drop("tiles")
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes in each document that duplicate an earlier 100-byte passage, and hash the remaining bytes."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the five other embeddings with the highest fixed-point inner product."""
    vector = F.transform(
        "embedding",
        lambda x: F.floor(finite_or_null(x.cast("double")) * FIXED_POINT_SCALE),
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    queries = vectors.where(F.col("vec_id") % QUERY_STRIDE == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return VectorApproximationFile(vectors).search(queries, RESULTS_PER_QUERY)


def benchmark_top_documents(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Index all documents and return the top ten BM25 matches for each benchmark item."""
    index = LexicalIndex.build(read_table(spark, data_dir, "documents"), index_dir)
    items = read_table(spark, data_dir, "benchmark").select(
        F.col("item_id").alias("query_id"), "text"
    )
    return index.search(items, DOCUMENTS_PER_ITEM).withColumnRenamed(
        "query_id", "item_id"
    )


def search_corpus(
    spark: SparkSession,
    index_dir: str,
    queries_path: str,
    results: int = DOCUMENTS_PER_ITEM,
) -> DataFrame:
    """Run Parquet queries (query_id, text) against the BM25 index saved by ``benchmark_top_documents``."""
    return LexicalIndex(spark, index_dir).search(
        spark.read.parquet(queries_path), results
    )


def extend_corpus_index(
    spark: SparkSession, index_dir: str, documents_path: str
) -> DataFrame:
    """Add the Parquet documents (doc_id, text) missing from a saved index, and return the added and total counts."""
    existing_index = LexicalIndex(spark, index_dir)
    n_documents = existing_index.extended(
        spark.read.parquet(documents_path)
    ).n_documents
    return small_table(
        spark,
        [(n_documents - existing_index.n_documents, n_documents)],
        "n_added bigint, n_documents bigint",
    )


def fit_embedding_whitening(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    components: int = NUM_WHITENED_COMPONENTS,
) -> DataFrame:
    """Fit and save a whitening model on raw embeddings, returning each component's variance and explained ratio."""
    model = fit_whitening(
        read_table(spark, data_dir, "embeddings"), components, "embedding"
    )
    model.save(spark, model_dir)
    rows = zip(range(1, len(model.axes) + 1), model.variances, model.explained)
    return small_table(spark, rows, "component int, variance double, explained double")


def whiten_embeddings(
    spark: SparkSession, model_dir: str, embeddings_path: str
) -> DataFrame:
    """Apply a saved whitening model to Parquet embeddings (vec_id, embedding). Invalid vectors yield null."""
    whitened = Whitening.load(spark, model_dir).apply("embedding")
    return spark.read.parquet(embeddings_path).select(
        "vec_id", whitened.alias("whitened")
    )


def embedding_whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 32 whitened components of each fixed-point embedding, along with validation metrics.

    ``deviation`` is the vector's exact squared distance from the mean times n squared, or null on 64-bit overflow.
    """

    def to_fixed_point(component: Column) -> Column:
        scaled = finite_or_null(component.cast("double")) * WHITENING_SCALE
        return F.when(
            F.abs(scaled) < 2.0**63, F.try_add(F.floor(scaled), F.lit(WHITENING_OFFSET))
        )

    embeddings = read_table(spark, data_dir, "embeddings").where(
        is_finite_vector("embedding")
    )
    vectors = materialize(
        embeddings.select(
            "vec_id", F.transform("embedding", to_fixed_point).alias("vector")
        )
    )
    model = fit_whitening(vectors, NUM_WHITENED_COMPONENTS)

    n = F.lit(model.n_rows).cast("bigint")
    valid_vectors = vectors.where(
        is_finite_vector("vector") & (F.size("vector") == model.axes.shape[1])
    )
    sums = (
        valid_vectors.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.try_sum("col").alias("total"))
    )
    sums = materialize(
        sums.agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "sums"
            )
        )
    )
    scaled_diffs = F.zip_with(
        "vector", "sums", lambda x, total: F.try_subtract(F.try_multiply(n, x), total)
    )
    deviation = F.aggregate(
        scaled_diffs,
        0 * n,
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    rows = join_group_summary(vectors, sums).select(
        "vec_id", deviation.alias("deviation"), model.apply().alias("whitened")
    )
    return rows.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(model.identity_error(vectors)).alias("identity_error"),
    )


def _read_documents_with_size(spark: SparkSession, data_dir: str) -> DataFrame:
    derived_columns = {
        "size": text_size(),
        "text_crc32": F.crc32(null_to_empty("text").cast("binary")),
    }
    return read_table(spark, data_dir, "documents").withColumns(derived_columns)


def _assign_document_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Assign documents to shards, keeping identical texts adjacent within each Hilbert curve cell."""
    return assign_shards(
        docs, SHARD_DIMENSIONS, n_shards, "size", ties=["size", "text_crc32", "doc_id"]
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight byte-balanced shards, clustered by language, source and size."""
    doc_metadata = materialize(
        _read_documents_with_size(spark, data_dir).select(
            "doc_id", "text_crc32", *SHARD_DIMENSIONS
        )
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = _assign_document_shards(doc_metadata, NUM_SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "curve"
    )


def shard_documents(
    spark: SparkSession, data_dir: str, shards_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Write documents to a new directory, sharded as in ``document_shards``, and return each shard's value ranges."""
    return write_shards(
        _assign_document_shards(_read_documents_with_size(spark, data_dir), shards),
        shards_dir,
        SHARD_DIMENSIONS,
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, excluding menus, sidebars, notices, ads, forms and reader comments."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule in ``URL_RULES``. Unmatched pages are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rules_df(spark, URL_RULES)).drop("url")


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str,
    captured_at: str,
    plain_names: bool = False,
) -> DataFrame:
    """Write the pages as WARC files to a new directory and return each file's Merkle root.

    ``captured_at`` is an ISO 8601 timestamp. With ``plain_names``, file names end in ``.warc.gz`` for compatibility
    with other tools, at the cost of one rename per file.
    """
    pages = spread(read_table(spark, data_dir, "pages"))
    save_archives(
        pack_archives(pages, datetime.fromisoformat(captured_at)), archive_dir
    )
    if plain_names:
        rename_archive_files(spark, archive_dir)
    return MerkleTrees({archive_dir: load_archives(spark, archive_dir)}).roots()


def seal_archives(spark: SparkSession, archive_dir: str, seal_dir: str) -> DataFrame:
    """Save a healthy WARC collection's hashes to a new directory as an audit baseline, and return each file's root."""
    trees = MerkleTrees({archive_dir: load_archives(spark, archive_dir)})
    trees.seal_of(archive_dir).write.parquet(seal_dir)
    return trees.roots()


def audit_archives(
    spark: SparkSession, replica_dirs: str, seal_dir: str | None = None
) -> DataFrame:
    """Find damaged records across the replicas of a WARC collection, given as comma-separated directories.

    With a baseline saved by ``seal_archives``, a single replica can be audited without reading the others.
    """
    replicas = {
        replica_dir: load_archives(spark, replica_dir)
        for replica_dir in replica_dirs.split(",")
    }
    return MerkleTrees(
        replicas, seal=spark.read.parquet(seal_dir) if seal_dir else None
    ).findings()

"""Main-text extraction with a recurrent block labeller (based on Leonhardt, Anand and Khosla, 2020).

A bidirectional LSTM reads a page's leaf blocks in order and classifies each using the whole page as context. No manual
labels are needed: it trains on sampled pages with semantic markup and on synthetic layouts generated from their text.
The model has a fixed size and is serialized with the tasks, so extraction needs no shuffle.
"""

import math
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.execution import spread
from tallyloom.functions.columns import ColumnLike
from tallyloom.llm.arrays import to_list_array, slice_by_size
from tallyloom.llm.documents import null_to_empty, materialize
from tallyloom.llm.lstm import BidirectionalLSTM
from tallyloom.llm.page_blocks import (
    IN_FURNITURE,
    IN_STORY,
    N_FEATURES,
    UNDECLARED,
    Block,
    describe,
    extract_leaf_blocks,
)
from tallyloom.llm.page_layouts import generate_random_page
from tallyloom.operators.batches import flat_map_rows
from tallyloom.operators.sampling import hash_uniform

MAX_TRAINING_PAGES = 400
MAX_TRAINING_BYTES = 64 << 20
NUM_SYNTHETIC_LAYOUTS = 8000

_HIDDEN_SIZE = 32
_STEPS = 700
_EXAMPLES_PER_STEP = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05
_BATCHES_PER_LENGTH_GROUP = 4
_HTML_BYTES_PER_CHUNK = 1 << 20
_BLOCKS_PER_EMBEDDING = 4096
_FILLER_WORDS = (
    "Filler words stand in where a page has no text of its own to lay out.".split()
)
_LABELLED_BLOCKS_TYPE = "array<struct<text: string, probability: float>>"


def labels_from_markup(blocks: list[Block]) -> np.ndarray:
    """Derive block labels from markup: 1 in the most specific main-content container, 0 outside, NaN if unknown."""
    regions = np.array([block.region for block in blocks], int)
    content_region = regions[regions != IN_FURNITURE].max(initial=UNDECLARED)
    if content_region < IN_STORY:
        return np.full(len(blocks), np.nan)
    is_content = (regions == content_region) & [
        not block.is_suspect for block in blocks
    ]
    return np.select(
        [is_content, np.isin(regions, [UNDECLARED, IN_FURNITURE])], [1.0, 0.0], np.nan
    )


def _examples_from_page(
    html: str, lot: int, n_layouts: int
) -> Iterator[tuple[list, list, list]]:
    """Yield training examples: the page itself, if its markup provides labels, and synthetic layouts of its text."""
    rng = random.Random(lot)
    page_blocks = extract_leaf_blocks(html)
    paragraphs = sorted((block.text.split() for block in page_blocks), key=len)[
        -8:
    ] or [_FILLER_WORDS]
    paragraphs = rng.choices(paragraphs, [len(words) for words in paragraphs], k=16)
    pages = [
        (page_blocks, labels_from_markup(page_blocks)),
        *(generate_random_page(rng, paragraphs) for _ in range(n_layouts)),
    ]
    for example_idx, (blocks, labels) in enumerate(pages):
        if not np.isnan(labels := np.array(labels, np.float32)).all():
            yield [example_idx], [
                zlib.compress(describe(blocks).astype(np.float16), 1)
            ], [labels.tobytes()]


def _sample_pages(
    pages: DataFrame, max_pages: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample up to ``max_pages`` distinct pages, including the empty page, each with a seeded hash in ``lot``.

    Pages are prefiltered by hash so that few extra rows are shuffled.
    """
    html_df = pages.select(null_to_empty("html").alias("html"))
    candidates = html_df.where(
        hash_uniform(["html"], seed) * pages.count() < 2 * max_pages
    ).distinct()
    page_hash = F.xxhash64(F.lit(seed), "html")
    sample = (
        candidates.orderBy(page_hash)
        .limit(max_pages - 1)
        .union(pages.sparkSession.range(1).select(F.lit("")))
    )
    cumulative_bytes = F.sum(F.octet_length("html")).over(
        Window.orderBy(F.octet_length("html"), page_hash)
    )
    return materialize(
        sample.distinct()
        .withColumns({"lot": page_hash, "fits": cumulative_bytes <= max_bytes})
        .where("fits")
    )


def _sample_batches(lengths: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample each training step's example indices, bucketed by length so short and long pages get equal weight."""
    indices = rng.integers(len(lengths), size=(_STEPS, _EXAMPLES_PER_STEP))
    indices = indices.reshape(-1, _BATCHES_PER_LENGTH_GROUP * _EXAMPLES_PER_STEP)
    by_length = np.take_along_axis(
        indices, lengths[indices].argsort(kind="stable"), axis=1
    )
    return rng.permutation(by_length.reshape(_STEPS, _EXAMPLES_PER_STEP))


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = MAX_TRAINING_BYTES,
    seed: int = 0,
) -> BidirectionalLSTM:
    """Train a labeller on the full ``html`` of a deterministic sample of at most ``max_pages`` pages.

    If the sample exceeds ``max_bytes``, the largest pages are dropped. Executors generate one example per page plus
    about ``NUM_SYNTHETIC_LAYOUTS`` synthetic examples. With empty input, the model trains on synthetic layouts only.
    """
    sample = _sample_pages(pages, max_pages, max_bytes, seed)
    sample = spread(sample).withColumn(
        "n_layouts", F.lit(math.ceil(NUM_SYNTHETIC_LAYOUTS / sample.count()))
    )
    examples = flat_map_rows(
        sample,
        ["lot"],
        _examples_from_page,
        "serial int, features binary, labels binary",
    )
    examples = examples.toArrow().sort_by(
        [("lot", "ascending"), ("serial", "ascending")]
    )
    compressed_features = examples["features"].to_pylist()
    labels = [
        np.frombuffer(label_bytes, np.float32)
        for label_bytes in examples["labels"].to_pylist()
    ]
    rng = np.random.default_rng(seed)

    def iter_batches() -> Iterator[tuple[np.ndarray, ...]]:
        for indices in _sample_batches(
            np.array([len(page_labels) for page_labels in labels]), rng
        ):
            features = np.frombuffer(
                b"".join(zlib.decompress(compressed_features[i]) for i in indices),
                np.float16,
            )
            rows = features.astype(np.float32).reshape(-1, N_FEATURES)
            yield rows, np.array([len(labels[i]) for i in indices]), np.concatenate(
                [labels[i] for i in indices]
            )

    labeller = BidirectionalLSTM(N_FEATURES, _HIDDEN_SIZE, rng)
    labeller.fit(
        iter_batches(),
        np.linspace(_LEARNING_RATE, 0, _STEPS, endpoint=False).tolist(),
        _WEIGHT_DECAY,
    )
    return labeller


def _label_pages(labeller: BidirectionalLSTM, htmls: list[str]) -> pa.Array:
    pages = [extract_leaf_blocks(html) for html in htmls]
    blocks = [block for page in pages for block in page]
    lengths = np.array([len(page) for page in pages], int)
    embeddings = np.empty((len(blocks), _HIDDEN_SIZE), np.float32)
    for start in range(0, len(blocks), _BLOCKS_PER_EMBEDDING):
        chunk = slice(start, start + _BLOCKS_PER_EMBEDDING)
        embeddings[chunk] = labeller.embed(describe(blocks[chunk]))
    fields = [
        pa.array([block.text for block in blocks], pa.string()),
        labeller.probabilities(embeddings, lengths),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["text", "probability"]), lengths
    )


def label_blocks(html: ColumnLike, labeller: BidirectionalLSTM) -> Column:
    """Return all leaf blocks of a page in order, each with its ``text`` and the ``probability`` of being main text."""

    @F.arrow_udf(_LABELLED_BLOCKS_TYPE)
    def label(htmls: pa.Array) -> pa.Array:
        chunks = slice_by_size(
            pc.binary_length(htmls).to_numpy(), _HTML_BYTES_PER_CHUNK
        )
        return pa.concat_arrays(
            [_label_pages(labeller, htmls[chunk].to_pylist()) for chunk in chunks]
        )

    return label(null_to_empty(html))


def extract_main_text(
    pages: DataFrame, labeller: BidirectionalLSTM, min_probability: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the main-text blocks of each row's ``html``, joined by spaces in page order.

    Markup, comments, scripts and styles are stripped, character references are decoded, and whitespace is collapsed.
    Null pages and pages without main text yield an empty string. Unclosed and unmatched tags are tolerated. Duplicate
    rows are preserved, an existing ``text`` column is overwritten, and empty input produces empty output.
    """
    main_blocks = F.filter(
        label_blocks("html", labeller),
        lambda block: block["probability"] >= min_probability,
    )
    return spread(pages).withColumn("text", F.array_join(main_blocks["text"], " "))

"""Shuffle-free byte-level BPE encoding and decoding.

Each task splits its texts into words and deduplicates them. Spark higher-order functions then fold the ranked merges
over each distinct word's bytes, using a literal lookup table, and the task reassembles the token ids in text order.
"""

import base64
import heapq
import json
import os
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import estimate_scan_task_count, spread
from tallyloom.functions.columns import ColumnLike, let
from tallyloom.llm.arrays import to_list_array, lengths_to_offsets, slice_by_size
from tallyloom.llm.documents import null_to_empty
from tallyloom.llm.word_split import build_character_class_table, split_words
from tallyloom.operators.batches import Batches, concatenated_ranges

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
BLOCK_BYTES = 1 << 20
WORD_CACHE_BYTES = 32 << 20
MAX_FOLD_WORD_BYTES = 256

# Two of the XXH32 primes, one for each cuckoo hash table.
_SLOT_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77)
_MAX_EVICTIONS = 500
_POSITION_BITS = 8
_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, n_words array<bigint>, n_lists array<int>, lists array<array<bigint>>, "
    "n_known bigint, codes binary"
)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token to rank, which is both the token id and the merge priority. Every byte must be a token."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a file with one base64 token and rank per line, by default the multilingual ranks in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        )
        lines = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _iter_merges(ranks: Mapping[bytes, int]) -> Iterator[tuple[int, int, int]]:
    """Yield (left id, right id, merged rank) for every pair of tokens whose concatenation is also a token."""
    for token, rank in ranks.items():
        for split_at in range(1, len(token)):
            if token[:split_at] in ranks and token[split_at:] in ranks:
                yield ranks[token[:split_at]], ranks[token[split_at:]], rank


def _build_merge_tables(
    ranks: Mapping[bytes, int], id_bits: int
) -> tuple[list[list[int | None]], int]:
    """Return the merges as two cuckoo hash tables (Pagh and Rodler, 2004), and ``id_bits``, increased until they fit.

    Spark's own maps use a linear scan for lookups and keep several objects per entry in every copy of the plan. Here
    each entry is a single integer. The two ids determine a slot in each table. The slot and the right id together imply
    the left id, so an entry only stores the right id in its high bits and the rank in its low bits.
    """
    size = 1 << id_bits
    tables = [[None] * size for _ in _SLOT_MULTIPLIERS]
    for merge in _iter_merges(ranks):
        for table, multiplier in islice(
            cycle(zip(tables, _SLOT_MULTIPLIERS)), _MAX_EVICTIONS
        ):
            slot = (merge[0] ^ merge[1] * multiplier) % size
            merge, table[slot] = table[slot], merge
            if merge is None:
                break
        else:
            return _build_merge_tables(ranks, id_bits + 1)
    return [
        [merge and merge[1] << id_bits | merge[2] for merge in table]
        for table in tables
    ], id_bits


def _apply_merges(word: Column, merge_tables: Column, id_bits: int) -> Column:
    """Apply the ranked merges to a word's byte ids.

    The accumulator holds one bit-packed integer per piece. From high to low bits, it stores the rank of merging with
    the next piece, the position and the id, so the minimum is the leftmost lowest-rank merge. Both ends are padded with
    a sentinel piece whose id is not in the vocabulary.
    """
    rank_shift = id_bits + _POSITION_BITS
    id_mask, position_id_mask = (
        F.lit((1 << bits) - 1).cast("bigint") for bits in (id_bits, rank_shift)
    )
    unmergeable = F.shiftleft(id_mask, rank_shift)
    start_sentinel = F.array(unmergeable + id_mask)
    end_sentinel = F.array(unmergeable + position_id_mask)

    def get_position(piece: Column) -> Column:
        return piece.bitwiseAND(position_id_mask - id_mask)

    def with_rank(piece: Column, next_id: Column) -> Column:
        """Pack the merge rank into ``piece``. A colliding entry keeps a high bit set, so it sorts after "no merge"."""
        slots = [
            piece.bitwiseXOR(next_id * multiplier).bitwiseAND(id_mask).cast("int")
            for multiplier in _SLOT_MULTIPLIERS
        ]
        ranks = [
            merge_tables[i][slot].bitwiseXOR(F.shiftleft(next_id, id_bits))
            for i, slot in enumerate(slots)
        ]
        return F.shiftleft(F.least(*ranks, id_mask), rank_shift).bitwiseOR(piece)

    def merge_pair(pieces: Column, best: Column, right_index: Column) -> Column:
        """Merge ``best`` with the piece at ``right_index``, then recompute the ranks of the result and its predecessor."""
        token = F.shiftright(best, rank_shift)
        next_id = pieces[right_index + 1].bitwiseAND(id_mask)
        previous = with_rank(
            pieces[right_index - 2].bitwiseAND(position_id_mask), token
        )
        head = F.slice(pieces, 1, right_index - 2)
        tail = F.slice(pieces, right_index + 2, MAX_FOLD_WORD_BYTES)
        return F.flatten(
            F.array(
                head,
                F.array(
                    previous, with_rank(token, next_id).bitwiseOR(get_position(best))
                ),
                tail,
            )
        )

    def merge_best_pair(pieces: Column, _: Column) -> Column:
        def try_merge(best: Column) -> Column:
            right_index = let(
                get_position(best),
                lambda pos: F.size(
                    F.filter(pieces, lambda piece: get_position(piece) <= pos)
                ),
            )
            return F.when(
                best < unmergeable, let(right_index, partial(merge_pair, pieces, best))
            ).otherwise(pieces)

        return let(F.array_min(pieces), try_merge)

    def init_piece(byte_id: Column, i: Column) -> Column:
        return with_rank(byte_id, F.coalesce(F.get(word, i + 1), id_mask)).bitwiseOR(
            F.shiftleft(i.cast("bigint"), id_bits)
        )

    def extract_ids(pieces: Column) -> Column:
        return F.transform(
            F.slice(pieces, 2, F.size(pieces) - 2),
            lambda piece: piece.bitwiseAND(id_mask).cast("int"),
        )

    steps = F.slice(word, 2, MAX_FOLD_WORD_BYTES)
    return F.aggregate(
        steps,
        F.flatten(F.array(start_sentinel, F.transform(word, init_piece), end_sentinel)),
        merge_best_pair,
        extract_ids,
    )


def merge_words(words: ColumnLike, vocabulary: Vocabulary) -> Column:
    """Return the token ids of each word in an array. Each word is an array of 1 to ``MAX_FOLD_WORD_BYTES`` byte ids."""
    tables, id_bits = _build_merge_tables(
        vocabulary.ranks, (max(vocabulary.ranks.values()) + 1).bit_length() + 1
    )
    return let(
        _large_literal(tables, "array<array<bigint>>"),
        lambda merge_tables: F.transform(
            words, lambda word: _apply_merges(word, merge_tables, id_bits)
        ),
    )


def _merge_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Tokenize a very long word using a heap. Applies the same merges as the fold, but avoids its quadratic runtime."""
    if word in ranks:
        return [word]
    stops = list(range(1, len(word) + 1))
    prev_starts = list(range(-1, len(word)))
    heap = sorted(
        (ranks[pair], i, i + 2)
        for i in range(len(word) - 1)
        if (pair := word[i : i + 2]) in ranks
    )
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = stops[start]
        if not start < middle < stop or stops[middle] != stop:
            continue
        stops[start], stops[middle], prev_starts[stop] = stop, 0, start
        candidates = [(prev_starts[start], stop)] if start else []
        candidates += [(start, stops[stop])] if stop < len(word) else []
        for left, right in candidates:
            if word[left:right] in ranks:
                heapq.heappush(heap, (ranks[word[left:right]], left, right))
    return [word[start:stop] for start, stop in enumerate(stops) if stop]


def _to_initial_ids(
    words: Iterable[bytes], ranks: Mapping[bytes, int]
) -> tuple[pa.Array, np.ndarray]:
    """Return the initial id lists for the fold, and the number of lists per word.

    Most words become one list of byte ids. A word that is already a token, or too long to fold, gets one list per token.
    """
    parts, counts = [], []
    for word in words:
        word_parts = (
            (word,)
            if len(word) <= MAX_FOLD_WORD_BYTES
            else _merge_with_heap(word, ranks)
        )
        parts += word_parts
        counts.append(len(word_parts))
    token_ids = np.fromiter(map(ranks.get, parts, repeat(-1)), np.int64)
    sizes = np.fromiter(map(len, parts), np.int64)
    ids = np.array([ranks[bytes([byte])] for byte in range(256)])[
        np.frombuffer(b"".join(parts), np.uint8)
    ]
    starts = lengths_to_offsets(sizes)[:-1]
    lengths = np.where(token_ids < 0, sizes, 1)
    ids[starts[token_ids >= 0]] = token_ids[token_ids >= 0]
    return to_list_array(ids[concatenated_ranges(starts, lengths)], lengths), np.array(
        counts, np.int32
    )


def _dictionary_encode_blocks(
    vocabulary: Vocabulary, block_bytes: int, known_bytes: int, batches: Batches
) -> Batches:
    """Yield one row per block of texts, with its dictionary-encoded words and the words not yet in the task's cache."""
    char_classes = build_character_class_table()
    cache = pa.array([], pa.binary())
    for batch in batches:
        for block_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            words, n_words = split_words(
                batch["text"][block_slice].to_pylist(), char_classes
            )
            words = words.dictionary_encode()
            dict_indices = pc.index_in(cache, words.dictionary).fill_null(-1).to_numpy()
            codes = np.full(len(words.dictionary), -1, np.int32)
            codes[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)
            new_words = words.dictionary.filter(codes < 0)
            codes[codes < 0] = np.arange(len(cache), len(cache) + len(new_words))
            id_lists, n_lists = _to_initial_ids(new_words.to_pylist(), vocabulary.ranks)

            columns = {
                "doc_ids": batch["doc_id"][block_slice],
                "n_words": n_words,
                "n_lists": n_lists,
                "lists": id_lists,
            }
            row = {
                name: to_list_array(values, [len(values)])
                for name, values in columns.items()
            }
            word_codes = codes[words.indices.to_numpy()]
            yield pa.record_batch(
                row | {"n_known": [len(cache)], "codes": [word_codes.tobytes()]}
            )
            cache = (
                pa.concat_arrays([cache, new_words])
                if cache.nbytes < known_bytes
                else cache[:0]
            )


def _assemble_token_ids(batches: Batches) -> Batches:
    """Cache the token ids of each block's new words, then expand the word codes into token ids for each document."""
    cached_ids = np.zeros(0, np.int32)
    word_offsets = np.zeros(1, np.int64)
    for block in (block for batch in batches for block in batch.to_struct_array()):
        id_lists = block["lists"].values
        n_cached = block["n_known"].as_py()
        new_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())[
            lengths_to_offsets(block["n_lists"].values.to_numpy())
        ]
        cached_ids = np.concatenate(
            [cached_ids[: word_offsets[n_cached]], id_lists.flatten().to_numpy()]
        )
        word_offsets = np.concatenate(
            [word_offsets[:n_cached], word_offsets[n_cached] + new_offsets]
        )

        codes = np.frombuffer(block["codes"].as_buffer(), np.int32)
        word_tokens = pa.LargeListArray.from_arrays(word_offsets, cached_ids).take(
            codes
        )
        doc_offsets = word_tokens.offsets.to_numpy()[
            lengths_to_offsets(block["n_words"].values.to_numpy())
        ]
        packed_ids = [
            ids.tobytes()
            for ids in np.split(
                word_tokens.values.to_numpy().astype("<u4"), doc_offsets[1:-1]
            )
        ]
        columns = [
            block["doc_ids"].values,
            to_list_array(word_tokens.values, np.diff(doc_offsets)),
            packed_ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "ids", "packed_ids"])


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    known_bytes: int = WORD_CACHE_BYTES,
) -> DataFrame:
    """Tokenize each row's full ``text`` and return its ``doc_id`` and token ``ids``. Special tokens are not recognized.

    A word that is already a token maps to that token's id. Otherwise, the adjacent pair with the lowest merge rank is
    merged, leftmost first, until no merge applies. ``packed_ids`` holds the ids as little-endian unsigned 32-bit
    integers, the format that trainers memory-map. A task clears its word cache once it exceeds ``known_bytes``.

    Null or empty text produces no ids. Each input row produces one output row, even with a null or duplicate id. Other
    columns are ignored, and an empty input returns an empty result. Each task passes its rows through Python twice, so
    ``materialize`` the result, which keeps each batch within a block.
    """
    texts = spread(
        docs.select(F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text"))
    )
    # Each task encodes a distinct word only once, so coalesce small file splits into normal-sized tasks.
    texts = texts.coalesce(estimate_scan_task_count(texts))
    blocks = texts.mapInArrow(
        partial(_dictionary_encode_blocks, vocabulary, block_bytes, known_bytes),
        _BLOCK_SCHEMA,
    )
    merged = blocks.withColumn("lists", merge_words("lists", vocabulary))
    return merged.mapInArrow(
        _assemble_token_ids, "doc_id bigint, ids array<int>, packed_ids binary"
    )


def decode(ids: ColumnLike, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null or unknown ids decode to U+FFFD, and a null array returns null."""
    base64_by_rank = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    token_table = _large_literal(
        [base64_by_rank.get(rank) for rank in range(max(base64_by_rank) + 1)],
        "array<binary>",
    )
    # Spark's array_join only accepts string arrays, but it leaves their bytes unchanged.
    tokens = F.transform(
        ids, lambda rank: F.get(token_table.cast("array<string>"), rank)
    )
    return F.array_join(tokens, "", "\N{REPLACEMENT CHARACTER}").cast("binary")

"""Tokenizers. Each lowercases its input and returns the tokens in order, or null for null input."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, literal_map

_WORD_CHARACTERS = r"\p{L}\p{N}_"


def _extract_char_runs(text: ColumnLike, run_chars: str, allowed_chars: str) -> Column:
    """Extract the maximal runs of ``run_chars`` that consist only of ``allowed_chars``."""
    pattern = rf"([{allowed_chars}]++)(?![{run_chars}])|[{run_chars}]++"
    return F.array_remove(F.regexp_extract_all(F.lower(text), F.lit(pattern), 1), "")


def tokenize_letters(text: ColumnLike) -> Column:
    """Extract runs of Unicode letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def tokenize_words(text: ColumnLike) -> Column:
    """Extract runs of two or more letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{_WORD_CHARACTERS}]{{2,}}"), 0)


def ascii_words(text: ColumnLike) -> Column:
    """Extract whole words consisting only of ``a-z``. Words such as ``café`` and ``x2`` are skipped."""
    return _extract_char_runs(text, _WORD_CHARACTERS, "a-z")


def hyphenated_words(text: ColumnLike) -> Column:
    """Extract whole words consisting only of ``a-z`` and hyphens, such as ``all-purpose``."""
    return _extract_char_runs(text, _WORD_CHARACTERS + r"\-", r"a-z\-")


def remove_stop_words(tokens: ColumnLike, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving token order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(*stop_words))


def lemmatize(tokens: ColumnLike, lemmas: Mapping[str, str]) -> Column:
    """Replace each token found in ``lemmas`` with its lemma."""
    lemma_map = literal_map(lemmas, "string")
    return F.transform(
        tokens,
        lambda token: F.when(token.isin(*lemmas), lemma_map[token]).otherwise(token),
    )


def _map_bigrams(
    tokens: ColumnLike, combine: Callable[[Column, Column], Column]
) -> Column:
    n_bigrams = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens, 1, n_bigrams), F.slice(tokens, 2, n_bigrams), combine
    )


def append_bigrams(tokens: ColumnLike) -> Column:
    """Return the tokens followed by their space-joined bigrams."""
    return F.concat(tokens, _map_bigrams(tokens, lambda a, b: F.concat_ws(" ", a, b)))


def hash_unigrams_and_bigrams(tokens: ColumnLike) -> Column:
    """Return unigrams and bigrams as 64-bit hashes, which sort and shuffle faster when the text is not needed."""
    unigram_hashes = F.transform(tokens, lambda token: F.xxhash64(token))
    return F.concat(unigram_hashes, _map_bigrams(tokens, lambda a, b: F.xxhash64(a, b)))

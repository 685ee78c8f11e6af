"""Vectorized pre-tokenization: split batches of texts into the words used to train byte-level vocabularies."""

import numpy as np
import pyarrow as pa
import regex

from tallyloom.llm.arrays import lengths_to_offsets

# Pre-tokenization pattern: each match is one word.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CHARACTER_CLASS_PATTERNS = (r"\s+", r"\p{L}+", r"\p{N}+")
_WHITE_SPACE = 0
_OTHER = len(_CHARACTER_CLASS_PATTERNS)
# Code points of the letters and numbers added in Unicode 16.0.
_NEW_IN_UNICODE_16 = """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D40-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B
    1138E 11390-113B5 113B7 113D1 113D3 116D0-116E3 11BC0-11BE0 11BF0-11BF9 13460-143FA 16100-1611D 16130-16139
    16D40-16D6C 16D70-16D79 18CFF 1CCF0-1CCF9 1E5D0-1E5ED 1E5F0-1E5FA""".split()


def build_character_class_table() -> np.ndarray:
    """Build a lookup table that classifies each code point as whitespace, letter, number or other.

    On Python 3.13 and 3.14, letters and numbers follow Unicode 16.0, matching tiktoken. Newer ones known to the
    ``regex`` package are classified as other, so upgrading it does not change tokenization.
    """
    code_points = np.arange(0x110000, dtype="<u4")
    classes = np.full(len(code_points), _OTHER, np.uint8)
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    for class_id, pattern in enumerate(_CHARACTER_CLASS_PATTERNS):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = class_id
    is_supported = np.strings.isalnum(code_points.view("<U1")) | (
        classes == _WHITE_SPACE
    )
    for bounds in (hex_range.split("-") for hex_range in _NEW_IN_UNICODE_16):
        is_supported[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = True
    classes[~is_supported] = _OTHER
    return classes


def split_words(texts: list[str], classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the ``SPLIT_PATTERN`` matches of all texts as bytes, and the number of matches per text.

    Finding word boundaries with array operations is about eight times as fast as running the regex.
    """
    joined = "".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    code_points = np.frombuffer((joined + "\0\0").encode("utf-32-le"), "<u4")
    class_ids = classes.take(code_points)
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[text_offsets] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:] |= class_ids[1:] != class_ids[:-1]

    # The last whitespace character before a word is split off on its own, unless it is a space, which joins the word.
    last_whitespace = np.flatnonzero(
        (class_ids[:-1] == _WHITE_SPACE)
        & (class_ids[1:] != _WHITE_SPACE)
        & ~is_text_start[1:]
    )
    is_word_start[last_whitespace], is_word_start[last_whitespace + 1] = (
        True,
        code_points[last_whitespace] != ord(" "),
    )

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start)
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    boundaries = np.flatnonzero(is_word_start[:-1])
    data = np.frombuffer((joined + "\0").encode(), np.uint8)
    byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)[boundaries].astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )
    return words, np.diff(np.searchsorted(boundaries, text_offsets))

"""Extract trigrams from texts, and derive the trigrams a regular expression requires (based on Cox, 2012).

Trigrams are hashed and case-folded to cover every regex flag. Both can add false positives, but never false negatives.
"""

import re
from collections.abc import Iterable, Sequence
from itertools import cycle, islice

import numpy as np

TRIGRAM_BITS = 40
# Sentinel indexed for every text, so that a pattern with no required trigrams gets all texts as candidates.
MATCH_ALL_TRIGRAM = 0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_ALTERNATIVES = 64
_UNKNOWN = frozenset([""])

Alternatives = frozenset[str]


def _fold_case(code: int) -> str:
    return chr(code).lower()[0].upper()[0]


def _hash_trigrams(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    packed = (first.astype(np.uint64) << 21 | second) << 21 | third
    return (packed * _HASH_MULTIPLIER >> 64 - TRIGRAM_BITS).view(np.int64)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def extract_trigrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (trigram, text index) pairs as two parallel arrays, in ascending order."""
    codes = _to_code_points("".join(texts))
    shift = 63 - TRIGRAM_BITS
    fold_table = np.bincount(codes).astype(np.uint32)
    fold_table[fold_table > 0] = _to_code_points(
        "".join(map(_fold_case, np.flatnonzero(fold_table)))
    )
    codes = fold_table[codes]
    text_ids = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    pairs = (
        _hash_trigrams(codes[:-2], codes[1:-1], codes[2:]) << shift | text_ids[2:]
    )[text_ids[:-2] == text_ids[2:]]
    pairs = np.sort(
        np.append(MATCH_ALL_TRIGRAM << shift | np.arange(len(texts)), pairs)
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> shift, pairs & (1 << shift) - 1


def _expand_character_class(opcode: str, value: object) -> Alternatives | None:
    """Return the case-folded characters matched by a literal or a small character class, or None otherwise."""
    if opcode == "LITERAL":
        return frozenset(_fold_case(value))
    if opcode == "RANGE" and value[1] - value[0] < _MAX_ALTERNATIVES:
        return frozenset(map(_fold_case, range(value[0], value[1] + 1)))
    members = (
        [_expand_character_class(op.name, argument) for op, argument in value]
        if opcode == "IN"
        else [None]
    )
    return frozenset().union(*members) if all(members) else None


def _collect_clauses(
    nodes: Iterable[tuple], suffixes: Alternatives, clauses: list[Alternatives]
) -> Alternatives:
    """Append the clauses required by consecutive regex nodes to ``clauses``, and return the updated ``suffixes``.

    Suffixes are the possible endings of the match so far, each up to two characters long.
    """
    for opcode, value in ((op.name, value) for op, value in nodes):
        if characters := _expand_character_class(opcode, value):
            prefixes = (
                suffixes
                if len(suffixes) * len(characters) <= _MAX_ALTERNATIVES
                else _UNKNOWN
            )
            ngrams = frozenset(
                prefix + character for prefix in prefixes for character in characters
            )
            if min(map(len, ngrams)) == 3:
                clauses.append(ngrams)
            suffixes = frozenset(ngram[-2:] for ngram in ngrams)
        elif opcode in ("SUBPATTERN", "ATOMIC_GROUP"):
            suffixes = _collect_clauses(
                value[-1] if opcode == "SUBPATTERN" else value, suffixes, clauses
            )
        elif opcode == "BRANCH":
            branch_clauses = [[] for _ in value[1]]
            suffixes = frozenset().union(
                *[
                    _collect_clauses(branch, suffixes, acc)
                    for branch, acc in zip(value[1], branch_clauses)
                ]
            )
            # Whichever branch matches, the text contains a trigram from any union of one clause per branch.
            combinations = islice(
                zip(*map(cycle, branch_clauses)), max(map(len, branch_clauses))
            )
            clauses += [frozenset().union(*combination) for combination in combinations]
        elif opcode.endswith("_REPEAT") and value[0] > 0:
            # Keep only the final character: whatever precedes it, the last repetition can only end as the first can.
            suffixes = frozenset(
                suffix[-1:] for suffix in _collect_clauses(value[2], suffixes, clauses)
            )
        elif opcode not in ("AT", "ASSERT", "ASSERT_NOT"):
            suffixes = _UNKNOWN
    return suffixes


def required_trigrams(pattern: str) -> list[list[int]]:
    """Return the trigram clauses of a valid ``pattern``. Any matching text contains a trigram from every clause."""
    clauses = []
    _collect_clauses(re._parser.parse(pattern), _UNKNOWN, clauses)
    hashed = [
        _hash_trigrams(
            *_to_code_points("".join(sorted(clause))).reshape(-1, 3).T
        ).tolist()
        for clause in dict.fromkeys(clauses)
    ]
    return hashed or [[MATCH_ALL_TRIGRAM]]

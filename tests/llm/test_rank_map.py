"""Test the BPE merge-rank hash tables against a dictionary lookup of every token pair."""

from itertools import product

from tallyloom.llm.bpe import _SLOT_MULTIPLIERS, _build_merge_tables


def test_merge_tables_resize_until_all_pair_lookups_are_exact():
    tokens = [
        bytes(letters)
        for size in range(1, 8)
        for letters in product(b"ab", repeat=size)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    tables, id_bits = _build_merge_tables(ranks, 9)
    assert id_bits > 9
    for (left_id, left_token), (right_id, right_token) in product(
        enumerate(tokens), repeat=2
    ):
        entries = [
            table[(left_id ^ right_id * multiplier) % len(table)]
            for table, multiplier in zip(tables, _SLOT_MULTIPLIERS)
        ]
        matched_ranks = [
            entry % 2**id_bits
            for entry in entries
            if entry is not None and entry >> id_bits == right_id
        ]
        assert matched_ranks == (
            [ranks[left_token + right_token]]
            if left_token + right_token in ranks
            else []
        )

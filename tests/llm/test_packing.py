from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quoteyard.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_documents,
    build_padded_sequences,
)
from quoteyard.llm.settings import PACKING_TOKENIZER
from quoteyard.llm.tokenization import Vocabulary
from quoteyard.operators.reuse import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_document_rows, prose
from tests.support import as_dicts, assert_same_rows, get_physical_plan, values

VOCABULARY = Vocabulary.named(PACKING_TOKENIZER, 2)


def unpack_token_ids(row):
    return np.frombuffer(row["ids"], "<u4").tolist()


@given(st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), max_size=30))
def test_optimal_cuts_match_brute_force_cost(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *[cost for _, cost in steps]]))

    def window_cost(start, end):
        return 10 - (end - start) + penalties[end] if end - start <= 10 else np.inf

    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = min(
            prev_cost + window_cost(start, end) for start, prev_cost in min_cost.items()
        )
    cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert (
        sum(window_cost(*window) for window in pairwise(cuts))
        == min_cost[positions[-1]]
    )


@pytest.mark.parametrize(("penalty", "lengths"), [(1, [9, 6, 4, 9]), (99, [9, 10, 9])])
def test_splits_at_sentence_boundary_only_if_savings_exceed_penalty(penalty, lengths):
    texts = ["a b c . a b c .", "a b . a b . a b .", "a b c . a b c ."]
    config = PackingConfig(length=15, sentence_penalty=penalty, forced_penalty=99)
    pieces_df = pack_documents(documents(make_document_rows(texts)), VOCABULARY, config)
    assert [
        length for *_, length in values(pieces_df, "doc_id", "start", "length")
    ] == lengths


def test_packs_every_token_once_in_order_with_low_padding():
    rows = make_document_rows(prose(n, n % 300) for n in range(900)) + EDGE_CASE_ROWS
    config = PackingConfig(length=1000, shard_bytes=300_000)
    packed_df = pack_documents(documents(rows), VOCABULARY, config)
    pieces = as_dicts(packed_df.orderBy("sequence_id", "offset"))

    sequences = [
        list(group) for _, group in groupby(pieces, lambda row: row["sequence_id"])
    ]
    for sequence in sequences:
        offsets = [0, *accumulate(piece["length"] for piece in sequence)]
        assert [piece["offset"] for piece in sequence] == offsets[:-1] and offsets[
            -1
        ] <= 1000
    assert sum(piece["length"] for piece in pieces) > 0.97 * 1000 * len(sequences)

    reassembled = []
    for piece in pieces:
        if piece["start"] == 0:
            reassembled.append((piece["doc_id"], piece["doc_tokens"], []))
        assert piece["start"] == len(reassembled[-1][2])
        reassembled[-1][2].extend(unpack_token_ids(piece))
    tokenizer = Tokenizer.from_file(VOCABULARY.path)
    encoded = tokenizer.encode_batch(
        [row["text"] or "" for row in rows], add_special_tokens=False
    )
    expected_ids = [(*encoding.ids, 2) for encoding in encoded]
    assert Counter(
        (doc_id, size, tuple(ids)) for doc_id, size, ids in reassembled
    ) == Counter((row["doc_id"], len(ids), ids) for row, ids in zip(rows, expected_ids))
    doc_ids = [piece["doc_id"] for piece in pieces if not piece["repeat"]]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert_same_rows(pack_documents(documents(rows[::-1]), VOCABULARY, config), pieces)


@pytest.mark.parametrize(("words", "padding"), [(3, 0), (4, 11)])
def test_pads_sequences_unless_length_is_power_of_two(words, padding):
    config = PackingConfig(length=16)
    pieces_df = pack_documents(
        documents(make_document_rows(["a " * (words - 1), None])), VOCABULARY, config
    )
    (sequence,) = as_dicts(build_padded_sequences(pieces_df, 7, config))
    assert sequence["piece_offsets"] == [0, words]
    assert unpack_token_ids(sequence)[words - 1 :] == [2, 2] + [7] * padding


def test_plan_has_single_shuffle():
    docs_df = materialize(documents(make_document_rows(map(prose, range(99)))))
    plan = get_physical_plan(
        pack_documents(docs_df, VOCABULARY, PackingConfig(shard_bytes=9000))
    )
    assert plan.count("Exchange") == 1


def test_empty_input():
    assert pack_documents(documents([]), VOCABULARY).count() == 0

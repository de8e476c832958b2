"""Test token IDs against the tokenizer, and sequence packing against a sequential reference."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pagepulse.llm import queries
from pagepulse.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_slots,
)
from pagepulse.llm.tokens import Encoder
from tests.llm.corpora import collect_multiset, make_dataframe, edge_case_documents
from tests.support import session_settings, make_df_from_tuples


def definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def expected_sequence_lengths(lengths, capacity):
    large = sorted(length for length in lengths if 3 * length > capacity)
    sequence_lengths = []
    while large:
        longest = large.pop()
        candidates = [length for length in large if longest + length <= capacity]
        if candidates:
            large.remove(candidates[-1])
        sequence_lengths.append(longest + max(candidates, default=0))
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        feasible_bins = [used for used in sequence_lengths if used + length <= capacity]
        if feasible_bins:
            sequence_lengths.remove(max(feasible_bins))
        sequence_lengths.append(max(feasible_bins, default=0) + length)
    return sorted(sequence_lengths)


def get_sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence, offset, length) tuples, asserting no gaps."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    parts = [*"ab   é語😀.'s7\n\t\r\x00\x1f\x85\xa0\u1680\u2003\u2028\u3000"]
    parts += ["  ", "'ll", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    tokenizer = Tokenizer.from_str(definition(name))
    encoder = Encoder(definition(name))
    for batch in (texts, [""], ["", " ", ""]):
        ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("capacity", [1, 2, 9, 30, 64])
def test_histogram_based_plan_matches_sequential_packing(capacity):
    rng = random.Random(capacity)
    for _ in range(200):
        max_length = rng.randint(1, capacity)
        lengths = [rng.randint(1, max_length) for _ in range(rng.randrange(80))]
        placements = [
            (
                slots.first_sequence + sequence,
                slots.first_offset + n * slots.length,
                slots.length,
            )
            for slots in plan_slots(Counter(lengths), capacity)
            for sequence in range(slots.sequences)
            for n in range(slots.per_sequence)
        ]
        assert sorted(length for *_, length in placements) == sorted(lengths)
        assert get_sequence_lengths(placements) == expected_sequence_lengths(
            lengths, capacity
        )


def test_every_token_is_packed_once(spark, corpus):
    data_dir, rows = corpus
    tokenizer = Tokenizer.from_str(definition())
    expected = []
    for doc_id, text, _ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [0, *reversed(range(len(ids), 0, -1024))]
        for chunk_index, (start, end) in enumerate(pairwise(boundaries)):
            expected.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed = queries.packed_pieces(spark, data_dir)
    assert collect_multiset(
        packed, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == collect_multiset(expected)
    sequence_lengths = get_sequence_lengths(
        packed.select("sequence_id", "offset", "length").collect()
    )
    assert sequence_lengths == expected_sequence_lengths(
        [chunk[3] for chunk in expected], 1024
    )


def test_sequences_decode_to_original_documents_despite_extra_columns(spark):
    rows = [row for row in edge_case_documents() if len(row[1] or "") < 700]
    packed = pack_pieces(chunk_documents(make_dataframe(spark, rows), end_id=50256))
    tokenizer = Tokenizer.from_str(definition())
    decoded = []
    for sequence in assemble_sequences(packed).collect():
        chunks = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        decoded += zip(sequence.doc_ids, map(tokenizer.decode, chunks), strict=True)
    assert collect_multiset(decoded) == collect_multiset(
        (doc_id, text or "") for doc_id, text, _ in rows
    )


def test_equal_length_chunk_placement_is_independent_of_partitioning(spark):
    chunks = make_df_from_tuples(
        spark, "name int, length int", ((n, n % 2 + 2) for n in range(300))
    )
    baseline = collect_multiset(pack_pieces(chunks, 10))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "17"}):
        assert collect_multiset(pack_pieces(chunks.repartition(5), 10)) == baseline


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(make_df_from_tuples(spark, "length int", [(5,), (length,)]), 10)

"""Test token alignment against a byte-level reference built from the tokenizers. All texts are synthetic."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql.functions import array_append, array_max
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sunledger.llm import skew
from sunledger.llm.alignment import (
    align_tokens,
    project_token_values,
    sum_by_group,
    link_statistics,
)
from sunledger.llm.pieces import DEFAULT_MODEL, SPACE_MARKER
from sunledger.llm.vocabularies import DEFAULT_BYTE_MODEL, ByteLevelVocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_rows,
    make_corpus,
    make_random_text,
    with_conflicting_columns,
)

FRAGMENTS = [*"aeS1'.é漢 \n\t  \x1c\x85\U0001f600", "  ", "'ll", "the", "ing", "2024"]

ROWS = [
    *((doc_id, text and text[:60_000]) for doc_id, text, *_ in EDGE_CASE_ROWS),
    (1, "<|endoftext|> <s></s><unk> <0x41>"),
    (2, f"a mark {SPACE_MARKER} that comes back as a space"),
    (3, "  two  spaces  "),
    (4, "漢字とかな, ไทย, \U0001f9d1‍\U0001f680"),
    *((doc_id, make_random_text(30, doc_id)) for doc_id in range(10, 40)),
]


@pytest.fixture(scope="module")
def byte_level() -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_BYTE_MODEL}"
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def aligned(byte_level) -> list[tuple]:
    """Build the expected alignments by mapping each byte to its token in both tokenizations."""
    model = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )

    def get_byte_length(piece_id: int) -> int:
        piece = model.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
        return 1 if model.is_byte(piece_id) else len(piece.encode())

    def align(text: str | None) -> list[list[int]]:
        if not text or SPACE_MARKER in text:
            return [[]] * 6
        a = byte_level.encode(f" {text}", add_special_tokens=False)
        b = model.encode(text)
        sizes = list(map(len, a.tokens)), list(map(get_byte_length, b))
        byte_to_token = (
            [i for i, size in enumerate(side) for _ in range(size)] for side in sizes
        )
        boundaries = set.intersection(*(set(accumulate(side)) for side in sizes))
        groups = (
            [0, *accumulate(int(end in boundaries) for end in accumulate(s))][:-1]
            for s in sizes
        )
        return [a.ids, b, *groups, *map(list, zip(*sorted(set(zip(*byte_to_token)))))]

    return [(doc_id, *align(text)) for doc_id, text in ROWS]


def test_groups_and_links_match_byte_level_reference(spark, aligned):
    assert to_sorted_rows(
        align_tokens(with_conflicting_columns(make_corpus(spark, ROWS)))
    ) == to_sorted_rows(aligned)


def test_corpus_without_tokens_returns_zero_counts_and_empty_alignments(spark):
    docs = make_corpus(spark, [(1, None), (2, ""), (3, SPACE_MARKER)])
    assert to_sorted_rows(link_statistics(docs).documents) == [
        (n, 0, 0, 0, 0, 0, 0, "") for n in (1, 2, 3)
    ]
    assert to_sorted_rows(align_tokens(docs)) == [(n, *[[]] * 6) for n in (1, 2, 3)]


def test_projects_values_across_links_and_sums_by_group(spark, aligned):
    def group_by_key(keys, values):
        groups = {key: [] for key in keys}
        for key, value in zip(keys, values):
            groups[key].append(value)
        return list(groups.values())

    def expected_row(doc_id, a, b, a_groups, b_groups, link_a, link_b):
        to_b = group_by_key(link_b, (a[i] for i in link_a))
        to_a = list(map(max, group_by_key(link_a, (b[i] for i in link_b))))
        sums = (
            [*map(float, map(sum, group_by_key(*side)))]
            for side in ((a_groups, a), (b_groups, b))
        )
        return doc_id, to_b, to_a, *sums, None

    aligned_df = align_tokens(make_corpus(spark, ROWS)).withColumn(
        "too_long", array_append("a_ids", 0)
    )
    result_df = aligned_df.select(
        "doc_id",
        project_token_values("a_ids", "b", lambda values: values),
        project_token_values("b_ids", "a", array_max),
        sum_by_group("a_ids", "a"),
        sum_by_group("b_ids", "b"),
        sum_by_group("too_long", "a"),
    )
    assert to_sorted_rows(result_df) == to_sorted_rows(
        expected_row(*row) for row in aligned
    )


@pytest.mark.parametrize(
    "broadcast_rows", [skew.BROADCAST_ROWS, 0], ids=["broadcast", "salted"]
)
def test_counts_links_across_corpus(spark, aligned, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    pairs = [
        [(a[i], b[j]) for i, j in zip(*links)] for _, a, b, _, _, *links in aligned
    ]
    counts = Counter(pair for doc_pairs in pairs for pair in doc_pairs)
    max_counts = {b_id: n for (_, b_id), n in reversed(counts.most_common())}

    def expected_summary(doc_id, a, b, a_groups, b_groups, doc_pairs):
        groups = {group_id: ([], []) for group_id in a_groups}
        for side, tokens in enumerate((zip(a, a_groups), zip(b, b_groups))):
            for token, group_id in tokens:
                groups[group_id][side].append(str(token))
        serialized = ";".join(
            "|".join(map(",".join, sides)) for sides in groups.values()
        )
        n_best = sum(counts[pair] == max_counts[pair[1]] for pair in doc_pairs)
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        sizes = len(a), len(b), len(groups), len(doc_pairs)
        return doc_id, *sizes, n_best, sum(map(counts.get, doc_pairs)), digest

    stats = link_statistics(with_conflicting_columns(make_corpus(spark, ROWS)))
    assert to_sorted_rows(stats.documents) == to_sorted_rows(
        expected_summary(*row[:5], doc_pairs) for row, doc_pairs in zip(aligned, pairs)
    )
    assert to_sorted_rows(stats.pairs) == to_sorted_rows(
        (*pair, n, n == max_counts[pair[1]]) for pair, n in counts.items()
    )


def test_fast_encoder_matches_tokenizer_ids(byte_level):
    model = Path(os.environ["TOKENIZER_DIR"], DEFAULT_BYTE_MODEL).read_bytes()
    vocabulary = ByteLevelVocabulary(model)
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(1000)]
    code_points = [*range(0xD800), *range(0xE000, 0x32400, 7)]
    texts += (f"a{chr(n)}1 {chr(n)}'s" for n in code_points)
    for text in texts:
        ids = byte_level.encode(f" {text}", add_special_tokens=False).ids
        assert vocabulary.encode(text).tolist() == ids, text

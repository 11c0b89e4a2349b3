"""Tests for segmentation sampling against exhaustive enumeration, and for encode/decode round trips."""

import math
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from millwright.llm.queries import resolve_piece_model_path
from millwright.llm.segmentation import PieceModel
from tests.helpers import make_df, rows
from tests.llm.corpora import make_docs_df, random_text, with_clashing_columns

TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "tab\tline\n",
    "日本語 🙂 \U0010ffff\x00",
    "a▁b",
    "<s><0x41>",
    "=" * 3000,
]


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel.load(spark, resolve_piece_model_path())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_piece_model_path())


def all_segmentations(processor, text):
    """Enumerate all segmentations. An out-of-vocabulary character has one encoding, represented here by the unknown piece."""
    if not text:
        return [()]
    candidates = [
        (processor.piece_to_id(text[:end]), text[end:])
        for end in range(1, len(text) + 1)
    ]
    valid_splits = candidates[:1] + [
        (piece_id, rest)
        for piece_id, rest in candidates[1:]
        if piece_id != processor.unk_id()
    ]
    return [
        (piece_id, *tail)
        for piece_id, rest in valid_splits
        for tail in all_segmentations(processor, rest)
    ]


def test_samples_are_distinct_and_round_trip(spark, model, library):
    texts = [*TEXTS, random_text(1, 40_000)]
    samples_df = model.sample(
        with_clashing_columns(make_docs_df(spark, texts)), samples=3
    )
    actual = rows(
        samples_df,
        "doc_id",
        "piece_ids",
        model.decode("piece_ids"),
        "lossless",
        "log_inclusion",
    )
    for doc_id, piece_ids, decoded, lossless, log_inclusion in actual:
        assert (
            library.decode(piece_ids) == decoded == (texts[doc_id] or "") and lossless
        )
        assert -math.inf < log_inclusion <= 0
    distinct_counts = Counter(
        doc_id for doc_id, _ in {(row[0], tuple(row[1])) for row in actual}
    )
    for doc_id, text in enumerate(texts):
        prefix = library.normalize((text or "")[:13].replace("▁", "\U0010ffff"))
        assert distinct_counts[doc_id] == min(
            3, len(all_segmentations(library, prefix))
        )
    assert len(actual) == distinct_counts.total()


def test_samples_follow_distribution_without_replacement(spark, model, library):
    all_samples = model.sample(
        make_docs_df(spark, ["to the"]), samples=1000, alpha=0.1
    ).collect()
    probabilities = {
        tuple(row.piece_ids): math.exp(row.log_probability) for row in all_samples
    }
    assert sorted(tuple(row.piece_ids) for row in all_samples) == sorted(
        all_segmentations(library, "▁to▁the")
    )
    assert sum(probabilities.values()) == pytest.approx(1) and {
        row.log_inclusion for row in all_samples
    } == {0}

    trials = 6000
    frequencies = [Counter(), Counter(), Counter()]
    estimates = Counter()
    for row in model.sample(
        make_docs_df(spark, ["to the"] * trials), samples=3, alpha=0.1
    ).collect():
        frequencies[row.sample_no][tuple(row.piece_ids)] += 1 / trials
        estimates[tuple(row.piece_ids)] += (
            math.exp(row.log_probability - row.log_inclusion) / trials
        )
    for pieces, p in probabilities.items():
        p_second = sum(
            p_other * p / (1 - p_other)
            for other, p_other in probabilities.items()
            if other != pieces
        )
        assert (
            frequencies[0][pieces],
            frequencies[1][pieces],
            estimates[pieces],
        ) == pytest.approx((p, p_second, p), abs=0.02)


def test_sampling_depends_only_on_id_and_seed(spark, model):
    text = "The quick brown foxes are jumping over several lazy dogs. " * 9
    docs_df = make_docs_df(spark, [text] * 30, ids=[None, None, 1, 1, *range(2, 28)])
    actual = rows(model.sample(docs_df))
    assert (
        actual
        == rows(model.sample(docs_df.repartition(11)))
        != rows(model.sample(docs_df, seed=1))
    )
    assert len({tuple(row[2]) for row in actual}) == 2 * 28


def test_duplicates_at_different_positions_are_sampled_independently(spark, model):
    text = "The quick brown foxes are jumping over several lazy dogs. " * 9
    duplicates_df = make_df(
        spark,
        "doc_id long, text string, place int",
        *[(1, text, position) for position in (None, 0, 5)],
    )
    actual = rows(
        model.sample(duplicates_df, position_col="place"),
        "position",
        "sample_no",
        "piece_ids",
    )
    assert [row[:2] for row in actual] == [
        (position, sample_no) for position in (None, 0, 5) for sample_no in (0, 1)
    ]
    assert len({tuple(row[2]) for row in actual}) == 6


def test_handles_empty_input_null_ids_and_control_pieces(spark, model, library):
    assert rows(model.sample(make_docs_df(spark, []))) == []
    pieces_df = make_df(
        spark,
        "ids array<int>",
        (None,),
        (library.encode("Hi there", add_bos=True, add_eos=True),),
    )
    assert rows(pieces_df, model.decode("ids")) == [(None,), ("Hi there",)]

"""Test language identification against enumerated segmentations and held-out documents."""

import base64
import math
import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from dispatchlens.llm.arrays import WordCache, iter_shards
from dispatchlens.llm.language import (
    SMOOTHING,
    identify_languages,
    log_likelihoods,
    train_language_model,
    word_log_likelihoods,
)
from dispatchlens.llm.lattice import build_piece_matcher
from dispatchlens.llm.queries import document_languages
from tests.llm.rows import collect_sorted_by_id, make_documents, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"
PIECES = [" ", "a", "b", "ab", " a", "ba", "aba", " bb"]


def segmentations(text):
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(text[len(piece) :]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, "the weather is fine and the children are playing in the garden", "en"),
        (2, "das Wetter ist schön und die Kinder spielen in dem Garten", "de"),
        (3, "погода хорошая и дети играют в саду", "ru"),
        (4, None, "en"),
        (None, "these words have no label", None),
    ]
    return train_language_model(table(spark, rows, LABELLED_SCHEMA))


def test_likelihood_is_the_sum_over_all_segmentations():
    rng = random.Random(1)
    log_probs = np.log(
        np.random.default_rng(1).dirichlet(np.ones(len(PIECES) + 1), 3).T
    )
    words = ["".join(rng.choices("ab", k=rng.randint(1, 6))) for _ in range(60)]
    texts = [" ".join(rng.sample(words, rng.randint(1, 3))) for _ in range(40)]
    score_words = WordCache(
        partial(word_log_likelihoods, build_piece_matcher(PIECES), log_probs)
    )
    shards = iter_shards(pa.array(texts), 50)
    actual = np.vstack([log_likelihoods(shard, score_words)[0] for shard in shards])
    segmentations_per_text = [list(segmentations(f" {text}")) for text in texts]
    expected = [
        sum(np.exp(log_probs[piece_ids].sum(axis=0)) for piece_ids in candidates)
        for candidates in segmentations_per_text
    ]
    assert actual == pytest.approx(np.log(expected))


def test_training_counts_pieces_over_all_segmentations(spark, tmp_path):
    rank_file = tmp_path / "pieces.tiktoken"
    lines = (
        f"{base64.b64encode(piece.encode()).decode()} {n}\n"
        for n, piece in enumerate(PIECES)
    )
    rank_file.write_text("".join(lines))
    text = "abab bba abab"
    counts = np.zeros(len(PIECES) + 1)
    for word in text.split():
        word_segmentations = list(segmentations(f" {word}"))
        weights = np.array(
            [len(counts) ** -len(piece_ids) for piece_ids in word_segmentations]
        )
        for piece_ids, weight in zip(word_segmentations, weights / weights.sum()):
            np.add.at(counts, piece_ids, weight)
    labelled_df = table(spark, [(1, text, "xx")], LABELLED_SCHEMA)
    fitted_model = train_language_model(labelled_df, rank_file, iterations=1)
    expected = (1 - SMOOTHING) * counts / counts.sum() + SMOOTHING / len(counts)
    assert np.exp(fitted_model.log_probabilities[:, 0]) == pytest.approx(expected)


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [
        None,
        "",
        " \n",
        "123 !?",
        "\u0301",
        "😀",
        "DIE KINDER!!",
        "дети",
        "the 1 garden",
        "汉",
    ]
    rows = collect_sorted_by_id(identify_languages(make_documents(spark, texts), model))
    assert [(row.lang_pred, row.score) for row in rows[:6]] == [("und", 0.0)] * 6
    assert [row.lang_pred for row in rows[6:9]] == ["de", "ru", "en"]
    assert rows[9].lang_pred in model.languages and 0 < rows[9].score <= 1


def test_familiarity_is_smoothed_fraction_of_words_in_known_languages(spark, model):
    texts = [
        "the Kinder в garden",
        "the garden καλημέρα κόσμε",
        "κόσμε " * 96,
        "汉字",
        "12",
        None,
    ]
    rows = collect_sorted_by_id(identify_languages(make_documents(spark, texts), model))
    assert [row.familiarity for row in rows] == [8 / 8, 6 / 8, 4 / 100, 4 / 5, 0, 0]


def test_long_texts_are_scored_without_truncation(spark, model):
    texts = ["the garden " * 5_000 + "die Kinder " * 50_000, "погода" * 500_000]
    rows = collect_sorted_by_id(identify_languages(make_documents(spark, texts), model))
    assert [row.lang_pred for row in rows] == ["de", "ru"]
    assert all(math.isclose(row.score, 1) for row in rows)


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        table(spark, [(1, "same", "zz"), (2, "same", "aa")], LABELLED_SCHEMA)
    )
    (row,) = identify_languages(make_documents(spark, ["same"]), tied_model).collect()
    assert (row.lang_pred, row.score) == ("aa", 0.5)


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = train_language_model(
        table(spark, [(1, "words", None)], LABELLED_SCHEMA)
    )
    assert (
        identify_languages(make_documents(spark, ["words"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_documents_are_classified_accurately(spark, medium_dir):
    labelled_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held_out_df = (
        document_languages(spark, medium_dir)
        .where("held_out")
        .join(labelled_df, "doc_id")
    )
    n_total, n_correct = held_out_df.selectExpr(
        "count(*)", "count_if(lang = lang_pred)"
    ).first()
    assert n_total > 200 and n_correct / n_total >= 0.98

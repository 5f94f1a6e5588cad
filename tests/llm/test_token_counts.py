"""Test token counts against the SentencePiece and Hugging Face Tokenizers unigram encoders."""

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from dispatchlens.llm.queries import document_token_counts
from dispatchlens.llm.token_counts import count_tokens
from dispatchlens.llm.vocabularies import SCORED_PIECES, resolve_tokenizer_file
from tests.llm.rows import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents

# Append these bytes to a serialised model to set its trainer's model type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


def collect_token_counts(spark, texts, model_file=None):
    return [
        row.n_tokens
        for row in collect_sorted_by_id(
            count_tokens(make_documents(spark, texts), model_file)
        )
    ]


def serialised_model(scores):
    """Serialise a SentencePiece unigram model from piece scores, without byte fallback."""
    entries = [
        ("<unk>", 0.0, 2),
        *((piece, score, 1) for piece, score in scores.items()),
    ]
    pieces = [
        b"\x0a%c%s\x15%s\x18%c"
        % (len(p.encode()), p.encode(), struct.pack("<f", score), piece_type)
        for p, score, piece_type in entries
    ]
    return (
        b"".join(b"\x0a%c%s" % (len(piece), piece) for piece in pieces)
        + UNIGRAM_TRAINER_SPEC
    )


@pytest.fixture(scope="module")
def encode():
    model = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_file(SCORED_PIECES))
    )
    scores = [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))]
    tokenizer = Tokenizer(Unigram(scores, model.unk_id(), byte_fallback=True))
    return lambda text: tokenizer.encode(model.normalize(text)).ids


def test_counts_match_sentencepiece_for_whitespace_and_special_tokens(spark):
    texts = [None, "", "a  b   c ", "▁mark▁", "<s> <0x41> <unk>", "ends in 𝒜"]
    proto = resolve_tokenizer_file(SCORED_PIECES).read_bytes() + UNIGRAM_TRAINER_SPEC
    unigram = SentencePieceProcessor(model_proto=proto)
    assert collect_token_counts(spark, texts) == [
        len(unigram.encode(text or "")) for text in texts
    ]


@pytest.mark.parametrize("across_words", [{}, {"a▁b": -2.0}])
def test_counts_match_sentencepiece_for_ties_and_unknown_character_runs(
    spark, tmp_path, across_words
):
    # All segmentations of a word have the same score, so the result depends only on tie-breaking.
    pieces = ["▁", "a", "b", "ab", "ba", "aab", "bbba", "▁a", "▁▁", "xa"]
    proto = serialised_model(
        {piece: -float(len(piece)) for piece in pieces} | across_words
    )
    (tmp_path / "tied.model").write_bytes(proto)
    rng = random.Random(3)
    texts = ["".join(rng.choices("aaabbb xy", k=rng.randrange(30))) for _ in range(500)]
    texts.append("".join(rng.choices("aaabbbxy", k=50_000)))
    expected = [
        len(ids) for ids in SentencePieceProcessor(model_proto=proto).encode(texts)
    ]
    assert collect_token_counts(spark, texts, tmp_path / "tied.model") == expected


def test_counts_match_tokenizers_for_edge_case_and_long_texts(spark, encode):
    texts = [*EDGE_CASE_TEXTS, "An ordinary sentence. " * 20_000, "unbroken𝒜" * 50_000]
    assert collect_token_counts(spark, texts) == [
        len(encode(text or "")) for text in texts
    ]


def test_counts_match_tokenizers_for_sample_documents(spark, small_dir, encode):
    docs = collect_sorted_by_id(spark.read.parquet(f"{small_dir}/documents.parquet"))
    actual = [
        row.n_tokens
        for row in collect_sorted_by_id(document_token_counts(spark, small_dir))
    ]
    assert actual == [len(encode(doc.text)) for doc in docs]

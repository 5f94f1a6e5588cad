"""Test sentence-span deduplication against a sequential reference implementation."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dispatchlens.llm.queries import documents_without_repeats
from dispatchlens.llm.substring_dedup import (
    SpanRule,
    _preaggregate_span_owners,
    remove_repeated_spans,
    sentences,
)
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    table,
)


def reference_dedup(texts, rule):
    """Yield the words of each text after removing duplicate spans."""
    seen = set()
    for text in texts:
        parts = sentences(text or "", rule)
        duplicate_mask = [False] * len(parts)
        for start in range(max(len(parts) - rule.sentences + 1, bool(parts))):
            span = tuple(
                tuple(part.split()) for part in parts[start : start + rule.sentences]
            )
            if span in seen:
                duplicate_mask[start : start + len(span)] = [True] * len(span)
            seen.add(span)
        deduped_text, duplicate_run = "", ""
        for part, is_duplicate in [*zip(parts, duplicate_mask), ("", False)]:
            if is_duplicate:
                duplicate_run += part
            else:
                deduped_text += (
                    duplicate_run * (len(duplicate_run.strip()) < rule.min_characters)
                    + part
                )
                duplicate_run = ""
        yield deduped_text.split()


def paragraph(rng, num_sentences):
    return " ".join(
        random_text(rng, rng.randint(5, 11)) + "." for _ in range(num_sentences)
    )


@given(st.text(' \nab.,!"。'))
def test_sentences_concatenate_to_original_text(text):
    parts = sentences(text, SpanRule(run_on_words=2))
    assert "".join(parts) == (text if text.strip() else "") and all(
        map(str.strip, parts)
    )


def test_splits_on_punctuation_newlines_and_run_on_clauses():
    parts = [
        ' He said "go."  ',
        "Pi is 3.14, roughly\n ",
        "Why?) ",
        "汉字，没有。",
        "第二句！",
    ]
    assert sentences("".join(parts)) == parts
    clauses = ["one two three, ", "four five six; ", "seven eight"]
    assert sentences("".join(clauses), SpanRule(run_on_words=4)) == clauses


WORDS = st.text("abc", min_size=1, max_size=3).flatmap(
    lambda word: st.sampled_from(
        [f"{word} "] * 6 + [f"{word}, ", f"{word}. ", f"{word}\n"]
    )
)


@given(
    st.lists(WORDS, min_size=20, max_size=20),
    st.lists(st.lists(WORDS), min_size=4, max_size=4),
)
def test_long_passage_yields_common_span_in_any_context(passage, contexts):
    def get_spans(prefix, suffix):
        parts = sentences("".join(prefix + passage + suffix), SpanRule(run_on_words=4))
        assert max(len(part.split()) for part in parts) <= 4
        return set(zip(parts, parts[1:], parts[2:]))

    assert get_spans(*contexts[:2]) & get_spans(*contexts[2:])


def test_removes_passages_quoted_from_unpunctuated_text(spark):
    rng = random.Random(7)
    words = random_text(rng, 51 * 40).split()
    quotes = [" ".join(words[i : i + 51]) for i in range(0, len(words), 51)]
    texts = [" ".join(words)] + [
        f"{random_text(rng, 30)} {quote} {random_text(rng, 30)}" for quote in quotes
    ]
    source_row, *quoting_rows = collect_sorted_by_id(
        remove_repeated_spans(make_documents(spark, texts))
    )
    assert source_row.text == texts[0]
    for row, text, quote in zip(quoting_rows, texts[1:], quotes, strict=True):
        ((start, end),) = row.removed_spans
        assert text[start:end].strip() in quote and len(text[start:end].split()) > 30


def test_preaggregation_emits_few_candidate_owners_for_hot_span():
    ids = random.Random(8).sample(range(2_000), 2_000)
    batches = pa.table(
        {"owner": ids, "text": ["One. Two. Three."] * len(ids)}
    ).to_batches(10)
    span_rows = pa.Table.from_batches(
        _preaggregate_span_owners(SpanRule(), batches)
    ).to_pylist()
    candidate_owners = [row["owner"] for row in span_rows if not row["is_beaten"]]
    assert sorted(row["owner"] for row in span_rows) == sorted(ids)
    assert 0 in candidate_owners and len(candidate_owners) < 15


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(2, 3, 0), SpanRule(4, 50, 30)])
def test_dedup_matches_sequential_reference(spark, rule):
    rng = random.Random(4)
    sentence_pool = [
        f"{random_text(rng, rng.randint(1, 9))}, {random_text(rng, rng.randint(1, 9))}."
        for _ in range(6)
    ]
    texts = [
        "".join(
            rng.choice(sentence_pool) + rng.choice([" ", "  ", "\n"])
            for _ in range(rng.randrange(14))
        )
        for _ in range(80)
    ] + EDGE_CASE_TEXTS * 2
    rows = collect_sorted_by_id(
        remove_repeated_spans(make_documents(spark, texts), rule)
    )
    assert [(row.text or "").split() for row in rows] == list(
        reference_dedup(texts, rule)
    )
    for row, text in zip(rows, texts):
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert row.text == text


@pytest.mark.parametrize(
    "rule, removed", [(SpanRule(run_on_words=20), 8), (SpanRule(), 9)]
)
def test_removes_quoted_passage_and_keeps_short_phrases_only_with_min_characters(
    spark, rule, removed
):
    """One of the passage's eight sentences has eleven words, so the default rule splits it in two."""
    rng = random.Random(5)
    passage = paragraph(rng, 8)
    phrases = "Yes. No. Maybe."
    filler = paragraph(rng, 20_000)
    texts = [
        f"{phrases} {passage}",
        f"{filler} {passage}\nThe end.",
        f"Own words. {phrases}",
    ]
    rows = collect_sorted_by_id(
        remove_repeated_spans(make_documents(spark, texts), rule)
    )
    assert [row.text for row in rows] == [
        texts[0],
        f"{filler} \nThe end.",
        "Own words. ",
    ]
    assert [row.n_removed for row in rows] == [0, removed, 3]
    rows = collect_sorted_by_id(
        remove_repeated_spans(
            make_documents(spark, texts), rule._replace(min_characters=100)
        )
    )
    assert [row.text for row in rows] == [texts[0], f"{filler} \nThe end.", texts[2]]
    assert [row.n_removed for row in rows] == [0, removed, 0]


def test_removes_and_counts_short_footers_and_short_duplicates(spark, tmp_path):
    # Synthetic test data.
    footer = "Home. About us. Contact. All rights reserved."
    texts = [
        f"First story.\n{footer}",
        f"Second story.\n{footer}",
        "Thanks!",
        "Thanks!",
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted_by_id(documents_without_repeats(spark, str(tmp_path)))
    assert [
        (row.text, row.n_removed, row.removed_chars, row.has_repeats) for row in rows
    ] == [
        (texts[0], 0, 0, False),
        ("Second story.\n", 4, len(footer), True),
        ("Thanks!", 0, 0, False),
        ("", 1, len("Thanks!"), True),
    ]


def test_rows_with_same_id_are_not_deduplicated_and_null_id_ranks_last(spark):
    text = paragraph(random.Random(6), 5)
    docs = table(
        spark,
        [(None, text), (5, text), (5, text), (6, text)],
        "doc_id long, text string",
    )
    actual = sorted(
        (row.doc_id or 99, row.text) for row in remove_repeated_spans(docs).collect()
    )
    assert actual == [(5, text), (5, text), (6, ""), (99, "")]


def test_detects_fifty_word_duplicates_in_sample_documents(spark, medium_dir):
    first_doc_id_by_hash, expected_ids = {}, set()
    for doc in collect_sorted_by_id(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
    ):
        words = doc.text.split()
        for ngram in (tuple(words[i : i + 50]) for i in range(len(words) - 49)):
            if first_doc_id_by_hash.setdefault(hash(ngram), doc.doc_id) != doc.doc_id:
                expected_ids.add(doc.doc_id)
    flagged_rows = (
        documents_without_repeats(spark, medium_dir).where("has_repeats").collect()
    )
    assert expected_ids and expected_ids <= {row.doc_id for row in flagged_rows}

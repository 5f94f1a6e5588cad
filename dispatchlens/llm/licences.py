"""Licence detection with a positional inverted index of rare words, using only column expressions.

Each template is indexed by the two highest-IDF words of its first key phrase. Occurrences of these
words in a text are looked up, and each posting yields a candidate template and start position.
Candidates produced by both words are then verified. A match must contain that phrase, so IDF only
affects the number of candidates, never the results. Text is never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.expressions import (
    PLAIN_WORD,
    nested_literal,
    let,
    tokenize_lowercase,
    text_or_empty,
)
from dispatchlens.llm.frames import with_struct_fields
from dispatchlens.llm.licence_templates import BASE_PHRASES, NOTICES, Template

TEMPLATES = (*BASE_PHRASES, *NOTICES)

# Extra words allowed on each side of the match window, for insertions such as a name or a year.
SLACK = 4

ENTRY_TYPE = """struct<label: string, anchor: array<string>, before: int, length: int,
    key_phrases: array<string>, words: array<string>>"""


def document_frequencies(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict:
    """Return the document frequency of each word in the templates' key phrases."""
    keywords = {
        word
        for t in templates
        for _, phrase in _parse_key_phrases(t)
        for word in phrase
    }
    words = F.filter(
        tokenize_lowercase(text_or_empty(), PLAIN_WORD),
        lambda w: w.isin(sorted(keywords)),
    )
    counts_df = (
        docs.select(F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    return dict(counts_df.collect())


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.5,
    frequencies: Mapping[str, int] | None = None,
) -> DataFrame:
    """Scan the full ``text`` for ``templates`` and add ``matches`` and summary columns.

    A match contains all key phrases of its ``template`` (an index) and at least ``min_coverage`` of
    its words; ``word`` is the zero-based position of its first key phrase. ``labels`` holds the
    sorted distinct labels, ``score`` the highest coverage or 0, and ``n_words`` the word count.
    Passing precomputed :func:`document_frequencies` saves a pass without changing the results.

    Null or empty text has no words and no matches. Rows are scanned independently, so duplicates
    get the same result and empty input gives empty output. Other columns are preserved unless an
    output column has the same name.
    """
    if frequencies is None:
        frequencies = document_frequencies(docs, templates)
    entries, postings = _index(templates, frequencies)
    index = nested_literal(entries, f"array<{ENTRY_TYPE}>")

    def scan_words(words: Column) -> Column:
        def verify_candidate(candidate: Column) -> Column:
            template_id = F.pmod(candidate, F.lit(len(entries))).cast("int")
            start = F.call_function("div", candidate, F.lit(len(entries))).cast("int")
            coverage = let(
                index[template_id],
                lambda entry: _template_coverage(words, start, entry),
            )
            return F.struct(
                start.cast("long").alias("word"),
                template_id.alias("template"),
                index[template_id]["label"].alias("label"),
                coverage.alias("coverage"),
            )

        verified = F.transform(
            _find_candidates(words, postings, len(entries)), verify_candidate
        )
        matches = F.filter(verified, lambda match: match["coverage"] >= min_coverage)
        return let(
            matches, lambda bound_matches: _summarize_matches(words, bound_matches)
        )

    return with_struct_fields(
        docs, let(tokenize_lowercase(text_or_empty(), PLAIN_WORD), scan_words)
    )


def _words(text: str) -> list[str]:
    return re.findall(PLAIN_WORD, text.encode().lower().decode())


def _parse_key_phrases(template: Template) -> list[tuple[int, list[str]]]:
    """Return the word offset and the words of each key phrase in the template."""
    matches = re.finditer(r"\{(.*?)\}", template.text)
    phrases = [
        (len(_words(template.text[: match.start()])), _words(match[1]))
        for match in matches
    ]
    if not phrases or not all(words for _, words in phrases):
        raise ValueError(
            f"the template for {template.label} needs key phrases, each with a word"
        )
    return phrases


def _index(
    templates: Sequence[Template], frequencies: Mapping[str, int]
) -> tuple[list[dict], tuple[dict, dict]]:
    """Build an entry per template, and postings for the two rarest words of its first key phrase.

    A posting is ``template_id - offset * len(templates)``, which packs both into one integer.
    """

    def find_rarest_offsets(phrase: list[str]) -> list[int]:
        sorted_offsets = sorted(
            range(len(phrase)), key=lambda i: frequencies.get(phrase[i], 0)
        )
        return (sorted_offsets * 2)[:2]

    entries = []
    postings = (defaultdict(list), defaultdict(list))
    for template_id, template in enumerate(templates):
        phrases, words = _parse_key_phrases(template), _words(template.text)
        anchor_offset, anchor = phrases[0]
        for posting_lists, offset in zip(postings, find_rarest_offsets(anchor)):
            posting_lists[anchor[offset]].append(template_id - offset * len(templates))
        entries.append(
            {
                "label": template.label,
                "anchor": anchor,
                "before": anchor_offset,
                "length": len(words),
                "key_phrases": [f" {' '.join(phrase)} " for _, phrase in phrases[1:]],
                "words": sorted(set(words)),
            }
        )
    return entries, postings


def _find_candidates(
    words: Column, postings: tuple[dict, dict], num_templates: int
) -> Column:
    """Return ``start * num_templates + template_id`` wherever both indexed words match."""
    terms = sorted({word for posting_lists in postings for word in posting_lists})
    positions = F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(terms), pos))
    )

    def generate_candidates(hits: Column, posting_lists: dict) -> Column:
        lookup = nested_literal(posting_lists, "map<string, array<long>>")

        def get_candidates_at(pos: Column) -> Column:
            word_postings = F.try_element_at(lookup, words[pos])
            return F.transform(
                word_postings,
                lambda posting: pos.cast("long") * num_templates + posting,
            )

        return F.flatten(F.array_compact(F.transform(hits, get_candidates_at)))

    candidates = let(
        positions,
        lambda hits: F.array_intersect(
            *(generate_candidates(hits, p) for p in postings)
        ),
    )
    return F.sort_array(F.filter(candidates, lambda candidate: candidate >= 0))


def _template_coverage(words: Column, start: Column, entry: Column) -> Column:
    """Return the fraction of template words near ``start``, or null if a key phrase is missing."""

    def slice_words(offset: Column, length: Column) -> Column:
        # Inside a higher-order function, ``F.slice`` would copy the entire word array on each call.
        return F.transform(
            F.sequence(offset, offset + length - 1), lambda pos: F.get(words, pos)
        )

    window = slice_words(start - entry["before"] - SLACK, entry["length"] + 2 * SLACK)
    window_text = F.concat(F.lit(" "), F.array_join(window, " "), F.lit(" "))
    has_anchor = slice_words(start, F.size(entry["anchor"])) == entry["anchor"]
    has_phrases = F.forall(
        entry["key_phrases"], lambda phrase: window_text.contains(phrase)
    )
    coverage = F.size(F.array_intersect(entry["words"], window)) / F.size(
        entry["words"]
    )
    return F.when(has_anchor & has_phrases, coverage)


def _summarize_matches(words: Column, matches: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        matches.alias("matches"),
        F.sort_array(F.array_distinct(matches["label"])).alias("labels"),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("score"),
    )

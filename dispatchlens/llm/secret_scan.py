"""Secret detection with regex rules and character Markov models, using only column expressions.

One first-order model describes random strings and another ordinary identifiers. A long token that
is much more likely under the first is reported as ``random``, whether or not a rule matches it.
No text is shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.expressions import (
    nested_literal,
    let,
    prefix_sums,
    text_or_empty,
    total,
)

# State 0 represents both the start of a token and any character outside this alphabet.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
STATES = len(ALPHABET) + 1
PSEUDO_COUNT = 0.5

RANDOM = "random"


class SecretRule(NamedTuple):
    """A regex rule that flags matches whose ``value_group`` is at least ``min_value_length`` long.

    That capture group must extend to the end of the match.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_value_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_value_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class RandomnessModel:
    """Transition log-likelihood ratios of random to ordinary text, indexed by ``[state, next]``."""

    log_ratios: np.ndarray

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a whole token, in nats."""
        table = nested_literal(
            self.log_ratios.round(3).ravel().tolist(), "array<double>"
        )
        scores = let(
            table,
            lambda ratios: F.transform(_encode_transitions(token), lambda i: ratios[i]),
        )
        return total(scores, "double")


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit the model from the character transition counts of ``token``, grouped by ``is_random``.

    Rows with a null in either column are ignored. Empty input produces a uniform model.
    """
    transitions = samples.select(
        "is_random", F.explode(_encode_transitions(F.col("token"))).alias("step")
    )
    counts = np.full((2, STATES, STATES), PSEUDO_COUNT)
    for is_random, transition, count in (
        transitions.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[int(is_random)].flat[transition] += count
    ordinary_log_probs, random_log_probs = np.log(
        counts / counts.sum(axis=2, keepdims=True)
    )
    return RandomnessModel(random_log_probs - ordinary_log_probs)


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    rules: Sequence[SecretRule] = BASE_RULES,
    min_token_length: int = 16,
    min_log_ratio: float = 8.0,
) -> DataFrame:
    """Add a ``secrets`` array for each full ``text``, sorted by start offset, then rule order.

    Each entry has a ``kind``, the ``start`` and ``end`` of the match, and the ``value_start`` of
    the secret itself. Offsets are zero-based code points, end-exclusive. Matches of one kind are
    leftmost and non-overlapping; different kinds may overlap. ``random`` sorts after all rules.

    A null or empty text has no secrets. Rows are scanned independently, so duplicate rows get the
    same result and empty input gives empty output. An existing ``secrets`` column is overwritten;
    other columns are preserved.
    """
    char_class = "[A-Za-z0-9+/_-]"
    long_token_rule = SecretRule(
        RANDOM, f"(?<!{char_class}){char_class}{{{min_token_length},}}"
    )
    text = text_or_empty()
    matches_by_rule = [
        _find_rule_matches(text, rule, order) for order, rule in enumerate(rules)
    ]
    matches_by_rule.append(
        F.filter(
            _find_rule_matches(text, long_token_rule, len(rules)),
            lambda match: model.log_ratio(match["value"]) >= min_log_ratio,
        )
    )
    fields = ("kind", "start", "end", "value_start")
    sorted_matches = F.sort_array(F.concat(*matches_by_rule))
    secrets = F.transform(
        sorted_matches, lambda match: F.struct(*(match[f].alias(f) for f in fields))
    )
    return docs.withColumn("secrets", secrets)


def _encode_transitions(token: Column) -> Column:
    """Encode each character transition in ``token`` as ``state * STATES + next_state``."""

    def encode_pairs(states: Column) -> Column:
        previous = F.slice(F.array_prepend(states, 0), 1, F.size(states))
        return F.zip_with(
            previous, states, lambda state, next_state: state * STATES + next_state
        )

    characters = F.array_remove(F.split(token, ""), "")
    return let(
        F.transform(characters, lambda char: F.instr(F.lit(ALPHABET), char)),
        encode_pairs,
    )


def _find_rule_matches(text: Column, rule: SecretRule, order: int) -> Column:
    """Return a rule's matches with their offsets.

    Spark does not return match offsets, so they are computed from cumulative match and gap lengths.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        values = F.regexp_extract_all(text, F.lit(rule.pattern), rule.value_group)
        values = values if rule.value_group else matches
        candidates = F.arrays_zip(prefix_sums(lengths), matches, values)
        candidates = candidates.cast(
            "array<struct<end: long, match: string, value: string>>"
        )
        valid = F.filter(
            candidates, lambda c: F.length(c["value"]) >= rule.min_value_length
        )
        return F.when(F.size(matches) > 0, F.transform(valid, build_span)).otherwise(
            F.array()
        )

    def build_span(candidate: Column) -> Column:
        return F.struct(
            (candidate["end"] - F.length(candidate["match"])).alias("start"),
            F.lit(order).alias("order"),
            F.lit(rule.kind).alias("kind"),
            candidate["end"].alias("end"),
            (candidate["end"] - F.length(candidate["value"])).alias("value_start"),
            candidate["value"].alias("value"),
        )

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), add_offsets)

"""Labelled training tokens for the secret scanner, for users without their own training data."""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.frames import SEED, in_sample

# Common alphabets for generated keys.
KEY_ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Identifier styles as (case function, allowed separators).
NAME_STYLES = (
    (str.title, [""]),
    (str.title, ["", *"_-/"]),
    (str.lower, "_-/"),
    (str.upper, "_"),
)

# Common words in code identifiers, paths and URLs.
IDENTIFIER_WORDS = """
    abstract access account adapter add address api application archive array async attribute backup
    base batch bean binary block body box browser bucket buffer build byte cache callback change
    channel check child class client close column command common component config connection content
    context controller copy count create current cursor data database date debug default delete
    device dialog directory dispatch docs document download draw dynamic element empty enable engine
    entry error event exception execute export factory fetch field file filter find first fix flag
    flow font form format frame from function get global graph group handler hash header height
    helper history home host html http icon id image impl import index info init input instance
    interface invalid is item java job join json key kind label last layout length level lib limit
    line link list listener load local lock log lookup main manager map match max memory menu
    message method min mock model module mouse name network new next node null number object of
    offset on open option order output owner package page parent parse password path payload plugin
    policy pool post prefix private process project property provider proxy public query queue quick
    range read record release remove render report request resource response result retry review row
    run save schema scope search security select server service session set settings should size
    socket source sql src stack start state static status stream string style support switch sync
    system table task template test text thread time timeout to token tools type unique update url
    user utils valid value version view warning web widget width window with worker wrapper write
    xml year zero zone
""".split()


def generate_labelled_tokens(
    docs: DataFrame,
    samples_per_class: int = 10_000,
    sample_documents: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Return a training DataFrame with columns ``token`` and ``is_random``.

    It contains ``samples_per_class`` seeded random keys and as many synthetic identifiers. Distinct
    plain words from about ``sample_documents`` texts are added as negative examples, in original
    and upper case, so that long words in the corpus's languages do not cause false positives.
    """
    rng = random.Random(seed)
    tokens = [
        generate(rng)
        for generate in (random_key, identifier)
        for _ in range(samples_per_class)
    ]
    synthetic = pa.table(
        {
            "token": tokens,
            "is_random": [True] * samples_per_class + [False] * samples_per_class,
        }
    )
    word_pattern = F.lit(r"(?<!\S)[A-Za-z][a-z]{3,}(?![^\s.,;:!?])")
    corpus_words = (
        docs.where(in_sample(F.lit(docs.count()), sample_documents))
        .select(
            F.explode(F.array_distinct(F.regexp_extract_all("text", word_pattern, 0)))
        )
        .distinct()
        .select(F.explode(F.array("col", F.upper("col"))), F.lit(False))
    )
    return docs.sparkSession.createDataFrame(synthetic).union(corpus_words)


def random_key(rng: random.Random) -> str:
    """Generate a string of 20 to 64 random characters."""
    return "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=rng.randint(20, 64)))


def identifier(rng: random.Random) -> str:
    """Generate a non-secret token: an identifier or path, a number, or a table separator line."""
    return rng.choices(
        [_random_identifier, _random_number, _random_separator_line], [85, 12, 3]
    )[0](rng)


def _random_identifier(rng: random.Random) -> str:
    apply_case, separators = rng.choice(NAME_STYLES)
    words = [
        apply_case(word) for word in rng.choices(IDENTIFIER_WORDS, k=rng.randint(2, 6))
    ]
    if rng.random() < 0.2:
        words.insert(
            rng.randint(1, len(words)), str(rng.randrange(10 ** rng.randint(1, 3)))
        )
    if rng.random() < 0.2:
        acronym = "".join(rng.choices(string.ascii_uppercase, k=rng.randint(1, 3)))
        words.insert(
            rng.randint(0, len(words)), rng.choice([acronym, apply_case(acronym)])
        )
    return rng.choice(separators).join(words)


def _random_number(rng: random.Random) -> str:
    groups = (
        str(rng.randrange(10 ** rng.randint(2, 8))) for _ in range(rng.randint(2, 5))
    )
    return rng.choice(["", "-", "/", "_"]).join(groups)


def _random_separator_line(rng: random.Random) -> str:
    fill_char, separator = rng.choice(
        ["-+", "-+", "--", "__", "//", "++", "xx", "XX", "00"]
    )
    return separator.join(fill_char * rng.randrange(10) for _ in range(5))

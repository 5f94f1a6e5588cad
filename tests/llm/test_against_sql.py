"""Check corpus queries that have a SQL equivalent against DuckDB's results."""

import pytest

from dispatchlens.llm.queries import document_contamination, document_exact_duplicates
from dispatchlens.plain_sql import load_job_sql
from tests.compare import assert_matches_sql
from tests.llm.rows import EDGE_CASE_TEXTS, table

# Synthetic benchmark question.
QUESTION = "Which of these twelve made up words would a careful reader pick?"


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd-corpus")
    texts = [
        *EDGE_CASE_TEXTS,
        f"So: {QUESTION.upper()} {QUESTION}",
        QUESTION[6:],
        QUESTION[15:],
    ]
    docs = [
        *enumerate(texts),
        *enumerate(texts),
        *enumerate(texts, 5),
        (None, "one"),
        (None, "x"),
    ]
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, "two words"),
        (None, "ONE"),
        (3, None),
        (4, "?"),
    ]
    table(spark, docs, "doc_id long, text string").write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.mark.parametrize("query", [document_contamination, document_exact_duplicates])
@pytest.mark.parametrize("data", ["medium_dir", "odd_corpus_dir"])
def test_query_matches_reference_sql(request, spark, query, data):
    folder = request.getfixturevalue(data)
    assert_matches_sql(
        query(spark, folder), load_job_sql(query), folder, ["documents", "benchmark"]
    )

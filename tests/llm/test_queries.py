"""Validate the named queries on the shared tables against SQL or another independent reference implementation."""

import hashlib
import html
import re

import numpy as np
import pytest

from tallyard.llm import queries
from tallyard.llm.warc_format import sha1_base32
from tests.llm.corpora import run_sql_on_documents, words_of
from tests.support import assert_same_rows, by_key, read_source, values


@pytest.mark.parametrize(
    "query",
    [queries.substring_dedup, queries.jaccard_components, queries.quality_verdicts],
)
def test_query_matches_reference_sql(spark, small_data, query):
    assert_same_rows(
        query(spark, small_data),
        run_sql_on_documents(queries.load_cross_check_sql(query.__name__), small_data),
    )


def test_warc_round_trip_preserves_payloads(spark, small_data):
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in read_source(small_data, "pages")
    }
    actual = by_key(
        queries.warc_round_trip(spark, small_data),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert actual == {
        page_id: (len(payload), sha1_base32(payload))
        for page_id, payload in payloads.items()
    }


def test_source_mix_is_within_half_a_document_of_each_target(spark, small_data):
    rows = queries.source_mix(spark, small_data).collect()
    sizes = {
        doc["doc_id"]: len(words_of(doc["text"]))
        for doc in read_source(small_data, "documents")
    }
    targets = {row.source: row.target for row in rows}
    assert {row.doc_id: row.size for row in rows} == sizes
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)


def test_token_digests_match_reference_library(spark, small_data, library_ids):
    def build_expected_row(doc_id: int, text: str, **_) -> tuple:
        token_ids = library_ids(text)
        joined_ids = ",".join(map(str, token_ids))
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in (joined_ids, text)),
        )

    docs = read_source(small_data, "documents")
    assert_same_rows(
        queries.bpe_round_trip(spark, small_data),
        [build_expected_row(**doc) for doc in docs],
    )


def test_symbol_heavy_text_has_higher_perplexity_than_prose(spark, small_data):
    perplexity = by_key(
        queries.masked_lm_scores(spark, small_data), "doc_id", "pseudo_perplexity"
    )
    # Perplexity is unreliable for short texts, so exclude them.
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_source(small_data, "documents")
        if doc["text"].count(" ") > 50
    }
    symbol_heavy_ids = {doc_id for doc_id, text in texts.items() if "###" in text}
    prose_perplexities = [
        perplexity[doc_id]
        for doc_id, text in texts.items()
        if not re.search("[#*$%&|]", text)
    ]
    assert min(map(perplexity.get, symbol_heavy_ids)) > np.quantile(
        prose_perplexities, 0.95
    )


def test_nearest_neighbours_meet_recall_target_against_brute_force(spark, small_data):
    rows = sorted(read_source(small_data, "embeddings"), key=lambda row: row["vec_id"])
    ids = np.array([row["vec_id"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows])
    scores = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    nearest_ids = ids[np.argsort(-scores)[:, :20]]
    ground_truth = {
        (query_id, vec_id)
        for query_id, neighbour_ids in zip(ids, nearest_ids)
        if query_id % 20 == 0
        for vec_id in neighbour_ids
    }
    actual = set(
        values(queries.nearest_neighbours(spark, small_data), "query_id", "vec_id")
    )
    assert len(actual) == len(ground_truth) and len(actual & ground_truth) >= 0.9 * len(
        ground_truth
    )


def test_main_text_matches_article_content(spark, small_data):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    texts = {
        page["page_id"]: extract_article(page["html"])
        for page in read_source(small_data, "pages")
    }
    actual = by_key(queries.main_text(spark, small_data), "page_id", "text", "n_chars")
    assert actual == {page_id: (text, len(text)) for page_id, text in texts.items()}

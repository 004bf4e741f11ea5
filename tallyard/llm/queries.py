"""Named queries that run each operator with production settings on a full table in a data directory.

Each query takes `(spark, data_dir)` and returns metrics and digests in place of long texts.
A `.sql` file with the query's name in this package, where present, holds the equivalent DuckDB
query that the tests use to cross-check results.
"""

from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, sha2, size

from tallyard.llm.blocklist import fit_blocklist_rule
from tallyard.llm.jaccard import JaccardJoin
from tallyard.llm.mixing import SourceMix, cycling_weights
from tallyard.llm.neighbours import NeighbourIndex
from tallyard.llm.pseudo_likelihood import train_masked_model
from tallyard.llm.quality import (
    REPEATED_PHRASES,
    STANDARD_RULES,
    TOO_SHORT,
    Rule,
    evaluate_quality,
)
from tallyard.llm.style_tree import extract_main_text
from tallyard.llm.substrings import remove_repeated_windows
from tallyard.llm.tokens import decode_tokens, encode_texts
from tallyard.llm.warc import SalvagedArchives, write_warc
from tallyard.llm.words import normalize_whitespace
from tallyard.scratch import scratch_folder
from tallyard.sources.folders import Folder

MIX_WEIGHTS = cycling_weights(3, 1, 2)
MIX_BUDGET = 1.5


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read their metadata back with the salvage reader."""
    archive_dir = output_dir or scratch_folder(spark, "archives")
    write_warc(
        _table(spark, data_dir, "pages"),
        archive_dir,
        datetime.now(UTC),
        archive_megabytes=16,
    )
    captures_df = SalvagedArchives(spark, archive_dir, keep_payloads=False).captures()
    return captures_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, returning word counts and a digest of each remaining text."""
    deduped_df = remove_repeated_windows(
        _table(spark, data_dir, "documents"), carry=["doc_id"]
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    decisions_df = SourceMix(
        _table(spark, data_dir, "documents"), MIX_WEIGHTS, [MIX_BUDGET]
    ).decisions(MIX_BUDGET)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return decisions_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def masked_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = _table(spark, data_dir, "documents")
    return train_masked_model(docs).score(docs, carry=["doc_id"])


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find its top 20 neighbours in the full table by inner product."""
    embeddings_df = _table(spark, data_dir, "embeddings")
    return NeighbourIndex(embeddings_df).search(
        embeddings_df.filter(col("vec_id") % 20 == 0), k=20
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents using five-word shingles and a 75% Jaccard threshold."""
    return JaccardJoin(_table(spark, data_dir, "documents")).components()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded_df = encode_texts(_table(spark, data_dir, "documents"), carry=["doc_id"])
    return decode_tokens(encoded_df).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = extract_main_text(
        _table(spark, data_dir, "pages"), carry=["page_id", "url"]
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base measures, whether it is too short or repetitive, and whether it passes all rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = _table(spark, data_dir, "documents")
    evaluated_df = evaluate_quality(
        docs, quality_rules(docs, data_dir), report=measures, carry=["doc_id"]
    )
    too_short, repetitive = (
        rule.rejects(*map(col, rule.measures)) for rule in (TOO_SHORT, REPEATED_PHRASES)
    )
    return evaluated_df.select(
        "doc_id", *measures, (too_short | repetitive).alias("base_failed"), "kept"
    )


def quality_rules(docs: DataFrame, data_dir: str) -> list[Rule]:
    """Return the standard rules, plus a blocklist rule fitted on toxic documents if a `labels` table exists."""
    spark = docs.sparkSession
    if not Folder(spark, f"{data_dir}/labels.parquet").names():
        return list(STANDARD_RULES)
    return [
        *STANDARD_RULES,
        fit_blocklist_rule(docs, _table(spark, data_dir, "labels")),
    ]


def load_cross_check_sql(name: str) -> str:
    """Load the DuckDB query from the `.sql` file with the given name."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text("utf-8")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")

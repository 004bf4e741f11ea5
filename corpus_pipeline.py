"""Convert raw documents to training tokens: filter, deduplicate documents and substrings, mix and tokenize.

Each stage is a function of `(spark, docs, sf_dir)`. Its output is written as Parquet to the shared
checkpoint directory and read back as the next stage's `docs`. Every stage except the last preserves
its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tallyard.llm.jaccard import JaccardJoin
from tallyard.llm.mixing import SourceMix
from tallyard.llm.quality import filter_by_quality
from tallyard.llm.queries import MIX_BUDGET, MIX_WEIGHTS, quality_rules
from tallyard.llm.substrings import remove_repeated_windows
from tallyard.llm.tasks import store
from tallyard.llm.tokens import encode_texts


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass all quality rules. Drops null, empty and abusive texts; duplicates get the same result."""
    return filter_by_quality(docs, quality_rules(docs, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with no words or no id are kept once."""
    return JaccardJoin(docs).survivors()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and update `n_chars` for changed rows.

    Documents that lose all their words are dropped. Null or empty texts and rows with a null id pass
    through unchanged, and rows that share an id are not deduplicated against each other.
    """
    deduped_df = remove_repeated_windows(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(col("n_removed") > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    return retained_df.select(*(expr.alias(name) for name, expr in columns.items()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole rows so each source, including null, approximates its target share of words."""
    return SourceMix(docs, MIX_WEIGHTS, [MIX_BUDGET]).documents(MIX_BUDGET)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its `token_ids` and `n_tokens`. A null or empty text has no tokens."""
    encoded_df = encode_texts(docs, carry=docs.drop("text").columns)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`. An empty table produces an empty result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs

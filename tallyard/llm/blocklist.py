"""A quality rule that filters toxic text using a blocklist learned from labelled documents.

Words are lowercased and stripped of surrounding ASCII punctuation before matching. The blocklist is
learned from labels rather than read from a static file, so it covers the languages in the corpus.

A fitted rule matches stems instead: whole words and their prefixes, which pool counts across rare
variants. Its thresholds are also tuned on the labels.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from tallyard.llm.arrays import segment_counts, distinct
from tallyard.llm.quality import Rule
from tallyard.llm.shingles import shingle_sets
from tallyard.llm.tasks import (
    Batches,
    Columns,
    limit_batch_size,
    map_batches,
    store,
    with_computed_columns,
)
from tallyard.llm.words import Words
from tallyard.operators.frames import broadcast_if_small
from tallyard.scratch import materialize_with_metrics

_MIN_TOXIC_DOCUMENTS = 5
_MIN_FREQUENCY_RATIO = 20
_SHINGLE_WORDS, _SKETCH_SHINGLES = 5, 16
_PREFIX_LENGTHS = range(3, 9)
# Grid entries are (min toxic documents per stem, min blocked words per text, min percent blocked).
# Ties resolve to the earliest entry, which requires the most evidence.
_SUPPORT_THRESHOLDS = (20, 12, 8, 5, 4, 3, 2)
_PARAM_GRID = list(product(_SUPPORT_THRESHOLDS, (3, 2), (2, 1, 0.5, 0.25, 0.125, 0)))


def blocklist_rule(
    blocked_words: Iterable[str], fewest: int = 2, percent: float = 1.0
) -> Rule:
    """Build a rule that rejects a text if at least `fewest` words, and `percent` percent of all words, are blocked.

    An isolated match in a long text therefore does not cause rejection. Null and empty texts pass,
    and an empty blocklist rejects nothing.
    """
    blocklist = _normalize_words(pa.array(sorted(blocked_words), pa.large_string()))
    return _density_rule(
        lambda vocabulary: pc.is_in(vocabulary, blocklist), fewest, percent
    )


def fit_blocklist_rule(
    docs_df: DataFrame, labels_df: DataFrame, sample_size: int = 20_000
) -> Rule:
    """Fit a rule that blocks stems at least 20 times as frequent in toxic documents as in non-toxic ones.

    Within a document, a stem is counted once per distinct word that has it. A grid search selects the
    minimum stem support (toxic document count), blocked word count and blocked word density that
    minimize leave-one-out classification errors on the labelled documents.

    Labels and duplicates are handled as in `learn_blocklist`. If either class is missing, nothing is rejected.
    """
    sample_df, totals = _sample_labelled_documents(docs_df, labels_df, sample_size)
    if not totals["toxic"] or not totals["others"]:
        return blocklist_rule([])
    counts_df = map_batches(
        sample_df,
        _count_stem_occurrences,
        "stem string, support long, toxic long, others long, most long",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("support", "toxic", "others")]
    counts_df = counts_df.groupBy("stem").agg(*sum_exprs, F.max("most").alias("most"))
    is_candidate = _is_toxic_indicator(
        col("toxic"), col("others") - col("most"), totals
    )
    stems = counts_df.filter(
        is_candidate & (col("support") >= min(_SUPPORT_THRESHOLDS))
    ).toArrow()

    batch_errors_df = map_batches(
        sample_df,
        partial(_count_leave_one_out_errors, stems, totals),
        "setting long, errors long",
    )
    errors_df = batch_errors_df.groupBy("setting").agg(F.sum("errors").alias("errors"))
    min_support, min_hits, min_percent = _PARAM_GRID[
        errors_df.orderBy("errors", "setting").first().setting
    ]
    is_indicator = _is_toxic_indicator(
        stems["toxic"].to_numpy(), stems["others"].to_numpy(), totals
    )
    blocklist = (
        stems["stem"]
        .filter(is_indicator & (stems["support"].to_numpy() >= min_support))
        .combine_chunks()
    )

    def is_blocked(vocabulary: pa.Array) -> pa.Array:
        return reduce(
            pc.or_,
            (
                pc.is_in(word_stems, blocklist)
                for word_stems in _extract_stems(vocabulary)
            ),
        )

    return _density_rule(is_blocked, min_hits, min_percent)


def _density_rule(
    is_blocked: Callable[[pa.Array], pa.Array], fewest: int, percent: float
) -> Rule:
    def count_blocked_words(texts: pa.Array) -> np.ndarray:
        words = Words(texts)
        vocabulary, vocab_indices = _build_normalized_vocabulary(words)
        return segment_counts(
            is_blocked(vocabulary).to_numpy(zero_copy_only=False)[vocab_indices],
            words.offsets,
        )

    should_reject = partial(_meets_density_threshold, fewest=fewest, percent=percent)
    return Rule(
        "blocked_words",
        ("n_blocked_words", "n_words"),
        should_reject,
        {"n_blocked_words": count_blocked_words},
    )


def learn_blocklist(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_size: int = 20_000,
    max_words: int = 20_000,
) -> list[str]:
    """Return words found in at least 5 toxic documents, at 20 or more times their rate in non-toxic documents.

    `labels_df` has columns `doc_id` and `toxic` (0 or 1). Up to `sample_size` labelled ids are sampled by
    hash, and the result is limited to the top `max_words` by toxic document frequency. Exact and near
    duplicates count once; otherwise a heavily duplicated toxic text would add its benign words to the list.

    Labels with nulls or unknown ids are ignored, as are null and empty texts. An id with conflicting
    labels is treated as toxic. If either class is missing, the result is empty.
    """
    sample_df, totals = _sample_labelled_documents(docs_df, labels_df, sample_size)
    counts_df = map_batches(
        sample_df, _count_documents_by_word, "word string, toxic long, others long"
    )
    counts_df = counts_df.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("others").alias("others")
    )
    is_indicator = _is_toxic_indicator(col("toxic"), col("others"), totals)
    indicators_df = counts_df.filter(
        is_indicator & (col("toxic") >= _MIN_TOXIC_DOCUMENTS) & (col("word") != "")
    )
    return [
        row.word for row in indicators_df.orderBy(desc("toxic"), "word").take(max_words)
    ]


def _meets_density_threshold(
    hits: np.ndarray, words: np.ndarray, fewest: int, percent: float
) -> np.ndarray:
    return (hits >= fewest) & (100 * hits >= percent * words)


def _is_toxic_indicator(
    toxic_count: Column | np.ndarray, non_toxic_count: Column | np.ndarray, totals: dict
) -> Column | np.ndarray:
    # Apply add-one smoothing to the non-toxic counts so a small non-toxic sample is only weak evidence.
    return (
        toxic_count * (totals["others"] + 1)
        >= _MIN_FREQUENCY_RATIO * (non_toxic_count + 1) * totals["toxic"]
    )


def _sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, sample_size: int
) -> tuple[DataFrame, dict]:
    """Return a deduplicated sample with columns `text` and `toxic`, and its class counts (`toxic`, `others`)."""
    valid_labels_df = labels_df.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels_df = doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    sample_df = (
        docs_df.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .drop("doc_id")
    )
    sketches_df = with_computed_columns(
        sample_df, ["text"], _compute_shingle_sketches, "sketch array<long>"
    )
    sample_df = store(
        sketches_df.withColumn(
            "row", struct(xxhash64("text"), "toxic", monotonically_increasing_id())
        )
    )
    deduplicated_df, totals = materialize_with_metrics(
        _deduplicate_sample(sample_df),
        toxic=count_if("row.toxic"),
        others=count_if(~col("row.toxic")),
    )
    return (
        sample_df.join(broadcast_if_small(deduplicated_df), "row").select(
            "text", "toxic"
        ),
        totals,
    )


def _compute_shingle_sketches(texts: pa.Array) -> Columns:
    return [
        [
            shingles[:_SKETCH_SHINGLES].view(np.int64)
            for shingles in shingle_sets(texts, _SHINGLE_WORDS)
        ]
    ]


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Return the `row` key of each document that is the first occurrence of more than half its sketch's shingles."""
    shingles_df = sample_df.select(
        struct("row", size("sketch").alias("size")).alias("user"), explode("sketch")
    )
    first_occurrences_df = shingles_df.groupBy("col").agg(F.min("user").alias("first"))
    return (
        first_occurrences_df.groupBy("first")
        .count()
        .filter("2 * count > first.size")
        .select("first.row")
    )


def _count_documents_by_word(batches: Batches) -> Iterable[Columns]:
    for batch in limit_batch_size(batches):
        words = Words(batch["text"])
        vocabulary, vocab_indices = _build_normalized_vocabulary(words)
        word_ids, doc_indices = np.divmod(
            distinct(vocab_indices * len(batch) + words.owners()), len(batch)
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
        yield vocabulary, *(
            np.bincount(word_ids[mask], minlength=len(vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )


def _count_stem_occurrences(batches: Batches) -> Iterable[Columns]:
    """Yield each stem's toxic document count, occurrences per class, and maximum count in any non-toxic document."""
    for batch in limit_batch_size(batches):
        words = Words(batch["text"])
        vocabulary, vocab_indices = _build_normalized_vocabulary(words)
        word_ids, doc_indices = np.divmod(
            distinct(vocab_indices * len(batch) + words.owners()), len(batch)
        )
        for stems in map(pc.dictionary_encode, _extract_stems(vocabulary)):
            word_stem_ids = (
                stems.indices.fill_null(-1).to_numpy().astype(np.int64)[word_ids]
            )
            pairs, counts = np.unique(
                (word_stem_ids * len(batch) + doc_indices)[word_stem_ids >= 0],
                return_counts=True,
            )
            stem_ids, stem_doc_indices = np.divmod(pairs, len(batch))
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[stem_doc_indices]
            sums = [
                np.bincount(stem_ids, weights).astype(np.int64)
                for weights in (is_toxic, counts * is_toxic, counts * ~is_toxic)
            ]
            max_non_toxic_counts = np.zeros(len(stems.dictionary), np.int64)
            np.maximum.at(max_non_toxic_counts, stem_ids, counts * ~is_toxic)
            yield stems.dictionary, *sums, max_non_toxic_counts


def _count_leave_one_out_errors(
    stems: pa.Table, totals: dict, batches: Batches
) -> Iterable[Columns]:
    """Count misclassifications per grid entry, excluding each document's own words from the stem counts."""
    candidate_stems = stems["stem"].combine_chunks()
    toxic_doc_counts, toxic_counts, non_toxic_counts = (
        stems[name].to_numpy() for name in ("support", "toxic", "others")
    )
    for batch in limit_batch_size(batches):
        words, labels = Words(batch["text"]), batch["toxic"].to_numpy(
            zero_copy_only=False
        )
        vocabulary, vocab_indices = _build_normalized_vocabulary(words)
        pairs, term_counts = np.unique(
            vocab_indices * len(batch) + words.owners(), return_counts=True
        )
        word_ids, doc_indices = np.divmod(pairs, len(batch))
        support = np.zeros(len(pairs), np.int64)
        for word_stems in _extract_stems(vocabulary):
            word_stem_ids = (
                pc.index_in(word_stems, candidate_stems)
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)[word_ids]
            )
            matches = np.flatnonzero(word_stem_ids >= 0)
            stem_ids = word_stem_ids[matches]
            is_toxic = labels[doc_indices[matches]]
            _, group_ids, group_sizes = np.unique(
                stem_ids * len(batch) + doc_indices[matches],
                return_inverse=True,
                return_counts=True,
            )
            held_out = group_sizes[group_ids]
            is_indicator = _is_toxic_indicator(
                toxic_counts[stem_ids] - held_out * is_toxic,
                non_toxic_counts[stem_ids] - held_out * ~is_toxic,
                totals,
            )
            support[matches] = np.maximum(
                support[matches], is_indicator * (toxic_doc_counts[stem_ids] - is_toxic)
            )
        hits = {
            min_support: np.bincount(
                doc_indices, term_counts * (support >= min_support), len(batch)
            )
            for min_support in _SUPPORT_THRESHOLDS
        }
        predictions = np.array(
            [
                _meets_density_threshold(hits[min_support], words.counts, *thresholds)
                for min_support, *thresholds in _PARAM_GRID
            ]
        )
        yield np.arange(len(_PARAM_GRID)), (predictions != labels).sum(axis=1)


def _extract_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield whole words marked with a trailing space, then prefixes of each length; null where a word is too short."""
    vocabulary, lengths = vocabulary.cast(pa.string()), pc.utf8_length(vocabulary)
    yield pc.if_else(
        pc.greater(lengths, 0), pc.binary_join_element_wise(vocabulary, "", " "), None
    )
    for length in _PREFIX_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(vocabulary, 0, length),
            None,
        )


def _build_normalized_vocabulary(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return a batch's distinct normalized words and the vocabulary index of each word occurrence."""
    raw = (
        words.spelled(np.arange(len(words.starts)))
        .view(pa.large_string())
        .dictionary_encode()
    )
    normalized = _normalize_words(raw.dictionary).dictionary_encode()
    return (
        normalized.dictionary,
        normalized.indices.to_numpy().astype(np.int64)[raw.indices.to_numpy()],
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.ascii_trim(words, string.punctuation))

"""Score documents by masked pseudo-likelihood.

Each word is masked in turn and predicted from its left and right context. A document's score is
the sum of those log-probabilities, so text unlike the training corpus scores low for its length.

The vocabulary covers every word in the corpus, with exact counts. The network predicts either a word
from a shortlist of the most frequent words or a single rare-word class, whose probability is split by
word frequency. The rare-word counts grow with the corpus, so they stay in a table joined at scoring time.

Training uses parameter averaging and covers every word. In each step, every task trains a replica on a new
subset of its documents, and Spark averages the replicas. Only the network and its shortlist are collected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    rint,
    try_divide,
    xxhash64,
)

from tallyard.llm.arrays import lengths_to_offsets
from tallyard.llm.tasks import (
    Batches,
    Columns,
    limit_batch_size,
    group_batches_by_key,
    map_batches,
    repartition_small_input,
    store,
    with_computed_columns,
)
from tallyard.llm.window_network import RARE_BUCKETS, Adam, WindowNetwork
from tallyard.llm.words import Words
from tallyard.operators.lookups import look_up

_RARE_WORD_ID = 0
# Makes an out-of-vocabulary word less likely than any word seen in the corpus.
_UNSEEN_PSEUDOCOUNT = 0.5
# Fixed-point scale. Integer sums are order-independent, so reruns and duplicate rows get identical scores.
_UNITS_PER_NAT = 2**24
_SMALLEST_MINIBATCH = 256
_LARGEST_MINIBATCH = 8192
_WEIGHTS_PER_CHUNK = 256


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A shortlist of frequent words, its `WindowNetwork` weights, and the counts of all other words.

    The word with hash `word_hashes[i]` has id `i + 1`. `rare_words` holds the hashed `word` and `count`
    of every other word; these split the probability of id 0 in proportion to their counts. It is an
    intermediate table of the current run and is excluded from the broadcast. Words are lower-cased.
    """

    word_hashes: np.ndarray
    counts: np.ndarray
    rare_words: DataFrame | None
    context: int
    weights: np.ndarray

    def score(self, docs: DataFrame, carry: Sequence[str] | None = None) -> DataFrame:
        """Add `n_words`, `pseudo_log_likelihood` (in nats) and per-word `pseudo_perplexity`.

        `carry` lists the input columns to pass through (default: all). Text that is null or has no words
        gets log-likelihood 0 and null perplexity. Each row is scored independently on its full text,
        regardless of id. Empty input returns an empty result.
        """
        broadcast_model = self.broadcast()

        def predict(texts: pa.Array) -> Columns:
            return broadcast_model.value.predict(texts)

        # Temporarily store the rare words under an output column name to avoid colliding with input columns.
        added_schema = "n_words long, pseudo_log_likelihood double, pseudo_perplexity array<struct<word: long, uses: long>>"
        predictions_df = with_computed_columns(
            repartition_small_input(docs), ["text"], predict, added_schema, carry
        )
        carry_cols = [f"c{idx}" for idx in range(len(predictions_df.columns) - 3)]
        scores_df = predictions_df.toDF(*carry_cols, "n_words", "total", "rare")
        scores_df = store(scores_df.withColumn("row", monotonically_increasing_id()))

        gains_df = self._gains(scores_df.select("row", inline("rare")))
        log_likelihood = col("total") + coalesce("gain", lit(0.0))
        perplexity = exp(try_divide(-log_likelihood, col("n_words")))
        return (
            scores_df.join(gains_df, "row", "left")
            .select(*carry_cols, "n_words", log_likelihood, perplexity)
            .toDF(*predictions_df.columns)
        )

    def score_texts(self, texts: pa.Array) -> Columns:
        """Compute the `score` columns for a small in-memory array. Driver only, since it runs a Spark job."""
        word_counts, log_likelihoods, rare_counts = self.predict(texts)
        occurrences = pa.table(
            [rare_counts.value_parent_indices(), *rare_counts.flatten().flatten()],
            names=["row", "word", "uses"],
        )
        if len(occurrences):
            for row_idx, gain in self._gains(
                self.rare_words.sparkSession.createDataFrame(occurrences)
            ).collect():
                log_likelihoods[row_idx] += gain
        return (
            word_counts,
            log_likelihoods,
            pa.array(
                np.exp(-log_likelihoods / np.maximum(word_counts, 1)),
                mask=word_counts == 0,
            ),
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's word count, log-likelihood with rare words treated as unseen, and rare-word counts."""
        network = self.network()
        words = _tokenize_words(texts)
        hashes = words.hashes().view(np.int64)
        sequence, positions, text_indices = self._encoded(hashes, words)
        is_rare = sequence[positions] > network.edge
        log_probs = np.where(
            is_rare, np.log(_UNSEEN_PSEUDOCOUNT / self.counts[_RARE_WORD_ID]), 0
        )
        for start in range(0, len(positions), _LARGEST_MINIBATCH):
            minibatch = slice(start, start + _LARGEST_MINIBATCH)
            log_probs[minibatch] += network.log_probabilities(
                sequence, positions[minibatch]
            )
        rare_counts = _count_words_by_text(
            hashes[is_rare], text_indices[is_rare], len(texts)
        )
        return (
            words.counts,
            np.bincount(text_indices, log_probs, len(texts)),
            rare_counts,
        )

    def network(self) -> WindowNetwork:
        """Build a network with its own copy of the weights."""
        return WindowNetwork(self.counts, self.context, self.weights)

    def broadcast(self) -> Broadcast:
        """Broadcast the model without the `rare_words` DataFrame."""
        return self.rare_words.sparkSession.sparkContext.broadcast(
            replace(self, rare_words=None)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one id sequence with padding between texts, plus each word's position and text index."""
        words = _tokenize_words(texts)
        return self._encoded(words.hashes().view(np.int64), words)

    def _encoded(
        self, hashes: np.ndarray, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word_ids = (
            pc.index_in(pa.array(hashes), pa.array(self.word_hashes))
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        text_indices = words.owners()
        pad_id = len(self.counts)
        positions = np.arange(len(text_indices)) + self.context * (text_indices + 1)
        sequence = np.full(
            len(text_indices) + self.context * (len(words.counts) + 1), pad_id
        )
        sequence[positions] = np.where(
            word_ids == _RARE_WORD_ID,
            pad_id + 1 + (hashes & (RARE_BUCKETS - 1)),
            word_ids,
        )
        return sequence, positions, text_indices

    def _gains(self, occurrences_df: DataFrame) -> DataFrame:
        """Compute the log-likelihood gain per `row`, in nats, from scoring its rare words by their corpus counts."""
        joined_df = look_up(
            occurrences_df,
            self.rare_words,
            "word",
            "inner",
            row_id="row",
            key_counts=self.rare_words,
        )
        scaled_gain = rint(
            log(col("count") / _UNSEEN_PSEUDOCOUNT) * _UNITS_PER_NAT
        ).cast("long")
        return joined_df.groupBy("row").agg(
            (F.sum(col("uses") * scaled_gain) / _UNITS_PER_NAT).alias("gain")
        )


def train_masked_model(
    docs: DataFrame,
    vocabulary_size: int = 8_192,
    context: int = 2,
    steps: int = 3,
    epochs: int = 1,
    seed: int = 0,
) -> MaskedLanguageModel:
    """Train on every word in `text` for `epochs` epochs, averaging weights across tasks `steps` times per epoch.

    `vocabulary_size` is the size of the network's shortlist; all other words keep their exact counts.
    Training is deterministic for the same rows and partitioning. Null and empty texts are ignored, and
    rows are not deduplicated. A corpus with no words yields a model that treats every word as rare.
    """
    texts_df = repartition_small_input(docs.select("text"), read_from=docs)
    model = _fit_unigram_model(texts_df, vocabulary_size, context, seed)
    for step in range(epochs * steps):
        shard_df = texts_df.filter(
            pmod(xxhash64(lit(seed), "text"), steps) == step % steps
        )
        model = _train_and_average(
            shard_df.sortWithinPartitions(xxhash64(lit(-step), "text")),
            model,
            seed + step,
        )
    return model


def _tokenize_words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts))


def _count_words_by_text(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> pa.ListArray:
    """Return the distinct words in each text with their occurrence counts."""
    encoded = pa.array(hashes).dictionary_encode()
    packed_keys, counts = np.unique(
        text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [encoded.dictionary.take(packed_keys & 0xFFFFFFFF), counts], ["word", "uses"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(packed_keys >> 32, minlength=num_texts)), entries
    )


def _fit_unigram_model(
    texts_df: DataFrame, vocabulary_size: int, context: int, seed: int
) -> MaskedLanguageModel:
    def count_words(batches: Batches) -> Iterator[Columns]:
        for batch in limit_batch_size(batches):
            yield np.unique(
                _tokenize_words(batch["text"]).hashes().view(np.int64),
                return_counts=True,
            )

    partial_counts_df = map_batches(texts_df, count_words, "word long, uses long")
    vocab_df = store(
        partial_counts_df.groupBy("word").agg(F.sum("uses").alias("count"))
    )
    top_words = np.array(
        vocab_df.orderBy(desc("count"), "word").take(vocabulary_size), np.int64
    ).reshape(-1, 2)
    rare_words_df = vocab_df
    if len(top_words):
        cutoff_hash, cutoff_count = top_words[-1].tolist()
        rare_words_df = vocab_df.filter(
            (col("count") < cutoff_count)
            | ((col("count") == cutoff_count) & (col("word") > cutoff_hash))
        )
    total_words = vocab_df.agg(F.sum("count")).first()[0] or 0
    counts = np.append(
        total_words - top_words[:, 1].sum() + _UNSEEN_PSEUDOCOUNT, top_words[:, 1]
    )
    weights = WindowNetwork(counts, context, seed=seed).weights
    return MaskedLanguageModel(
        top_words[:, 0].copy(), counts, rare_words_df, context, weights
    )


def _train_and_average(
    texts_df: DataFrame, model: MaskedLanguageModel, seed: int
) -> MaskedLanguageModel:
    """Train one replica per partition and average the replicas, weighted by the number of words each processed."""
    broadcast_model = model.broadcast()

    def train_partition(batches: Batches) -> Iterator[Columns]:
        network = broadcast_model.value.network()
        rng = np.random.default_rng(seed)
        words_seen = 0
        optimiser = Adam(network.weights)
        for batch in limit_batch_size(batches):
            sequence, positions, _ = broadcast_model.value.encode(batch["text"])
            remaining = rng.permutation(positions)
            while len(remaining):
                # Increasing the minibatch size reduces gradient noise like learning rate decay, at lower cost.
                minibatch_size = min(
                    max(words_seen // 16, _SMALLEST_MINIBATCH), _LARGEST_MINIBATCH
                )
                masked_positions = remaining[:minibatch_size]
                remaining = remaining[minibatch_size:]
                optimiser.step(network.gradient(sequence, masked_positions))
                words_seen += len(masked_positions)
        if words_seen:
            offsets = np.arange(0, len(network.weights), _WEIGHTS_PER_CHUNK)
            yield offsets, np.full(len(offsets), words_seen), np.split(
                network.weights, offsets[1:]
            )

    def average_weights(batches: Batches) -> Iterator[Columns]:
        for chunk_batches in group_batches_by_key(batches, "start"):
            weighted_sum, total_words = 0, 0
            for batch in chunk_batches:
                words_seen = batch["seen"].to_numpy()
                weighted_sum += words_seen @ batch[
                    "weights"
                ].flatten().to_numpy().reshape(len(words_seen), -1)
                total_words += words_seen.sum()
            yield batch["start"][:1], [
                (weighted_sum / total_words).astype(np.float32).tobytes()
            ]

    chunks_df = map_batches(
        texts_df, train_partition, "start int, seen long, weights array<float>"
    )
    partitioned_df = chunks_df.repartition("start").sortWithinPartitions("start")
    averaged_df = map_batches(
        partitioned_df, average_weights, "start int, weights binary"
    )
    weights = b"".join(chunk.weights for chunk in sorted(averaged_df.collect()))
    broadcast_model.destroy()
    return (
        replace(model, weights=np.frombuffer(weights, np.float32)) if weights else model
    )

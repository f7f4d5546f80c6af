"""Score documents with a GRU language model trained on the full corpus.

Tokens are ASCII-lowercased words plus one end-of-text token. The most frequent words each have their
own symbol in the network. All other words share a symbol per suffix bucket and split its probability
according to their counts. This keeps the network small while covering the full vocabulary.

Training is data-parallel: in each phase, every batch of documents trains its own copy of the weights,
and the copies are averaged. Each document is assigned to one phase. Counts of common words are
broadcast to the executors, and all other words are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.functions.draws import DEFAULT_SEED, seeded_uniform
from segmentkit.llm.gru import (
    END_SYMBOL,
    SYMBOLS,
    Weights,
    initialise_weights,
    log_likelihoods,
    train,
)
from segmentkit.llm.text import document_text
from segmentkit.llm.word_arrays import (
    Words,
    to_list_array,
    lengths_to_offsets,
    iter_text_chunks,
)
from segmentkit.operators.reduction import reduce_batches
from segmentkit.sources.workspace import checkpoint

UNITS = 16
PHASES = 4
LEARNING_RATE = 0.02

COMMON_WORDS = 1 << 18
"""Maximum number of words whose counts are broadcast to the executors."""

_COMMON_WORD_BYTES = 64
_NUM_SUFFIXES = 128
_FIRST_SUFFIX_SYMBOL = SYMBOLS - _NUM_SUFFIXES


def _tokenise(chunk: pa.RecordBatch) -> Words:
    return Words.of(pc.ascii_lower(chunk["text"]))


def _encode_suffixes(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word into a suffix bucket."""
    suffixes = pc.binary_slice(words.cast(pa.binary()), -2).dictionary_encode()
    buckets = [
        int.from_bytes(suffix, "big") * 40503 % 65521 % _NUM_SUFFIXES
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(buckets, np.int64)[suffixes.indices.to_numpy()]


@dataclass(frozen=True)
class Lexicon:
    """Lookup tables that tasks use to encode words as symbols."""

    common: Broadcast
    """The common words and their counts, in descending order of count."""
    masses: np.ndarray
    """Total add-one smoothed count of the words mapped to each symbol."""

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words not in `common`."""
        (common_words, counts), encoded = (
            self.common.value,
            words.values.dictionary_encode(),
        )
        ranks = (
            pc.index_in(encoded.dictionary, common_words).fill_null(-1).to_numpy() + 1
        )
        has_own_symbol = (ranks > 0) & (ranks < _FIRST_SUFFIX_SYMBOL)
        symbols = np.where(
            has_own_symbol,
            ranks,
            _FIRST_SUFFIX_SYMBOL + _encode_suffixes(encoded.dictionary),
        ).astype(np.int16)
        word_indices = encoded.indices.to_numpy()
        return symbols[word_indices], np.pad(counts, (1, 0))[ranks][word_indices]


@dataclass(frozen=True)
class LanguageModel:
    """Network weights, the full `vocabulary` as (`word`, `count`) rows, and training corpus totals."""

    weights: Weights
    lexicon: Lexicon
    vocabulary: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def _count_words(texts: DataFrame) -> DataFrame:
    def count_chunk_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words, counts = _tokenise(chunk).values.value_counts().flatten()
            yield pa.record_batch(
                {"word": words, "ending": _encode_suffixes(words), "count": counts}
            )

    partial_counts = texts.mapInArrow(
        count_chunk_words, "word string, ending long, count long"
    )
    return checkpoint(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )


def _select_frequent_words(vocabulary: DataFrame, max_words: int) -> pa.Table:
    """Select up to `max_words` of the most frequent short words, using a count cutoff to avoid a full sort."""
    short_words = vocabulary.filter(F.octet_length("word") <= _COMMON_WORD_BYTES)
    histogram = short_words.groupBy("count").agg(F.count("*").alias("words"))
    cumulative = histogram.withColumn(
        "words", F.sum("words").over(Window.orderBy(F.desc("count")))
    )
    count_cutoff = (
        cumulative.filter(F.col("words") > max_words).agg(F.max("count")).first()[0]
        or 0
    )
    frequent_words = short_words.filter(F.col("count") > count_cutoff).toArrow()
    return frequent_words.sort_by([("count", "descending"), ("word", "ascending")])


def _train_phase(
    texts: DataFrame, lexicon: Lexicon, initial_weights: Weights, learning_rate: float
) -> Weights:
    """Train a copy of the weights on each batch and return their average, weighted by token count."""

    def train_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        chunks = map(_tokenise, iter_text_chunks([batch]))
        symbols = np.concatenate(
            [np.insert(lexicon.look_up(w)[0], w.bounds[1:], END_SYMBOL) for w in chunks]
        )
        n_tokens = np.float64(len(symbols))
        return n_tokens, *(
            param * n_tokens for param in train(initial_weights, symbols, learning_rate)
        )

    sums = reduce_batches(texts, train_batch)
    return (
        initial_weights
        if sums is None
        else Weights(*((param / sums[0]).astype(np.float32) for param in sums[1:]))
    )


def fit_language_model(
    docs: DataFrame,
    units: int = UNITS,
    phases: int = PHASES,
    common_words: int = COMMON_WORDS,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Count tokens and train for one epoch over all rows, including duplicates.

    A null text is treated as a single end token. Counts are exact. The weights also depend on batching,
    and are reproducible for the same files and settings. Empty input leaves the network untrained.
    """
    phase = F.floor(seeded_uniform("doc_id", "training phase", seed) * phases)
    texts = docs.select(phase.alias("phase"), document_text().alias("text"))
    vocabulary = _count_words(texts.select("text"))
    frequent_words = _select_frequent_words(vocabulary, common_words)

    token_counts = np.zeros(SYMBOLS, np.int64)
    distinct_counts = np.zeros(SYMBOLS, np.int64)
    token_counts[END_SYMBOL] = docs.count()
    distinct_counts[END_SYMBOL] = token_counts[END_SYMBOL] > 0
    for bucket, n_tokens, n_distinct in (
        vocabulary.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        (
            token_counts[_FIRST_SUFFIX_SYMBOL + bucket],
            distinct_counts[_FIRST_SUFFIX_SYMBOL + bucket],
        ) = (n_tokens, n_distinct)
    for symbol, word in enumerate(
        frequent_words.slice(0, _FIRST_SUFFIX_SYMBOL - 1).to_pylist(), start=1
    ):
        token_counts[[symbol, _FIRST_SUFFIX_SYMBOL + word["ending"]]] += (
            word["count"],
            -word["count"],
        )
        distinct_counts[[symbol, _FIRST_SUFFIX_SYMBOL + word["ending"]]] += 1, -1

    columns = (
        frequent_words["word"].combine_chunks().cast(pa.string()),
        frequent_words["count"].to_numpy(),
    )
    lexicon = Lexicon(
        docs.sparkSession.sparkContext.broadcast(columns),
        token_counts + distinct_counts + 1,
    )
    weights = initialise_weights(token_counts, units, seed)
    for phase_idx in range(phases):
        learning_rate = LEARNING_RATE * (1 - phase_idx / phases)
        weights = _train_phase(
            texts.filter(F.col("phase") == phase_idx).select("text"),
            lexicon,
            weights,
            learning_rate,
        )
    return LanguageModel(
        weights,
        lexicon,
        vocabulary,
        int(token_counts[END_SYMBOL]),
        int(token_counts.sum()),
        int(distinct_counts.sum()),
    )


def _score_batch(batch: pa.RecordBatch, weights: Weights, lexicon: Lexicon) -> pa.Table:
    """Compute partial scores for each text, using a count of 0 for `rare` words until they are joined later."""
    output_batches, sequences = [], []
    for chunk in iter_text_chunks([batch]):
        words = _tokenise(chunk)
        symbols, counts = lexicon.look_up(words)
        row_indices = words.text_numbers()
        log_counts = np.log10(counts + 1)
        log_shares = np.where(
            symbols >= _FIRST_SUFFIX_SYMBOL,
            log_counts - np.log10(lexicon.masses)[symbols],
            0,
        )
        columns = {
            "doc_id": chunk["doc_id"],
            "n_words": np.diff(words.bounds),
            "log_counts": np.bincount(row_indices, log_counts, chunk.num_rows).astype(
                float
            ),
            "log_shares": np.bincount(row_indices, log_shares, chunk.num_rows).astype(
                float
            ),
            "rare": to_list_array(
                words.values.filter(counts == 0),
                lengths_to_offsets(counts == 0)[words.bounds],
            ),
        }
        output_batches.append(pa.record_batch(columns))
        sequences.append(np.insert(symbols, words.bounds[1:], END_SYMBOL))
    network_scores = log_likelihoods(weights, np.concatenate(sequences)) / math.log(10)
    return pa.Table.from_batches(output_batches).append_column(
        "network", pa.array(network_scores)
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens) and two log10 probabilities.

    `score` comes from the GRU model, and `base_score` from a unigram baseline with add-one smoothing.
    An out-of-vocabulary word is treated as one extra word in its suffix bucket.

    A null or empty text is a single end token. Long texts are scored in full, carrying the hidden state
    forward. Rows are scored independently, including duplicates and rows with null ids. Other columns
    are ignored. Empty input returns an empty DataFrame.
    """
    weights, lexicon = model.weights, model.lexicon

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _score_batch(batch, weights, lexicon).to_batches()

    texts = docs.select(F.col("doc_id").cast("long"), document_text().alias("text"))
    schema = "doc_id long, n_words long, log_counts double, log_shares double, rare array<string>, network double"
    scored = checkpoint(
        texts.mapInArrow(score_batches, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_word_stats = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(model.vocabulary, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_found"),
        )
    )
    n_tokens = F.col("n_words") + 1
    rare_log_counts = F.zeroifnull("log_found")
    n_known = (
        F.col("n_words")
        - F.col("n_rare")
        + F.zeroifnull("n_found")
        + int(model.n_texts > 0)
    )
    log_counts = F.col("log_counts") + rare_log_counts + math.log10(model.n_texts + 1)
    return (
        scored.withColumn("n_rare", F.size("rare"))
        .join(rare_word_stats, "row", "left")
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            (
                log_counts
                - n_tokens * math.log10(model.n_tokens + model.n_distinct + 1)
            ).alias("base_score"),
            (F.col("network") + F.col("log_shares") + rare_log_counts).alias("score"),
        )
    )

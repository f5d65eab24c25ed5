"""A class-based n-gram language model (Brown et al. 1992), trained on and applied to a whole corpus.

A token's probability is P(class | preceding classes) * P(token | class). Texts are tokenized once into
dictionary-encoded blocks. Only the block dictionaries are joined with the vocabulary, which remains a Spark table of
any size and stores the word classes assigned by the exchange algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    mix_hash64,
)
from factorlake.llm.kernels import Columns, lists, numbers, map_partitions, map_slices
from factorlake.llm.texts import Texts
from factorlake.llm.word_classes import (
    BIGRAMS_SCHEMA,
    BOUNDARY,
    exchange_classes,
    count_sharded_bigrams,
)
from factorlake.llm.word_exchange import (
    CONTEXTS_SCHEMA,
    WORDS_PER_SHARD,
    count_sharded_contexts,
    exchange_words,
    word_keys,
)
from factorlake.session import get_shuffle_partitions
from factorlake.workspace import Workspace

# Words are never empty, so the empty string is a safe end-of-text marker.
_EOS_TOKEN = b""
_BLOCK_BYTES = 8 << 20
_BLOCK_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, sizes array<long>, tokens binary, "
    "words array<binary>, counts array<long>"
)
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class ClassModelConfig:
    """Model size and training hyperparameters.

    Training first runs ``sweeps`` exchange passes over units. A word is its own unit if it has at least ``min_count``
    occurrences and ``min_share`` of all tokens. Rare and unseen words are hashed by suffix into ``ending_units``
    buckets. Then ``word_sweeps`` passes run over individual words, however rare. In these, a move must improve the log
    likelihood by ``move_cost``, roughly the cost of encoding a class id. With 0, a word seen once overfits its context.
    """

    order: int = 3
    classes: int = 48
    sweeps: int = 3
    min_count: int = 5
    min_share: float = 2e-5
    ending_units: int = 2048
    word_sweeps: int = 1
    move_cost: float = 4.0

    def __post_init__(self) -> None:
        if self.order < 1 or self.classes < 2 or self.classes**self.order > 1 << 24:
            raise ValueError(
                "A model needs two classes, an order of 1, and at most 2^24 class n-grams."
            )
        if self.min_share < 1e-5 or not 1 <= self.ending_units <= 1 << 16:
            raise ValueError(
                "min_share must be at least 1e-5, and ending_units between 1 and 2^16."
            )


@dataclass(frozen=True)
class _UnitIndex:
    """Maps words to unit ids: the EOS token first, then frequent words, then suffix hash buckets for all others."""

    frequent: pa.Array
    endings: int

    def __len__(self) -> int:
        return len(self.frequent) + self.endings

    def of(self, words: pa.Array) -> np.ndarray:
        word_bytes = Texts.of(words)
        data = np.append(word_bytes.data, np.zeros(3, np.uint8))
        suffix = np.zeros(len(words), np.uint64)
        for from_end in (1, 2, 3):
            suffix = suffix << 8 | data[word_bytes.offsets[1:] - from_end] * (
                word_bytes.sizes >= from_end
            )
        frequent_ids = pc.index_in(words, self.frequent).fill_null(-1).to_numpy()
        return np.where(
            frequent_ids >= 0,
            frequent_ids,
            len(self.frequent) + (mix_hash64(suffix) % self.endings).view(np.int64),
        )


@dataclass(frozen=True)
class ClassModelParams:
    """The bounded-size model parameters that are sent to every task.

    ``transitions[h..., c]`` is the probability of class c given the class history h. A word seen n times has emission
    probability ``(n + 1/2) / emission_totals[c]``, which reserves mass for one more unseen word than the class has seen.
    """

    units: _UnitIndex
    unit_classes: np.ndarray
    transitions: np.ndarray
    emission_totals: np.ndarray
    train_tokens: int
    train_words: int

    def classes(self, words: pa.Array) -> np.ndarray:
        """Return the class of each word's unit, ignoring per-word reassignments. Words must be lowercase bytes."""
        return self.unit_classes[self.units.of(words)]


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``vocabulary`` has each ``word``, its training count ``n`` and, if reassigned, its ``moved_to`` class."""

    probabilities: ClassModelParams
    vocabulary: DataFrame

    def word_classes(self) -> DataFrame:
        """Return ``(word, n, word_class)`` for the whole vocabulary."""
        return _assign_word_classes(self.vocabulary, self.probabilities).select(
            "word", "n", "word_class"
        )


def _assign_word_classes(vocabulary: DataFrame, model: ClassModelParams) -> DataFrame:
    def classify(batch: pa.RecordBatch) -> Columns:
        moved_to = batch["moved_to"].fill_null(0).to_numpy()
        classes = np.where(moved_to > 0, moved_to, model.classes(batch["word"]))
        keys = word_keys(batch["word"], classes, len(model.transitions)).view(np.int64)
        return dict(
            zip(batch.column_names, batch.columns), word_class=classes, key=keys
        )

    return map_slices(
        vocabulary,
        classify,
        "word binary, n long, moved_to int, word_class int, key long",
        "word",
    )


def _tokenize(docs: pa.RecordBatch) -> Columns:
    words = Texts.of(docs["text"]).ascii_lower().words()
    dictionary = pa.concat_arrays(
        [words.vocabulary, pa.array([_EOS_TOKEN], words.vocabulary.type)]
    )
    tokens = np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
    sizes = words.counts + 1
    counts = np.bincount(
        tokens[~np.repeat(*numbers(docs, "held_out"), sizes)], minlength=len(dictionary)
    )
    block = {"doc_ids": docs["doc_id"], "held_out": docs["held_out"], "sizes": sizes}
    block |= {"words": dictionary, "counts": counts}
    return {name: lists(values, [0, len(values)]) for name, values in block.items()} | {
        "tokens": [tokens.tobytes()]
    }


class _TokenBlock:
    def __init__(self, batch: pa.RecordBatch, row: int) -> None:
        self.lists = {
            name: batch[name][row].values
            for name in batch.schema.names
            if name != "tokens"
        }
        self.tokens = np.frombuffer(batch["tokens"][row].as_buffer(), np.int32)
        self.words, self.sizes = self.lists["words"], self.lists["sizes"].to_numpy()
        self.trains = ~np.repeat(
            self.lists["held_out"].to_numpy(zero_copy_only=False), self.sizes
        )

    def looked_up(
        self, index_col: str, value_col: str, defaults: np.ndarray
    ) -> np.ndarray:
        """Update ``defaults`` in place with each dictionary word's value from the vocabulary join, and return it."""
        if self.lists.get(index_col) is not None:
            defaults[self.lists[index_col].to_numpy()] = self.lists[
                value_col
            ].to_numpy()
        return defaults

    def classes(self, model: ClassModelParams) -> np.ndarray:
        return self.looked_up("moved_slots", "moved_to", model.classes(self.words))

    def ngrams(self, classes: np.ndarray, order: int, n_classes: int) -> np.ndarray:
        """Encode the class n-gram ending at each token as one integer, left-padding texts with the boundary class."""
        positions = concat_ranges(np.zeros_like(self.sizes), self.sizes)
        return sum(
            np.roll(classes, lag) * (positions >= lag) * n_classes**lag
            for lag in range(order)
        )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenBlock]:
    return (_TokenBlock(batch, row) for batch in batches for row in range(len(batch)))


def _count_unit_bigrams(
    batches: Iterator[pa.RecordBatch], units: _UnitIndex
) -> Iterator[Columns]:
    for block in _iter_blocks(batches):
        yield count_sharded_bigrams(
            units.of(block.words)[block.tokens[block.trains]], len(units)
        )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], model: ClassModelParams, order: int
) -> Iterator[Columns]:
    counts = np.zeros(len(model.transitions) ** order, np.int64)
    for block in _iter_blocks(batches):
        ngrams = block.ngrams(
            block.classes(model)[block.tokens], order, len(model.transitions)
        )
        counts += np.bincount(ngrams[block.trains], minlength=len(counts))
    yield {"ngram": np.flatnonzero(counts), "n": counts[counts > 0]}


def _count_ngrams(
    blocks: DataFrame, model: ClassModelParams, order: int, workspace: Workspace
) -> np.ndarray:
    counts = map_partitions(
        blocks,
        partial(_count_partition_ngrams, model=model, order=order),
        "ngram long, n long",
    )
    counts = workspace.table(
        counts.groupBy("ngram").agg(F.sum("n").alias("n"))
    ).toArrow()
    ngrams = np.zeros((len(model.transitions),) * order)
    ngrams.put(counts["ngram"].to_numpy(), counts["n"].to_numpy())
    return ngrams


def _extract_word_contexts(
    batches: Iterator[pa.RecordBatch], model: ClassModelParams, n_shards: int
) -> Iterator[Columns]:
    for block in _iter_blocks(batches):
        tokens = block.tokens[block.trains]
        yield count_sharded_contexts(
            block.words, block.classes(model), tokens, len(model.transitions), n_shards
        )


def _lookup_block_vocabulary(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join block dictionaries with the vocabulary, collecting word counts and class reassignments per ``block``."""
    entries = blocks.select("block", F.posexplode("words").alias("slot", "word")).join(
        vocabulary, "word"
    )
    moved_slot = F.when(F.isnotnull("moved_to"), F.col("slot"))
    lookup_columns = {
        "slots": "slot",
        "totals": "n",
        "moved_slots": moved_slot,
        "moved_to": "moved_to",
    }
    by_block = entries.repartition("block").groupBy("block")
    return by_block.agg(
        *(F.collect_list(column).alias(name) for name, column in lookup_columns.items())
    )


def witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed probabilities of the last axis given the others.

    Histories with more distinct successors give more weight to the lower-order distribution.
    """
    lower_order = (
        witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    n_successors = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_successors * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_successors
    )


def _score_partition(
    batches: Iterator[pa.RecordBatch], model: ClassModelParams
) -> Iterator[Columns]:
    log_transitions = np.log10(model.transitions).ravel()
    for block in _iter_blocks(batches):
        counts = block.looked_up("slots", "totals", np.zeros(len(block.words)))
        classes = block.classes(model)
        ngrams = block.ngrams(
            classes[block.tokens], model.transitions.ndim, len(model.transitions)
        )
        log_emissions = np.log10((counts + 0.5) / model.emission_totals[classes])
        log_unigrams = np.log10(
            (counts + 1) / (model.train_tokens + model.train_words + 1)
        )
        starts = sizes_to_offsets(block.sizes)[:-1]
        yield {
            "doc_id": block.lists["doc_ids"],
            "held_out": block.lists["held_out"],
            "n_tokens": block.sizes,
            "n_known": np.bincount(
                sizes_to_parent_indices(block.sizes)[counts[block.tokens] > 0],
                minlength=len(starts),
            ),
            "train_tokens": np.full(len(starts), model.train_tokens),
            "base_score": np.add.reduceat(log_unigrams[block.tokens], starts),
            "score": np.add.reduceat(
                log_transitions[ngrams] + log_emissions[block.tokens], starts
            ),
        }


def tokenize_corpus(docs: DataFrame, held_out: Column | bool = False) -> DataFrame:
    """Materialize ``doc_id`` and ``text`` as token blocks. :func:`fit_class_model` skips the ``held_out`` rows.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an EOS token. A null text is treated as
    empty, and a null ``held_out`` as false. Duplicate rows are kept, and other columns are ignored.
    """
    is_held_out = F.coalesce(F.lit(held_out), F.lit(False)).alias("held_out")
    rows = docs.select(F.col("doc_id").cast("long"), "text", is_held_out)
    blocks = map_slices(rows, _tokenize, _BLOCK_SCHEMA, "text", _BLOCK_BYTES)
    return Workspace(docs.sparkSession).result(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )


def _cluster_units(
    blocks: DataFrame,
    vocabulary: DataFrame,
    config: ClassModelConfig,
    workspace: Workspace,
) -> ClassModelParams:
    """Cluster units into classes and return initial model parameters with uniform probabilities."""
    n_tokens, n_words = vocabulary.agg(F.zeroifnull(F.sum("n")), F.count("*")).first()
    min_count = max(config.min_count, config.min_share * n_tokens)
    frequent = vocabulary.filter((F.col("n") >= min_count) & (F.length("word") > 0))
    frequent = (
        frequent.toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])["word"]
        .to_pylist()
    )
    units = _UnitIndex(
        pa.array([_EOS_TOKEN, *frequent], pa.binary()), config.ending_units
    )
    bigrams = map_partitions(
        blocks, partial(_count_unit_bigrams, units=units), BIGRAMS_SCHEMA
    )
    classes = exchange_classes(
        bigrams, len(units), config.classes, config.sweeps, workspace
    )
    uniform = witten_bell(np.zeros(config.classes))
    return ClassModelParams(
        units, classes, uniform, np.full(config.classes, 0.5), n_tokens, n_words
    )


def _reassign_word_classes(
    blocks: DataFrame, model: ClassModel, config: ClassModelConfig, workspace: Workspace
) -> DataFrame:
    """Run one exchange pass, considering each word's highest-likelihood move, and return the updated vocabulary."""
    params = model.probabilities
    n_partitions = get_shuffle_partitions(blocks.sparkSession)
    n_shards = max(params.train_words // WORDS_PER_SHARD, 4 * n_partitions)
    contexts = map_partitions(
        blocks,
        partial(_extract_word_contexts, model=params, n_shards=n_shards),
        CONTEXTS_SCHEMA,
    )
    exchange = partial(
        exchange_words,
        bigrams=_count_ngrams(blocks, params, 2, workspace),
        move_cost=config.move_cost,
    )
    shards = contexts.repartition(n_partitions, "shard").sortWithinPartitions("shard")
    moves = workspace.table(map_partitions(shards, exchange, "key long, target int"))
    with_moves = _assign_word_classes(model.vocabulary, params).join(
        moves, "key", "left"
    )
    return workspace.table(
        with_moves.select(
            "word", "n", F.coalesce("target", "moved_to").alias("moved_to")
        )
    )


def fit_class_model(
    corpus: DataFrame, config: ClassModelConfig = ClassModelConfig()
) -> ClassModel:
    """Fit a model on all training tokens of a tokenized corpus. If there are none, the model is uniform."""
    entries = corpus.select(F.inline(F.arrays_zip("words", "counts"))).filter(
        "counts > 0"
    )
    word_counts = entries.groupBy(F.col("words").alias("word")).agg(
        F.sum("counts").alias("n")
    )
    blocks_with_id = corpus.select("block", "held_out", "sizes", "tokens", "words")
    blocks = blocks_with_id.drop("block")
    with Workspace(corpus.sparkSession) as workspace:
        vocabulary = workspace.table(
            word_counts.withColumn("moved_to", F.lit(None).cast("int"))
        )
        initial_params = _cluster_units(blocks, vocabulary, config, workspace)
        for _ in range(config.word_sweeps):
            vocabulary = _reassign_word_classes(
                blocks, ClassModel(initial_params, vocabulary), config, workspace
            )
            block_moves = workspace.table(
                _lookup_block_vocabulary(
                    blocks_with_id,
                    workspace.table(vocabulary.dropna(subset="moved_to")),
                )
            )
            blocks = blocks_with_id.join(block_moves, "block", "left").drop("block")
        transitions = witten_bell(
            _count_ngrams(blocks, initial_params, config.order, workspace)
        )
        vocabulary = workspace.result(vocabulary)

    emission_totals = initial_params.emission_totals.copy()
    by_class = (
        _assign_word_classes(vocabulary, initial_params)
        .groupBy("word_class")
        .agg(F.sum("n"), F.count("*"))
    )
    for class_id, n_tokens, n_words in by_class.collect():
        emission_totals[class_id] += n_tokens + n_words * (
            class_id != initial_params.unit_classes[BOUNDARY]
        )
    return ClassModel(
        replace(
            initial_params, transitions=transitions, emission_totals=emission_totals
        ),
        vocabulary,
    )


def score_corpus(corpus: DataFrame, model: ClassModel) -> DataFrame:
    """Score a tokenized corpus, which need not be the training corpus. Return one row per document.

    * ``doc_id``, ``held_out``: passed through from the input.
    * ``n_tokens``, ``n_known``: the token count, including EOS, and the number of in-vocabulary tokens.
    * ``train_tokens``: the total number of training tokens.
    * ``base_score``: the log10 probability under an add-one smoothed unigram baseline.
    * ``score``, ``perplexity``: the log10 probability under the model, and the per-token perplexity.
    """
    block_vocabulary = Workspace(corpus.sparkSession).result(
        _lookup_block_vocabulary(corpus, model.vocabulary)
    )
    blocks = corpus.drop("counts").join(block_vocabulary, "block", "left").drop("block")
    scores = map_partitions(
        blocks, partial(_score_partition, model=model.probabilities), _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(F.lit(10), -F.col("score") / F.col("n_tokens"))
    )

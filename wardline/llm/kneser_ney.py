"""Two interpolated Kneser-Ney bigram models, one per class, that back off to shared counts.

    P(token | context) = max(count - D2, 0) / context total + backoff(context) * P(token)
    P(token)           = (max(continuations - D1, 0) + discounted continuations * shared(token)) / all continuations

A token's continuations are what the discount took from the bigrams that end in it, which for a discount up to 1 is
in proportion to the number of its contexts. The shared distribution is, likewise, what the token discount took from
both classes. An expression that is rare in a class thus gets its probability from counts that the classes share.

Counts within the discount leave no entry of their own, so the tables are far smaller than the counts, with nothing
pruned. All tokens without an entry are one unknown token.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftrightunsigned,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from wardline.llm.arrays import (
    HashPowers,
    SpanHashes,
    to_code_points,
    iter_decoded_texts,
    concat_ranges,
    run_start_mask,
    iter_batch_slices,
)
from wardline.operators.joins import lookup_join
from wardline.operators.staging import checkpoint, measure_materialised

CLASSES = ("ordinary", "toxic")
BIGRAM_DISCOUNT = 4.0
TOKEN_DISCOUNT = 2.0
MAX_BROADCAST_ENTRIES = 4_000_000
SHARD_BYTES = 8 << 20

_BIGRAM, _CONTEXT, _TOKEN, _TOTAL = range(4)
_TOKEN_BITS = 32
_TOKEN_MASK = 2**_TOKEN_BITS - 1
_SUBWORD_LENGTH = 5
_FOLDED_CHARACTERS = 0x10000
_BYTES_AT_ONCE = 4 << 20
# Enough text to make up for the cost of a NumPy call, and little enough for its arrays to stay in the CPU's cache.
_BYTES_CUT_AT_ONCE = 128 << 10
_BYTES_PER_TEXT = 128
# Numbering tokens starts with room for so many, and grows. Room for every repeat would not fit in the CPU's cache.
_INITIAL_VOCABULARY = 1 << 16
_COUNTS_SCHEMA = "level byte, key long, ordinary double, toxic double"
_LIKELIHOODS_SCHEMA = "ordinary double, toxic double, length long"
_LOOKUP_KEYS_SCHEMA = "shard long, level byte, key long"
_SCORED_SCHEMA = f"digest binary, likelihoods struct<{_LIKELIHOODS_SCHEMA}>"


class _Keys(NamedTuple):
    """What a bigram is looked up by at each level. This works on arrays and on columns."""

    bigram: np.ndarray | Column
    context: np.ndarray | Column
    token: np.ndarray | Column

    @classmethod
    def of(cls, bigram: np.ndarray | Column) -> "_Keys":
        if isinstance(bigram, np.ndarray):
            return cls(
                bigram, bigram >> _TOKEN_BITS & _TOKEN_MASK, bigram & _TOKEN_MASK
            )
        return cls(
            bigram,
            shiftrightunsigned(bigram, _TOKEN_BITS),
            bigram.bitwiseAND(_TOKEN_MASK),
        )


class _Bigrams(NamedTuple):
    """Distinct bigrams: each level's distinct ``keys``, and which ``context`` and ``token`` of these each one has."""

    keys: _Keys
    context: np.ndarray
    token: np.ndarray


@dataclass(frozen=True)
class ClassModels:
    """Both models, as rows of ``level``, ``key`` and a value per class.

    The value is a bigram's own share of its context, a context's backoff weight, or a token's probability.
    """

    entries: DataFrame
    unknown: tuple[float, float]
    """The probability of the unknown token in each class."""

    def scorer(
        self,
        toxic_share: float = 1.0,
        max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
        shard_bytes: int = SHARD_BYTES,
    ) -> Callable[[DataFrame], DataFrame]:
        """A function that adds the struct ``likelihoods`` to rows whose ``text`` is not null.

        The struct has the log-likelihood under each class and the ``length`` in distinct bigrams. A toxic text is
        taken to draw ``toxic_share`` of its tokens from the toxic model and the others from the ordinary one.
        Models within the limit, at 16 bytes an entry, are broadcast. Larger ones are joined to the keys of
        about ``shard_bytes`` of text at a time, with the same result.
        """
        if self.entries.count() > max_broadcast_entries:
            return lambda rows: self._with_joined_likelihoods(
                rows, toxic_share, shard_bytes
            )
        likelihoods = self._broadcast_likelihoods(toxic_share)
        return lambda rows: rows.withColumn("likelihoods", likelihoods("text"))

    def _fallbacks(self) -> _Keys:
        """The values of a key without an entry."""
        return _Keys(np.zeros(2), np.ones(2), np.array(self.unknown))

    def _broadcast_likelihoods(self, toxic_share: float) -> Callable[[str], Column]:
        fallbacks = self._fallbacks()
        shared = self.entries.sparkSession.sparkContext.broadcast(
            _build_level_tables(self.entries.toArrow())
        )

        @arrow_udf(_LIKELIHOODS_SCHEMA)
        def likelihoods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            reader = BigramTokenizer()
            return (
                _compute_likelihoods(
                    reader, texts, shared.value, fallbacks, toxic_share
                )
                for texts in batches
            )

        return likelihoods

    def _with_joined_likelihoods(
        self, rows: DataFrame, toxic_share: float, shard_bytes: int
    ) -> DataFrame:
        """Deal the distinct texts into shards, and bring each shard the part of the models that it needs.

        A shard asks for a key once, however often it meets it, so neither frequent words nor copies make hot keys.
        """
        fallbacks = self._fallbacks()

        def score(texts: pa.Table, entries: pa.Table) -> pa.Table:
            tables = _build_level_tables(entries)
            scored = _compute_likelihoods(
                BigramTokenizer(),
                texts["text"].combine_chunks(),
                tables,
                fallbacks,
                toxic_share,
            )
            return pa.table(
                {"digest": texts["digest"].combine_chunks(), "likelihoods": scored}
            )

        (size,) = rows.agg(
            F.sum(octet_length("text")) + F.count("*") * _BYTES_PER_TEXT
        ).first()
        shard = pmod(xxhash64("text"), (size or 0) // shard_bytes + 1).alias("shard")
        digest = unhex(sha2("text", 256)).alias("digest")
        shards = (
            rows.select("text")
            .distinct()
            .select(shard, digest, "text")
            .groupBy("shard")
        )
        fetched = shards.applyInArrow(_get_lookup_keys, _LOOKUP_KEYS_SCHEMA).join(
            self.entries, ["level", "key"]
        )
        totals = shards.cogroup(fetched.groupBy("shard")).applyInArrow(
            score, _SCORED_SCHEMA
        )
        return lookup_join(rows.select("*", digest), totals, ["digest"], "inner").drop(
            "digest"
        )


def fit_class_models(
    examples: DataFrame,
    bigram_discount: float = BIGRAM_DISCOUNT,
    token_discount: float = TOKEN_DISCOUNT,
) -> ClassModels:
    """Count all rows of ``text``, ``label`` (1 for toxic) and ``weight``, and derive both models from the counts."""
    if min(bigram_discount, token_discount) <= 0:
        raise ValueError("Discounts must be positive")
    level = col("level")
    keys = _Keys.of(col("key"))
    per_block = examples.select("text", "label", "weight").mapInArrow(
        _count, _COUNTS_SCHEMA
    )
    summed = per_block.groupBy("level", "key").agg(*_per_class(F.sum))
    least = when(level == _TOTAL, 0).when(
        level == _TOKEN, min(bigram_discount, token_discount)
    )
    counts = checkpoint(
        summed.where(greatest(*CLASSES) > least.otherwise(bigram_discount))
    )
    own_counts = _per_class(lambda name: _apply_discount(name, bigram_discount), "own_")
    bigrams = counts.where(level == _BIGRAM).select("key", *own_counts)

    def remainders(at: int, key: Column) -> DataFrame:
        """A level's totals, and what is ``left`` of them once the bigrams have kept their own counts."""
        own = bigrams.groupBy(key.alias("key")).agg(
            *_per_class(lambda name: F.sum(f"own_{name}"), "own_")
        )
        left = _per_class(
            lambda name: _apply_discount(name, coalesce(f"own_{name}", lit(0))), "left_"
        )
        return (
            counts.where(level == at)
            .join(own, "key", "left")
            .select("key", *CLASSES, *left)
        )

    contexts = checkpoint(remainders(_CONTEXT, keys.context))
    by_context = measure_materialised(contexts.withColumnRenamed("key", "context"))
    in_context = lookup_join(
        bigrams.withColumn("context", keys.context), by_context, ["context"], "inner"
    )
    shares = _per_class(lambda name: coalesce(try_divide(f"own_{name}", name), lit(0)))
    backoffs = _per_class(
        lambda name: coalesce(try_divide(f"left_{name}", name), lit(1))
    )
    continuations = tuple(
        counts.agg(
            *_per_class(lambda name: _discounted_total(name, bigram_discount))
        ).first()
    )
    tokens, unknown = _token_probabilities(
        checkpoint(remainders(_TOKEN, keys.token)), continuations, token_discount
    )
    tables = [
        table.select(
            lit(at).alias("level"),
            "key",
            *_per_class(lambda name: col(name).cast("float")),
        )
        for at, table in enumerate(
            [
                in_context.select("key", *shares),
                contexts.select("key", *backoffs),
                tokens,
            ]
        )
    ]
    return ClassModels(
        checkpoint(reduce(lambda rows, more: rows.union(more), tables)), unknown
    )


def _discounted_total(name: str, discount: float) -> Column:
    """An aggregate over the counts: what is left of a class's total once its bigrams have kept their own."""
    level = col("level")
    terms = when(level == _TOTAL, col(name)).when(
        level == _BIGRAM, -_apply_discount(name, discount)
    )
    return greatest(F.sum(terms), lit(0.0))


def _token_probabilities(
    tokens: DataFrame, continuations: tuple[float, float], discount: float
) -> tuple[DataFrame, tuple[float, float]]:
    """Each token's probability per class, and the unknown token's. One added count keeps all of them positive."""
    shared = sum(F.least(f"left_{name}", lit(discount)) for name in CLASSES)
    sums = tokens.agg(
        F.sum(shared),
        *_per_class(lambda name: F.sum(_apply_discount(f"left_{name}", discount))),
    ).first()
    known, *own = (value or 0.0 for value in sums)
    totals = {name: total + 1 for name, total in zip(CLASSES, continuations)}
    discounted = {name: totals[name] - kept for name, kept in zip(CLASSES, own)}
    pool = sum(discounted.values())
    probabilities = _per_class(
        lambda name: (
            _apply_discount(f"left_{name}", discount)
            + shared * (discounted[name] / pool)
        )
        / totals[name]
    )
    unknown = tuple(
        discounted[name] / totals[name] * (1 - known / pool) for name in CLASSES
    )
    return tokens.select("key", *probabilities), unknown


def _per_class(value: Callable[[str], Column], prefix: str = "") -> list[Column]:
    return [value(name).alias(prefix + name) for name in CLASSES]


def _apply_discount(count: str, discount: Column | float) -> Column:
    return greatest(col(count) - discount, lit(0.0))


def _interpolate(values: list, toxic_share: float) -> tuple:
    """The probability of bigrams in each class, from their values per level and class."""
    ordinary, toxic = (
        own_share + backoff * token for own_share, backoff, token in zip(*values)
    )
    return ordinary, toxic_share * toxic + (1 - toxic_share) * ordinary


class BigramTokenizer:
    """Cuts texts into tokens: lower-cased runs of letters and digits, in pieces of five characters.

    The pieces let the inflections and compounds of a word share its evidence. Tokens are 32-bit hashes, and 0 stands
    for the start and the end of a text. A bigram counts once per text, so that a chant says no more than its words.
    """

    def __init__(self):
        characters = map(chr, range(_FOLDED_CHARACTERS))
        folded = [
            ord(sign.lower()[0]) if unicodedata.category(sign)[0] in "LMN" else 0
            for sign in characters
        ]
        self._folded = np.array(folded, np.uint32)
        self._powers = HashPowers(_BYTES_CUT_AT_ONCE)

    def bigrams(
        self, *texts: str, by_level: bool = False
    ) -> np.ndarray | tuple[_Bigrams, np.ndarray, np.ndarray]:
        """The texts' distinct bigrams in order, with the context in the high half. A text always has at least one.

        ``by_level`` gives them with their contexts and tokens, followed by each occurrence's text and bigram.
        """
        contexts, tokens, pairs, owners = self._block(texts)
        is_new = run_start_mask(pairs)
        context, token = np.divmod(pairs.compress(is_new), len(tokens))
        keys = _Keys(
            contexts.take(context) | tokens.take(token),
            _Keys.of(contexts).context,
            tokens,
        )
        return (
            (_Bigrams(keys, context, token), owners, np.cumsum(is_new) - 1)
            if by_level
            else keys.bigram
        )

    def blocks(self, texts: pa.Array, by_level: bool = False) -> Iterator[tuple]:
        """For a few megabytes of rows at a time: their distinct ``bigrams``, and each occurrence's row and bigram."""

        def read(rows: slice) -> tuple:
            distinct, owners, which = self.bigrams(
                *iter_decoded_texts(texts[rows]), by_level=True
            )
            return rows, distinct if by_level else distinct.keys.bigram, owners, which

        return map(
            read,
            iter_batch_slices(pc.binary_length(texts).to_numpy() + 1, _BYTES_AT_ONCE),
        )

    def _block(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The contexts and the tokens in order, and each occurrence's place in the grid of these two, and its text.

        With the texts as a third axis, one sort brings together a text's repeats and the texts that share a bigram.
        """
        groups = iter_batch_slices(
            np.array([len(text) + 1 for text in texts]), _BYTES_CUT_AT_ONCE
        )
        tokens, counts = map(
            np.concatenate, zip(*[self._tokens(texts[rows]) for rows in groups])
        )
        tokens, numbers = _merged(tokens)
        contexts, as_context = _merged(tokens << _TOKEN_BITS)
        # The 0 that starts a text also ends the one before it, and the first of them ends the last text.
        cells = np.ravel_multi_index(
            (
                as_context.take(numbers),
                np.roll(numbers, -1),
                np.repeat(np.arange(len(texts)), counts),
            ),
            (len(contexts), len(tokens), len(texts)),
        )
        cells.sort()
        return contexts, tokens, *np.divmod(cells[run_start_mask(cells)], len(texts))

    def _tokens(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's tokens in turn, after a 0, and how many these are with that 0."""
        symbols = self._folded.take(to_code_points(" ".join(texts)), mode="clip")
        word_starts, word_ends = (
            np.flatnonzero(np.diff(symbols > 0, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        pieces = (word_ends - word_starts - 1) // _SUBWORD_LENGTH + 1
        numbers = concat_ranges(np.zeros_like(pieces), pieces)
        starts = np.repeat(word_starts, pieces) + numbers * _SUBWORD_LENGTH
        ends = np.minimum(starts + _SUBWORD_LENGTH, np.repeat(word_ends, pieces))
        hashes = SpanHashes(symbols, self._powers).of(starts, ends, starts)
        tokens = (hashes >> _TOKEN_BITS).astype(np.int64) ^ (numbers > 0)
        firsts = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        return np.insert(tokens, firsts[:-1], 0), np.diff(firsts) + 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted counts per class of each block's bigrams, contexts and tokens, and their total."""
    reader = BigramTokenizer()
    for batch in batches:
        weights = batch["weight"].to_numpy() * (
            batch["label"].to_numpy() == np.arange(len(CLASSES))[:, None]
        )
        for rows, distinct, owners, which in reader.blocks(
            batch["text"], by_level=True
        ):
            yield from _count_by_level(
                distinct,
                [np.bincount(which, weight[rows][owners]) for weight in weights],
            )
            # Otherwise these would still be held while the next block is read.
            del distinct, owners, which


def _count_by_level(
    distinct: _Bigrams, counts: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """The bigrams' counts per class, and their sums by context, by token and in all."""
    groups = {
        _CONTEXT: distinct.context,
        _TOKEN: distinct.token,
        _TOTAL: np.zeros_like(distinct.token),
    }
    for level, keys in enumerate([*distinct.keys, np.zeros(1, np.int64)]):
        sums = (
            counts
            if level == _BIGRAM
            else [np.bincount(groups[level], count) for count in counts]
        )
        yield pa.record_batch(
            [np.full(len(keys), level, np.int8), keys, *sums],
            ["level", "key", *CLASSES],
        )


def _merged(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and which of them each key is."""
    which, distinct = pd.factorize(keys, sort=True, size_hint=_INITIAL_VOCABULARY)
    return distinct, which


def _get_lookup_keys(shard: pa.Table) -> pa.Table:
    """Every key that the shard's texts look up, once."""
    blocks = BigramTokenizer().blocks(shard["text"].combine_chunks())
    ordered = map(
        np.sort, _Keys.of(np.concatenate([distinct for _, distinct, _, _ in blocks]))
    )
    keys = [level[run_start_mask(level)] for level in ordered]
    levels = np.repeat(np.arange(len(keys), dtype=np.int8), list(map(len, keys)))
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(levels)),
            "level": levels,
            "key": np.concatenate(keys),
        }
    )


def _build_level_tables(entries: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each level's keys in order, with their values per class."""
    tables = [
        entries.filter(pc.equal(entries["level"], at)).sort_by("key")
        for at in (_BIGRAM, _CONTEXT, _TOKEN)
    ]
    return [
        (table["key"].to_numpy(), np.stack([table[name] for name in CLASSES], axis=1))
        for table in tables
    ]


def _compute_likelihoods(
    reader: BigramTokenizer,
    texts: pa.Array,
    tables: list,
    fallbacks: _Keys,
    toxic_share: float,
) -> pa.Array:
    blocks = reader.blocks(texts, by_level=True)
    return pa.concat_arrays(
        [_score_block(*block, tables, fallbacks, toxic_share) for _, *block in blocks]
    )


def _score_block(
    distinct: _Bigrams,
    owners: np.ndarray,
    which: np.ndarray,
    tables: list,
    fallbacks: _Keys,
    toxic_share: float,
) -> pa.StructArray:
    shares, backoffs, tokens = (
        _look_up_values(wanted, *table, fallback).T
        for wanted, table, fallback in zip(distinct.keys, tables, fallbacks)
    )
    values = [
        shares,
        (row.take(distinct.context) for row in backoffs),
        (row.take(distinct.token) for row in tokens),
    ]
    sums = [
        np.bincount(owners, np.log(chance)[which])
        for chance in _interpolate(values, toxic_share)
    ]
    return pa.StructArray.from_arrays(
        [*sums, np.bincount(owners)], [*CLASSES, "length"]
    )


def _look_up_values(
    wanted: np.ndarray, keys: np.ndarray, values: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    """The values per class of the wanted keys, from a level's ordered table or else the fallback."""
    result = np.tile(fallback, (len(wanted), 1))
    if len(keys):
        at = np.searchsorted(keys, wanted)
        found = np.flatnonzero(keys.take(at, mode="clip") == wanted)
        result[found] = values.take(at[found], axis=0)
    return result

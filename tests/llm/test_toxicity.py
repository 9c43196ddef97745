"""Tests for the Kneser-Ney models against a reference implementation, and for the classifier on held-out rows."""

import math
import random
import re
from collections import Counter
from itertools import pairwise
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wardline.llm import arrays, kneser_ney, queries
from wardline.llm.kneser_ney import BigramTokenizer, fit_class_models
from wardline.llm.tables import LABELS
from wardline.llm.toxicity import fit_toxicity

# Synthetic toxic words for testing.
TOXIC_WORDS = ["grumbix", "Snorfle", "blätherk"]


def example(doc_id):
    """Generate a ``(doc_id, text)`` row. Every fourth document contains toxic words."""
    rng = random.Random(doc_id)
    toxic_words = [rng.choice(TOXIC_WORDS) if doc_id % 4 == 0 else "" for _ in range(3)]
    return doc_id, " ".join(f"{generate_text(rng, 25)} {word}" for word in toxic_words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def extract_bigrams(text):
    return set(zip(["", *text.split()], [*text.split(), ""]))


def fit_reference_models(rows, discount):
    """Fit a bigram model per class and return a conditional probability function and the shared vocabulary."""
    counts = [
        Counter(
            bigram
            for text, row_label in rows
            if row_label == label
            for bigram in extract_bigrams(text)
        )
        for label in (0, 1)
    ]
    continuations = [Counter(word for _, word in bigrams) for bigrams in counts]
    vocabulary = set().union(*continuations)
    backoff_mass = [
        discount / 2 * len(class_words) + 1 for class_words in continuations
    ]
    shared_counts = {
        word: discount / 2 * sum(word in class_words for class_words in continuations)
        for word in vocabulary
    }

    def probability(label, context, word):
        discounted_unigram = max(
            discount * continuations[label][word] - discount / 2, 0
        )
        unigram_prob = (
            discounted_unigram
            + backoff_mass[label] * shared_counts.get(word, 2) / sum(backoff_mass)
        ) / (discount * len(counts[label]) + 1)
        successor_counts = [
            count
            for (previous_word, _), count in counts[label].items()
            if previous_word == context
        ]
        discounted_bigram = max(counts[label][context, word] - discount, 0)
        return (
            (discounted_bigram + discount * len(successor_counts) * unigram_prob)
            / sum(successor_counts)
            if successor_counts
            else unigram_prob
        )

    return probability, vocabulary


def plain_bigrams(text):
    """Return the distinct bigram keys, hashing one character at a time. Assumes ASCII letters and digits."""

    def hash_token(word, start):
        terms = [
            (ord(char) + 1) * 0x9E3779B97F4A7C15**position
            for position, char in enumerate(word[start : start + 5], 1)
        ]
        return (sum(terms) % 2**64 >> 32) ^ (start > 0)

    tokens = [
        hash_token(word, start)
        for word in re.findall("[a-z0-9]+", text.lower())
        for start in range(0, len(word), 5)
    ]
    return sorted(
        {
            ((first << 32 | second) + 2**63) % 2**64 - 2**63
            for first, second in pairwise([0, *tokens, 0])
        }
    )


def test_tokens_ignore_case_and_punctuation_and_share_stems():
    bigrams = BigramTokenizer().bigrams
    assert bigrams("Ça va, ça VA!! ça va").tolist() == bigrams("ça va ça va").tolist()
    assert len(set(bigrams("grumbix")) & set(bigrams("grumbling"))) == 1
    assert bigrams("").tolist() == bigrams(" ?! ").tolist() == [0]


@pytest.mark.parametrize("bytes_cut_at_once", [1, 40, 100_000])
def test_bigrams_are_independent_of_other_texts_in_batch(
    monkeypatch, bytes_cut_at_once
):
    monkeypatch.setattr(kneser_ney, "_BYTES_CUT_AT_ONCE", bytes_cut_at_once)
    # Deliberately invalid UTF-8: the two fragments would form a valid letter if the texts were concatenated.
    invalid_utf8 = [b"ab\xc3", b"\xa4cd"]
    valid_texts = [
        "",
        "",
        "one",
        "one",
        " ?! ",
        "Grumbixes 1234567890",
        "a\0b \U0001f600 c",
        "to and fro " * 50,
        "x",
        "",
    ]
    texts = [*map(str.encode, valid_texts), *invalid_utf8]
    ((_, distinct, row_indices, bigram_indices),) = BigramTokenizer().blocks(
        pa.array(texts)
    )
    actual = [
        distinct[bigram_indices[row_indices == row]].tolist()
        for row in range(len(texts))
    ]
    assert actual == [plain_bigrams(text.decode(errors="replace")) for text in texts]


def test_short_texts_are_hashed_in_one_batch_with_cached_powers(monkeypatch):
    tokenizer = BigramTokenizer()
    span_hashes_spy = mock.Mock(wraps=arrays.SpanHashes)
    monkeypatch.setattr(kneser_ney, "SpanHashes", span_hashes_spy)
    monkeypatch.setattr(
        arrays, "HashPowers", lambda _: pytest.fail("The powers were computed again")
    )
    list(tokenizer.blocks(pa.array([example(doc_id)[1] for doc_id in range(100)])))
    assert span_hashes_spy.call_count == 1


@pytest.mark.parametrize("bytes_at_once", [1, 2000, 4 << 20])
def test_blocks_dictionary_encode_contexts_and_tokens(monkeypatch, bytes_at_once):
    monkeypatch.setattr(kneser_ney, "_BYTES_AT_ONCE", bytes_at_once)
    rng = random.Random(3)
    numeric_texts = [
        " ".join(str(rng.randrange(30) ** 5) for _ in range(60)) for _ in range(20)
    ]
    texts = ["", *numeric_texts, numeric_texts[-1], " ?! ", "to and fro " * 50, "", ""]
    actual = []
    for row_slice, distinct, row_indices, bigram_indices in BigramTokenizer().blocks(
        pa.array(texts), by_level=True
    ):
        bigrams, contexts, tokens = distinct.keys
        assert all(len(set(keys)) == len(keys) for keys in distinct.keys)
        context_token_pairs = list(
            zip(contexts[distinct.context].tolist(), tokens[distinct.token].tolist())
        )
        assert context_token_pairs == [
            divmod(bigram % 2**64, 2**32) for bigram in bigrams.tolist()
        ]
        actual += [
            bigrams[bigram_indices[row_indices == row]].tolist()
            for row in range(len(texts[row_slice]))
        ]
    assert actual == list(map(plain_bigrams, texts))


def test_vocabulary_grows_beyond_initial_capacity():
    text = " ".join(map(str, range(kneser_ney._INITIAL_VOCABULARY * 2)))
    assert BigramTokenizer().bigrams(text).tolist() == plain_bigrams(text)


def test_scores_null_empty_and_duplicate_rows_consistently(spark):
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(40)]
    )
    model = fit_toxicity(
        make_documents_df(
            spark, [*map(example, range(38)), example(4), (38, None), (39, "")]
        ),
        labels_df,
    )
    text = example(44)[1]
    empty_score, toxic_score = (
        model.score(make_documents_df(spark, [(1, doc_text)])).first().score
        for doc_text in ("", text)
    )
    rows = [(1, None), (2, text), (2, text), (None, ""), (3, "?"), (None, text)]
    scored_df = model.score(make_documents_df(spark, rows).coalesce(1)).select(
        "doc_id", "score"
    )
    assert collect_tuples(scored_df) == [
        (1, empty_score),
        (2, toxic_score),
        (2, toxic_score),
        (None, empty_score),
        (3, empty_score),
        (None, toxic_score),
    ]


@pytest.mark.parametrize("max_broadcast_entries", [10_000, 0])
def test_likelihoods_match_reference_for_broadcast_and_join_scorers(
    spark, max_broadcast_entries
):
    rng = random.Random(1)
    rows = [
        (" ".join(rng.choices("aabcdefg"[i % 2 : 6 + 2 * (i % 2)], k=6)), i % 2)
        for i in range(20)
    ]
    probability, vocabulary = fit_reference_models(rows, 0.75)
    assert sum(
        probability(1, "a", word) for word in [*vocabulary, "unknown"]
    ) == pytest.approx(1)
    train_df = spark.createDataFrame(rows, "text string, label int").withColumn(
        "weight", lit(1.0)
    )
    scorer = fit_class_models(train_df, 0.75, 0.375).scorer(
        max_broadcast_entries=max_broadcast_entries
    )
    scored_rows = scorer(
        make_documents_df(spark, enumerate(["a b c", "g g a new", "", "a b c"]))
    ).collect()
    assert len(scored_rows) == 4
    for row in scored_rows:
        expected = [
            sum(
                math.log(probability(label, *bigram))
                for bigram in extract_bigrams(row.text)
            )
            for label in (0, 1)
        ]
        assert tuple(row.likelihoods) == pytest.approx(
            (*expected, len(extract_bigrams(row.text))), rel=1e-6
        )


def test_sharded_scorer_exactly_matches_broadcast_scorer(spark, as_if_large):
    train_df = make_documents_df(spark, map(example, range(40))).selectExpr(
        "text", "int(doc_id % 4 = 0) label", "1D weight"
    )
    models = fit_class_models(train_df)
    duplicates = [(doc_id, example(4)[1]) for doc_id in range(1000, 1300)]
    docs_df = make_documents_df(
        spark, [*map(example, range(30, 70)), *duplicates, *make_edge_case_rows()]
    ).fillna("", "text")
    sharded_scorer = models.scorer(max_broadcast_entries=0, shard_bytes=100_000)
    assert Counter(sharded_scorer(docs_df).collect()) == Counter(
        models.scorer()(docs_df).collect()
    )
    assert sharded_scorer(docs_df.limit(0)).isEmpty()


def test_classifies_unseen_and_edge_case_rows_despite_toxic_near_duplicates(spark):
    near_duplicates = [
        (doc_id, f"{example(4)[1]} Picnic by the lake. {doc_id}")
        for doc_id in range(1000, 1200)
    ]
    unseen_rows = [
        *map(example, range(200, 260)),
        *make_edge_case_rows(),
        (301, f"{example(301)[1]} Picnic by the lake."),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    docs_df = make_documents_df(
        spark, [*map(example, range(200)), *near_duplicates, *unseen_rows]
    )
    model = fit_toxicity(
        docs_df, make_labels_df(spark, [*labels, (900, 0), (201, None), (None, 1)])
    )
    scored_df = model.score(
        with_conflicting_columns(make_documents_df(spark, unseen_rows))
    )
    expected = [
        (doc_id, int(doc_id in range(200, 260, 4))) for doc_id, _ in unseen_rows
    ]
    assert_same_rows(scored_df.select("doc_id", "predicted"), expected)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(unseen_rows)
    assert_conflicting_columns_preserved(scored_df)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_handles_class_without_training_examples(spark, labels, score):
    docs_df = make_documents_df(spark, [example(1), example(2)])
    model = fit_toxicity(docs_df, make_labels_df(spark, labels))
    assert_same_rows(model.score(docs_df).select("score"), [(score,)] * 2)
    assert model.score(make_documents_df(spark, [])).isEmpty()


def test_held_out_recall_and_specificity_on_full_table(spark, large_data):
    held_out_df = queries.toxicity_scores(spark, large_data).filter("held_out")
    confusion_matrix = Counter(
        collect_tuples(
            held_out_df.join(LABELS.read(spark, large_data), "doc_id").select(
                "toxic", "predicted"
            )
        )
    )
    assert confusion_matrix[1, 1] > 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] > 0.99 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )

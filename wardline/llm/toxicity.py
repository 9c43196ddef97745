"""Toxicity scoring from the log-likelihoods of a text under a toxic and a non-toxic Kneser-Ney model.

Nearly all of a toxic text is ordinary language. The toxic likelihood therefore comes from a mixture that draws a
small share of the tokens from the toxic model and the rest from the non-toxic one. Topic and language then cancel
out, and only expressions far more likely in toxic texts contribute. Platt scaling converts the length-normalised
log-likelihood ratio (LLR) into a probability.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    exp,
    lit,
    log2,
    octet_length,
    split,
    transform,
    xxhash64,
)

from wardline.llm.documents import (
    join_labels,
    limit_text_batches,
    with_passthrough_columns,
    text_or_empty,
    with_prediction,
)
from wardline.llm.kneser_ney import (
    BIGRAM_DISCOUNT,
    MAX_BROADCAST_ENTRIES,
    TOKEN_DISCOUNT,
    fit_class_models,
)
from wardline.operators.joins import lookup_join
from wardline.operators.staging import checkpoint_to_parquet, ensure_parallelism

TOXIC_SHARE = 0.01

# Added to each text's length as smoothing, so that one incidental word cannot dominate a very short text.
_PRIOR_LENGTH = 100
_SENTENCE_BYTES = 40
_LLR_DECIMALS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A class likelihood scorer and the Platt scaling parameters that map its LLR to a probability."""

    with_likelihoods: Callable[[DataFrame], DataFrame]
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` in [0, 1], based only on the full text, and ``predicted``, which is 1 if ``score >= 0.5``.

        Null text is scored as an empty string, and identical texts get the same score. Existing columns with these
        two names are overwritten; all other columns and all rows are preserved.
        """
        probability = 1 / (1 + exp(-(self.slope * _normalised_llr() + self.intercept)))
        return with_prediction(
            self.with_likelihoods(with_passthrough_columns(docs, text_or_empty())),
            probability,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    toxic_share: float = TOXIC_SHARE,
    bigram_discount: float = BIGRAM_DISCOUNT,
    token_discount: float = TOKEN_DISCOUNT,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> ToxicityModel:
    """Fit a model on all documents whose ``doc_id`` has a 0 or 1 in the labels' ``column``, without sampling.

    Duplicates and most near-duplicates share the weight of one document. If either class has no examples, every
    text scores the smoothed fraction of toxic rows, which is 0.5 for empty input.
    """
    limit_text_batches(docs.sparkSession)
    examples = _with_duplicate_weights(join_labels(docs, labels, column))
    scorer = fit_class_models(examples, bigram_discount, token_discount).scorer(
        toxic_share, max_broadcast_entries
    )
    # The normalised LLR is a mean of bounded logarithms, so rounding bounds the number of values to collect.
    llr_weights = (
        scorer(examples)
        .groupBy(F.round(_normalised_llr(), _LLR_DECIMALS), "label")
        .agg(F.sum("weight"))
    )
    return ToxicityModel(
        scorer,
        *_fit_platt_scaling(*np.array(sorted(llr_weights.collect())).reshape(-1, 3).T)
    )


def _normalised_llr() -> Column:
    return (col("likelihoods.toxic") - col("likelihoods.ordinary")) / (
        col("likelihoods.length") + _PRIOR_LENGTH
    )


def _with_duplicate_weights(examples: DataFrame) -> DataFrame:
    """Give each near-duplicate cluster the ``weight`` of one text, so its rare words do not become class signals.

    The cluster key is the minimum hash of a text's longer sentences, which a few edits are unlikely to change.
    """
    sentences = F.filter(
        split("text", r"\."), lambda sentence: octet_length(sentence) >= _SENTENCE_BYTES
    )
    minhash = coalesce(
        array_min(transform(sentences, lambda sentence: xxhash64(sentence))),
        xxhash64("text"),
    )
    # Training takes several passes. Without this checkpoint, each would rescan the corpus and rejoin the labels.
    hashed = checkpoint_to_parquet(
        examples.select("text", "label", minhash.alias("family"))
    )
    cluster_sizes = hashed.groupBy("family", "label").count().filter(col("count") > 1)
    # Powers of two sum exactly, so the counts do not depend on row order.
    weight = F.pow(0.5, ceil(log2(coalesce("count", lit(1)))))
    return lookup_join(
        ensure_parallelism(hashed), cluster_sizes, ["family", "label"]
    ).select("text", "label", weight.alias("weight"))


def _fit_platt_scaling(
    llr: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to smoothed labels using damped Newton steps."""
    pos_weight = weights @ labels
    neg_weight = weights @ (1 - labels)
    params = np.array([0, np.log((pos_weight + 1) / (neg_weight + 1))])
    inputs = np.stack([llr, np.ones_like(llr)], axis=1)
    targets = np.where(
        labels == 1, (pos_weight + 1) / (pos_weight + 2), 1 / (neg_weight + 2)
    )

    def log_loss(candidate: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
        )

    for _ in range(50 if pos_weight and neg_weight else 0):
        probabilities = np.exp(-np.logaddexp(0, -inputs @ params))
        hessian = inputs.T * (weights * probabilities * (1 - probabilities)) @ inputs
        step = np.linalg.lstsq(
            hessian, inputs.T @ (weights * (probabilities - targets))
        )[0]
        params = min(
            (params - step / 2**halvings for halvings in range(12)), key=log_loss
        )
    return float(params[0]), float(params[1])

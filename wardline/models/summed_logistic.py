"""Distributed logistic regression using Newton's method, with the gradient and Hessian summed across tasks.

Spark ML's solver reads a stored vector per row on every iteration and must refit from scratch to correct its penalty.
Here rows are packed once, as numeric values and category indices, and the L2 penalty is exact from the first iteration.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PredictionModel
from pyspark.ml.linalg import DenseVector, Vector
from pyspark.ml.param import Param
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, exp, lit

from wardline.models.encoding import NUMBERS, WORDS, Term, encoded_terms
from wardline.models.examples import Examples
from wardline.operators.staging import checkpoint, ensure_parallelism
from wardline.plans.features import LABEL

# Stop after a step whose predicted loss reduction is below this; the remaining error is roughly its square.
_CONVERGENCE_TOLERANCE = 1e-8
_LOSS_ROUNDING_TOLERANCE = 1e-12


class DistributedLogisticModel(
    PredictionModel, DefaultParamsReadable, DefaultParamsWritable
):
    """Logistic regression model that adds the admission probability as a ``prediction`` column."""

    def __init__(self, terms: Sequence[Term] = (), weights: Sequence[float] = ()):
        super().__init__()
        self.terms = Param(self, "terms", "each slot's feature and category")
        self.weights = Param(
            self, "weights", "the intercept, then each slot's coefficient"
        )
        self.set(self.terms, list(map(list, terms)))
        self.set(self.weights, list(map(float, weights)))

    @property
    def intercept(self) -> float:
        """The log odds for an all-zero feature vector."""
        return self.getOrDefault(self.weights)[0]

    @property
    def coefficients(self) -> DenseVector:
        """The change in log odds per unit of each encoded feature."""
        return DenseVector(self.getOrDefault(self.weights)[1:])

    @property
    def numFeatures(self) -> int:
        """The number of encoded features."""
        return len(self.coefficients)

    def predict(self, value: Vector) -> float:
        """Return the predicted probability for a single feature vector."""
        return math.exp(
            -np.logaddexp(0, -self.intercept - self.coefficients.dot(value))
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        terms, (intercept, *coefficients) = self.getOrDefault(
            self.terms
        ), self.getOrDefault(self.weights)
        vocabulary = _words(terms)
        categorical_features = {
            feature for feature, category in terms if category is not None
        }
        num_numeric = len(terms) - len(vocabulary)
        # array_position returns 0 for unseen categories, which maps to a zero coefficient.
        vocabulary_array = lit(vocabulary)
        category_weights = lit([0.0, *coefficients[num_numeric:]])
        contributions = [
            col(NUMBERS)[index] * coefficients[index] for index in range(num_numeric)
        ]
        contributions += [
            category_weights[array_position(vocabulary_array, col(WORDS)[index])]
            for index in range(len(categorical_features))
        ]
        log_odds = sum(contributions, lit(intercept))
        return df.withColumn("prediction", 1 / (1 + exp(-log_odds)))


def fit_distributed_logistic(
    examples: Examples, max_iterations: int
) -> DistributedLogisticModel | None:
    """Fit an L2-regularised logistic regression, or return None if it does not converge.

    The objective is the total log loss plus half the sum of squared coefficients. The examples must contain both
    classes. Each iteration makes one full pass over them.
    """
    terms = encoded_terms(examples.encoder.stages)
    vocabulary = _words(terms)
    num_numeric = len(terms) - len(vocabulary)
    blocks_df = _pack_blocks(examples, num_numeric, vocabulary)

    penalty = np.append(0.0, np.ones(len(terms)))
    weights = np.append(
        math.log(examples.positives / examples.negatives), np.zeros(len(terms))
    )
    best_loss, step = math.inf, np.zeros(len(weights))
    for _ in range(max_iterations):
        sums = _sums(blocks_df, num_numeric, weights)
        if not np.isfinite(sums).all():
            return None
        loss = sums[-1, 0] + penalty @ weights**2 / 2
        if loss > best_loss * (1 + _LOSS_ROUNDING_TOLERANCE):
            step = step / 2
            weights = weights + step
            continue
        gradient = sums[-2] + penalty * weights
        hessian = sums[:-2] + sums[:-2].T
        np.fill_diagonal(hessian, sums.diagonal() + penalty)
        scale = hessian.diagonal() ** -0.5
        try:
            step = scale * np.linalg.solve(
                hessian * np.outer(scale, scale), gradient * scale
            )
        except np.linalg.LinAlgError:
            return None
        weights, best_loss = weights - step, loss
        if abs(gradient @ step) < _CONVERGENCE_TOLERANCE:
            return DistributedLogisticModel(terms, weights)
    return None


def _words(terms: Sequence[Term]) -> list[str]:
    return [
        f"{feature}={category}" for feature, category in terms if category is not None
    ]


def _pack_blocks(
    examples: Examples, num_numeric: int, vocabulary: Sequence[str]
) -> DataFrame:
    """Pack each batch of examples into one row of labels, numeric values and category weight indices."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary_array = pa.array(vocabulary, pa.string())
        for batch in filter(len, batches):
            numeric_values = pc.list_flatten(batch[NUMBERS]).to_numpy()
            category_indices = pc.index_in(
                pc.list_flatten(batch[WORDS]), vocabulary_array
            ).to_numpy() + np.int32(num_numeric + 1)
            arrays = {
                "labels": batch[LABEL].to_numpy().astype(np.int8),
                "numbers": numeric_values,
                "slots": category_indices,
            }
            yield pa.record_batch(
                {
                    name: [array.reshape(len(batch), -1).T.tobytes()]
                    for name, array in arrays.items()
                }
            )

    encoded_df = examples.encoder.transform(ensure_parallelism(examples.rows))
    typed_df = encoded_df.select(
        LABEL, col(NUMBERS).cast("array<double>"), col(WORDS).cast("array<string>")
    )
    return checkpoint(
        typed_df.mapInArrow(pack_batches, "labels binary, numbers binary, slots binary")
    )


def _sums(blocks_df: DataFrame, num_numeric: int, weights: np.ndarray) -> np.ndarray:
    """Return the Hessian (each pair of weights stored once), gradient and loss, stacked as rows of one matrix."""
    num_weights = len(weights)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_weights + 2, num_weights))
        for block in (row for batch in batches for row in batch.to_pylist()):
            labels = np.frombuffer(block["labels"], np.int8)
            numeric_values = np.append(
                np.ones(len(labels)), np.frombuffer(block["numbers"])
            ).reshape(-1, len(labels))
            category_indices = (
                np.frombuffer(block["slots"], np.int32)
                .astype(np.intp)
                .reshape(-1, len(labels))
            )
            log_odds = np.einsum(
                "i,ik", weights[: num_numeric + 1], numeric_values
            ) + sum(map(weights.take, category_indices))
            log_normaliser = np.logaddexp(0, log_odds)
            errors = np.exp(log_odds - log_normaliser) - labels
            variances = np.exp(log_odds - 2 * log_normaliser)
            weighted_values = numeric_values * variances
            sums[-1, 0] += (log_normaliser - labels * log_odds).sum()
            sums[-2, : num_numeric + 1] += np.einsum("ik,k", numeric_values, errors)
            sums[: num_numeric + 1, : num_numeric + 1] += np.triu(
                np.einsum("ik,jk", weighted_values, numeric_values)
            )
            for indices in category_indices:
                sums[-2] += np.bincount(indices, errors, num_weights)
                sums[: num_numeric + 1] += [
                    np.bincount(indices, values, num_weights)
                    for values in weighted_values
                ]
            for row_indices, col_indices in combinations_with_replacement(
                category_indices, 2
            ):
                np.add.at(
                    sums.reshape(-1), row_indices * num_weights + col_indices, variances
                )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "part": sums.take(nonzero_indices)}
        )

    partial_sums_df = blocks_df.mapInArrow(
        aggregate_partition, "cell long, part double"
    )
    totals = partial_sums_df.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(),
        totals["total"].to_numpy(),
        (num_weights + 2) * num_weights,
    ).reshape(-1, num_weights)

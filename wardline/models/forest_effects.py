"""Exact Shapley values for a forest small enough to broadcast, without shuffling each row's masked variants."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, get, octet_length

from wardline.models import trees
from wardline.models.admission import AdmissionModel
from wardline.models.encoding import NUMBERS, WORDS
from wardline.models.grown_forest import GrownForestModel, point
from wardline.session import get_broadcast_threshold_bytes, map_concurrently
from wardline.sources import paths
from wardline.sources.scratch import create_scratch_folder

_FLOAT64_NODE_DTYPE = np.dtype([*trees.NODE.descr[:-1], ("admitted_share", "<f8")])


def get_broadcastable_trees(
    spark: SparkSession, model: AdmissionModel
) -> list[np.ndarray]:
    """Return the model's trees, or an empty list if it is not a forest or is too large to broadcast."""
    last_stage = model.pipeline.stages[-1]
    groups = model.predictors
    if isinstance(last_stage, GrownForestModel):
        if last_stage.table.agg(F.sum(octet_length("nodes"))).first()[
            0
        ] <= get_broadcast_threshold_bytes(spark):
            return [
                np.frombuffer(row.nodes, trees.NODE)
                for row in last_stage.table.select("nodes").collect()
            ]
    elif groups and all(
        isinstance(group, RandomForestRegressionModel) for group in groups
    ):
        if sum(
            group.totalNumNodes for group in groups
        ) * _FLOAT64_NODE_DTYPE.itemsize <= get_broadcast_threshold_bytes(spark):
            return _extract_spark_ml_trees(spark, model)
    return []


def forest_shap_values(
    spark: SparkSession,
    forest: list[np.ndarray],
    num_numeric: int,
    baseline: list[float],
) -> Column:
    """Return a column with each encoded row's per-feature Shapley values, relative to ``baseline``.

    Values that no split distinguishes are equivalent, so most variants in a batch are duplicates and are scored once.
    """
    broadcast_forest = spark.sparkContext.broadcast(forest)
    num_features = len(baseline)
    nodes = np.concatenate(forest)
    split_values = [
        np.unique(nodes["value"][nodes["column"] == column])
        for column in range(num_features)
    ]
    coalition_masks = (
        np.arange(2**num_features)[:, None] >> np.arange(num_features) & 1
    ).astype(bool)

    def score_coalitions(points: np.ndarray) -> list[np.ndarray]:
        """Score every point for each feature subset, using baseline values for the features outside the subset."""
        variant_ids = [np.zeros(len(points), np.int32)]
        for column, (values, splits) in enumerate(zip(points.T, split_values)):
            bins = np.where(
                (column < num_numeric) | np.isin(values, splits),
                np.searchsorted(splits, values),
                len(splits),
            )
            variant_ids += [
                pd.factorize(bins * len(points) + ids)[0].astype(np.int32)
                for ids in variant_ids
            ]
        starts = np.cumsum([0, *(ids.max() + 1 for ids in variant_ids)])
        source_rows = np.empty(starts[-1], np.int32)
        predictions = np.empty(starts[-1])
        for start, ids in zip(starts, variant_ids):
            source_rows[start + ids] = np.arange(len(points))
        for start in range(0, len(source_rows), trees.POINTS_AT_ONCE):
            batch = np.arange(
                start, min(start + trees.POINTS_AT_ONCE, len(source_rows))
            )
            masked = np.where(
                coalition_masks[np.searchsorted(starts, batch, "right") - 1],
                points[source_rows[batch]],
                baseline,
            )
            predictions[batch] = trees.votes(
                broadcast_forest.value, masked, num_numeric
            ) / len(broadcast_forest.value)
        return [predictions[start + ids] for start, ids in zip(starts, variant_ids)]

    def compute_shap_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for points in trees.gathered(batches):
            scores = score_coalitions(points)
            shap_values = np.zeros((num_features, len(points)))
            for coalition, column in np.argwhere(~coalition_masks).tolist():
                inverse_weight = num_features * math.comb(
                    num_features - 1, coalition.bit_count()
                )
                shap_values[column] += (
                    scores[coalition | 1 << column] - scores[coalition]
                ) / inverse_weight
            del scores
            yield pa.ListArray.from_arrays(
                np.arange(0, shap_values.size + 1, num_features, dtype=np.int32),
                shap_values.T.ravel(),
            )

    return arrow_udf(compute_shap_values, "array<double>")(point())


def _extract_spark_ml_trees(
    spark: SparkSession, model: AdmissionModel
) -> list[np.ndarray]:
    """Save each Spark ML forest and read back its node table, which makes the trees accessible from Python."""
    terms = model.terms
    used_features = model.used_features
    scratch_dir = create_scratch_folder(spark, "nodes")
    category_tokens = [
        f"{term.feature}={term.category}" for term in terms if term.category is not None
    ]
    num_numeric = len(terms) - len(category_tokens)
    columns = np.array([used_features.index(term.feature) for term in terms])
    all_slots_df = spark.createDataFrame(
        [([0.0] * num_numeric, category_tokens)],
        f"{NUMBERS} array<double>, {WORDS} array<string>",
    )
    codes = np.array(all_slots_df.select(point()).first()[0])

    def convert_tree(nodes: pd.DataFrame) -> np.ndarray:
        nodes = nodes.sort_values("id")
        slots = nodes["featureIndex"].to_numpy()
        children = nodes[["leftChild", "rightChild"]].to_numpy()
        # Swap categorical children: Spark ML sends an indicator of 1 right, but here a matching category goes left.
        children = np.where(
            (slots < num_numeric)[:, None], children, children[:, ::-1]
        ).tolist()
        bfs_order = [0]
        for node in bfs_order:
            bfs_order += children[node] if slots[node] >= 0 else []
        nodes = nodes.iloc[bfs_order]
        slots = slots[bfs_order]
        tree = np.zeros(len(bfs_order), _FLOAT64_NODE_DTYPE)
        tree["column"] = np.where(slots >= 0, columns[slots], trees.LEAF)
        tree["value"] = np.where(slots < num_numeric, nodes["bound"], codes[slots])
        tree["first_child"], tree["admitted_share"] = (
            2 * np.cumsum(slots >= 0) - 1,
            nodes["prediction"],
        )
        return tree

    def extract_group(index: int) -> list[np.ndarray]:
        model.predictors[index].save(model_path := paths.join(scratch_dir, str(index)))
        nodes = spark.read.parquet(paths.join(model_path, "data")).select(
            "treeID", "nodeData.*"
        )
        threshold = get("split.leftCategoriesOrThreshold", 0).alias("bound")
        flat = nodes.select(
            "treeID",
            "id",
            "prediction",
            "leftChild",
            "rightChild",
            "split.featureIndex",
            threshold,
        )
        return [
            convert_tree(tree_nodes)
            for _, tree_nodes in flat.toArrow().to_pandas().groupby("treeID")
        ]

    return [
        tree
        for group in map_concurrently(
            spark, extract_group, range(len(model.predictors))
        )
        for tree in group
    ]

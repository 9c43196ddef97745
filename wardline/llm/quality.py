"""A quality classifier as a sparse rule ensemble (Friedman and Popescu, "Predictive learning via rule ensembles").

Shallow trees are trained on text statistics, and the path to each node becomes a candidate rule. L1-regularised
logistic regression selects a small subset of the rules, which compiles to a single human-readable column expression.
"""

import math
import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    exp,
    expr,
    lit,
    xxhash64,
)

from wardline.llm.documents import (
    join_labels,
    limit_text_batches,
    with_passthrough_columns,
    text_or_empty,
    with_prediction,
    with_results,
)
from wardline.llm.text_statistics import TextStatistics, text_statistics
from wardline.operators.staging import checkpoint

MAX_TRAIN_ROWS = 20_000

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A comparison of one text statistic against a threshold."""

    statistic: str
    comparison: str
    bound: float


class Rule(NamedTuple):
    """Conditions that must all hold for the weight to be added to the log-odds."""

    conditions: tuple[Condition, ...]
    weight: float = 0.0

    def sql(self) -> str:
        """Return the rule as a SQL predicate over the text statistic columns."""
        return " AND ".join(
            f"{statistic} {comparison} {threshold!r}D"
            for statistic, comparison, threshold in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are an intercept plus the weights of all matching rules."""

    intercept: float
    rules: tuple[Rule, ...] = ()

    def probability(self) -> Column:
        """Return the probability as an expression over the statistic columns, eligible for whole-stage codegen."""
        terms = [f"IF({rule.sql()}, {rule.weight!r}D, 0D)" for rule in self.rules]
        return 1 / (1 + exp(-expr(" + ".join([f"{self.intercept!r}D", *terms]))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` between 0 and 1, and a ``predicted`` label that is 1 when the score is at least 0.5.

        The score depends only on the full text, so identical texts get identical scores. Null text is treated as
        empty. Existing ``score`` and ``predicted`` columns are overwritten; all rows and other columns are preserved.
        """
        limit_text_batches(docs.sparkSession)
        stats_df = with_passthrough_columns(
            docs, text_statistics(text_or_empty()).alias("statistics")
        )
        return with_prediction(stats_df.select("*", "statistics.*"), self.probability())

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the input rows, unchanged, for which ``score`` predicts 1."""
        return with_results(
            self.score(with_passthrough_columns(docs, "text")).filter(
                col("predicted") == 1
            )
        )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_train_rows: int = MAX_TRAIN_ROWS,
    num_trees: int = 24,
    max_depth: int = 4,
    l1_penalty: float = 5e-4,
    seed: int = 42,
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents whose ``doc_id`` is labelled 0 or 1 in ``labels[column]``.

    Samples at most ``max_train_rows`` documents by a hash of the id. Rows with the same id and text count once.
    If the sample is missing a class or no useful split is found, returns an intercept-only model that predicts the
    Laplace-smoothed positive rate (0.5 for an empty sample).
    """
    limit_text_batches(docs.sparkSession)
    sample_key = xxhash64("doc_id", lit(seed))
    valid_labels = (
        labels.filter(col(column).isin(0, 1)).select("doc_id", column).distinct()
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(sample_key, desc(column)).limit(
        max_train_rows
    )
    stats_df = join_labels(docs, sampled_labels, column).select(
        "doc_id", "label", text_statistics(col("text")).alias("values")
    )
    sample_df = stats_df.distinct().orderBy(sample_key, "values").limit(max_train_rows)
    train_df = checkpoint(sample_df.select("label", "values.*"))
    num_positive, num_rows = train_df.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    rules = (
        _generate_candidate_rules(train_df, num_trees, max_depth, seed)
        if 0 < num_positive < num_rows
        else []
    )
    return (
        _fit_lasso(train_df, rules, l1_penalty)
        if rules
        else RuleEnsemble(math.log((num_positive + 1) / (num_rows - num_positive + 1)))
    )


def parse_rules(debug_string: str) -> list[Rule]:
    """Parse a Spark ML forest's debug string into distinct root-to-node rules, keeping only the tightest bounds."""
    rules, path = set(), {}
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = Condition(
            TextStatistics._fields[int(feature)], comparison, float(threshold)
        )
        # For the same statistic and comparison, the deeper split always has the tighter bound.
        tightest = {
            (condition.statistic, condition.comparison): condition
            for condition in path.values()
        }
        rules.add(Rule(tuple(sorted(tightest.values()))))
    return sorted(rules, key=lambda rule: (len(rule.conditions), rule))


def _generate_candidate_rules(
    train_df: DataFrame, num_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    features_df = train_df.select(
        "label", array_to_vector(array(*TextStatistics._fields)).alias("features")
    )
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=256,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    return parse_rules(forest.fit(features_df).toDebugString)


def _fit_lasso(
    train_df: DataFrame, rules: list[Rule], l1_penalty: float
) -> RuleEnsemble:
    """Fit rule weights with L1-regularised logistic regression and drop the rules with zero weight.

    Examples with the same label and rule matches are aggregated into one weighted row to keep each iteration cheap.
    """
    rule_matches = expr(f"array({', '.join(rule.sql() for rule in rules)})").alias(
        "met"
    )
    pattern_counts = train_df.groupBy("label", rule_matches).count()
    features_df = checkpoint(
        pattern_counts.withColumn(
            "features", array_to_vector(col("met").cast("array<double>"))
        )
    )
    lasso = LogisticRegression(
        regParam=l1_penalty,
        elasticNetParam=1,
        standardization=False,
        weightCol="count",
        tol=1e-4,
    )
    model = lasso.fit(features_df)
    weighted_rules = [
        rule._replace(weight=weight)
        for rule, weight in zip(rules, model.coefficients.toArray().tolist())
    ]
    selected_rules = sorted(
        (rule for rule in weighted_rules if rule.weight),
        key=lambda rule: -abs(rule.weight),
    )
    return RuleEnsemble(model.intercept, tuple(selected_rules))

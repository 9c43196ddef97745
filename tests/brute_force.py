"""Brute-force Python reference implementations for results that cannot be expressed in SQL."""

import json
import math
import re
from decimal import Decimal
from typing import NamedTuple

import numpy as np

from wardline.functions.text import MISSING_MARKERS
from wardline.schemas import REQUIRED_HEADERS


class CsvFile(NamedTuple):
    header: list[str]
    records: list[list[str]]
    ends_inside_quotes: bool

    @property
    def status(self):
        if not set(REQUIRED_HEADERS) <= set(self.header):
            return "bad_header"
        has_too_many_fields = any(
            len(record) > len(self.header) for record in self.records
        )
        return (
            "malformed" if self.ends_inside_quotes or has_too_many_fields else "loaded"
        )

    def rows(self):
        """Yield ``(required_values, extra_values)`` for each record, or nothing if the file is rejected."""
        if self.status != "loaded":
            return
        required_indices = [self.header.index(name) for name in REQUIRED_HEADERS]
        for record in self.records:
            padded = record + [""] * (len(self.header) - len(record))
            values = [None if value in MISSING_MARKERS else value for value in padded]
            yield [values[i] for i in required_indices], [
                value for i, value in enumerate(values) if i not in required_indices
            ]


def read_csv(content):
    """Parse CSV text one character at a time."""
    text = (content or "").removeprefix("\ufeff")
    records = []
    fields = [""]
    record_start = 0
    field_start = 0
    in_quotes = False
    pos = 0
    while pos < len(text):
        step = 1
        if in_quotes and text.startswith('""', pos):
            fields[-1], step = fields[-1] + '"', 2
        elif text[pos] == '"' and (in_quotes or pos == field_start):
            in_quotes = not in_quotes
        elif not in_quotes and text[pos] == ",":
            fields, field_start = [*fields, ""], pos + 1
        elif not in_quotes and text.startswith(("\n", "\r\n"), pos):
            step = 1 + (text[pos] == "\r")
            if text[record_start:pos].strip(" \t"):
                records.append(fields)
            fields = [""]
            record_start = pos + step
            field_start = pos + step
        else:
            fields[-1] += text[pos]
        pos += step
    if text[record_start:].strip(" \t"):
        records.append(fields)
    return CsvFile(records[0] if records else [], records[1:], in_quotes)


# Request field -> (type, min, max). Bounds are inclusive.
_FIELDS = {
    "age": (float, 0, 120),
    "gender": (str, None, None),
    "race": (str, None, None),
    "department_id": (int, -(2**63), 2**63 - 1),
    "event_hour": (int, 0, 23),
    "event_dayofweek": (int, 0, 6),
    "wait_time_minutes": (float, 0, math.inf),
}


def parse_request_body(body):
    """Parse a JSON request into its seven field values, a validity flag and the names of any invalid fields."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(body, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        payload = None
    if not isinstance(payload, dict):
        return *[None] * len(_FIELDS), False, ["body"]
    values = {
        name: _parse_field(payload.get(name), *rule) for name, rule in _FIELDS.items()
    }
    invalid_fields = [name for name, value in values.items() if value is None]
    return *values.values(), not invalid_fields, invalid_fields


def _parse_field(value, field_type, min_value, max_value):
    if field_type is str:
        return value if isinstance(value, str) else None
    if isinstance(value, str) and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", value
    ):
        value = Decimal(value)
    if (
        not isinstance(value, (int, Decimal))
        or not math.isfinite(value)
        or (field_type is int and value != int(value))
    ):
        return None
    return field_type(value) if min_value <= field_type(value) <= max_value else None


def roc_auc(labels, scores):
    """Compute ROC AUC by comparing all positive-negative pairs. Return None if either class is absent."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1, None] - scores[None, labels == 0]
    return float(np.sign(score_diffs).mean() + 1) / 2 if score_diffs.size else None


def fit_isotonic(case_counts, positive_counts):
    """Fit non-decreasing positive rates using the max-min formula for isotonic regression."""
    indices = range(len(case_counts))

    def pooled_rate(start, end):
        return sum(positive_counts[start : end + 1]) / sum(case_counts[start : end + 1])

    return [
        max(
            min(pooled_rate(start, end) for end in indices[i:])
            for start in indices[: i + 1]
        )
        for i in indices
    ]


def design_matrix(pdf, train_pdf, features):
    """Return the terms and design matrix of a pandas DataFrame, using medians and categories from ``train_pdf``."""
    columns = {("intercept", None): np.ones(len(pdf))}
    for name in features.numeric:
        columns[name, None] = pdf[name].fillna(train_pdf[name].median())
    for name in features.categorical:
        columns.update(
            {(name, value): pdf[name] == value for value in train_pdf[name].unique()}
        )
    return list(columns), np.column_stack(list(columns.values())).astype(float)


def fit_logistic(matrix, labels):
    """Fit logistic regression, minimizing summed log loss plus ``0.5 * ||w||^2``. The intercept is not penalized."""
    penalty = np.diag([0.0, *[1.0] * (matrix.shape[1] - 1)])
    coefficients = np.zeros(matrix.shape[1])
    for _ in range(200):
        probabilities = sigmoid(matrix @ coefficients)
        gradient = (
            matrix.T @ (probabilities - np.asarray(labels)) + penalty @ coefficients
        )
        hessian = (matrix.T * (probabilities * (1 - probabilities))) @ matrix + penalty
        coefficients -= 0.25 * np.linalg.solve(hessian, gradient)
    return coefficients


def sigmoid(logits):
    return (1 + np.tanh(logits / 2)) / 2

"""Brute-force Python reference implementations for logic that cannot be expressed in SQL."""

import csv
import io
import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql.types import BooleanType, DateType, DecimalType, TimestampType

from tallyard.sources.schemas import CSV_SOURCES, SOURCE_KEYS


def read_csv_file(source: str, content: str) -> tuple[str | None, list[dict]]:
    """Parse CSV content, returning (None, typed records) if valid or (rejection reason, []) otherwise."""
    # Append a sentinel line to detect an unclosed quote, which would make it part of the last field.
    *rows, last_row = [
        row for row in csv.reader(io.StringIO(f"{content}\nEND", newline="")) if row
    ]
    has_unclosed_quote = last_row != ["END"]
    if has_unclosed_quote:
        rows.append([*last_row[:-1], last_row[-1].removesuffix("\nEND")])
    header, *records = rows or [[]]
    schema = CSV_SOURCES.get(source)
    if schema is None or len(set(header) & set(schema.names)) < len(header):
        return "bad_header", []
    if has_unclosed_quote or any(len(record) != len(header) for record in records):
        return "bad_record", []
    try:
        raw_rows = [dict(zip(header, record)) for record in records]
        return None, [
            {f.name: _cast_value(row.get(f.name, ""), f.dataType) for f in schema}
            for row in raw_rows
        ]
    except ArithmeticError:
        return "bad_number", []


def exported_records(files: list[dict], source: str) -> list[dict]:
    """Return the records from a source's valid files, ordered by export date, file name and record number."""
    return [
        {
            "file_name": file["file_name"],
            "record_no": record_no,
            "exported_on": file["exported_on"],
            **record,
        }
        for file in sorted(
            files, key=lambda file: (file["exported_on"], file["file_name"])
        )
        if file["source_name"] == source
        for record_no, record in enumerate(read_csv_file(source, file["content"])[1], 1)
    ]


def trim_value(value):
    return value.strip(" ") if isinstance(value, str) else value


def record_key(source: str, record: dict) -> tuple | None:
    """Return the record's trimmed key, or None if any key column is null or blank."""
    key = tuple(trim_value(record[name]) for name in SOURCE_KEYS[source])
    return key if all(key) else None


def _cast_value(text: str, data_type):
    if not text:
        return None
    if isinstance(data_type, BooleanType):
        return text.strip().lower() == "true"
    if isinstance(data_type, DecimalType):
        number = Decimal(text.strip(" ")).quantize(
            Decimal(10) ** -data_type.scale, ROUND_HALF_UP
        )
        if not abs(number) < 10 ** (data_type.precision - data_type.scale):
            raise OverflowError(text)
        return number
    if isinstance(data_type, (DateType, TimestampType)):
        fraction_re = "" if isinstance(data_type, DateType) else r"(\.\d+)?"
        try:
            parsed = datetime.fromisoformat(
                re.fullmatch(rf"\d+-\d\d-\d\d([T ]\d\d:\d\d:\d\d{fraction_re})?", text)[
                    0
                ]
            )
        except (TypeError, ValueError):
            return None
        return (
            parsed.date()
            if isinstance(data_type, DateType)
            else parsed.replace(tzinfo=UTC)
        )
    return text


def fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression. The first column is the intercept and is not regularized."""
    penalty = np.diag([0.0] + [1.0] * (features.shape[1] - 1))
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T @ (features * (p * (1 - p))[:, None]) + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (p - labels) + penalty @ weights
        )
    return weights


def ranking_metrics(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Return pairwise AUC, average precision (using each positive's score as a threshold) and the Brier score."""
    margins = scores[labels][:, None] - scores[~labels]
    precisions = [labels[scores >= threshold].mean() for threshold in scores[labels]]
    return (
        ((np.sign(margins) + 1) / 2).mean(),
        np.mean(precisions),
        ((scores - labels) ** 2).mean(),
    )

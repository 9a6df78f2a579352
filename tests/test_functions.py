import math
import random
from datetime import UTC, date, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import frame, collect_tuples
from tickerloom.functions import dates, numbers, text, vectors

EDGE_CASE_VECTORS = [
    ([3.0, 4.0], True),
    ([0.0, -0.0], False),
    ([1.0], False),
    ([1.0, 2.0, 3.0], False),
    ([], False),
    (None, False),
    ([1.0, None], False),
    ([1.0, math.nan], False),
    ([1.0, math.inf], False),
    ([-math.inf, 1.0], False),
    ([3e200, 4e200], True),
    ([3e-200, 4e-200], True),
]


def apply_column_function(spark, column_fn, sql_type, values):
    df = frame(spark, f"place int, value {sql_type}", enumerate(values))
    return [
        value
        for _, value in collect_tuples(df.select("place", column_fn(F.col("value"))))
    ]


def test_normalize_symbol_trims_unicode_whitespace_and_uppercases(spark):
    raw_symbols = ["　brk.b\xa0", "\t a b\n", "\x1caa", " ", None]
    assert apply_column_function(
        spark, text.normalize_symbol, "string", raw_symbols
    ) == ["BRK.B", "A B", "\x1cAA", "", None]


def test_is_ticker_validates_format(spark):
    valid = ["A", "BRK.B", "ABCDEFGHIJ.AB"]
    invalid = ["", "A1", "BRK-B", "A.BCD", "A.", ".A", "ABCDEFGHIJK", "AÉ", "A\n", "a"]
    expected = [True] * len(valid) + [False] * len(invalid)
    assert (
        apply_column_function(spark, text.is_ticker, "string", valid + invalid)
        == expected
    )


def test_parse_date_requires_valid_date_in_strict_iso_format(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-1-05",
        " 2024-01-05",
        "2024-01-05T00",
        "0000-01-01",
        None,
    ]
    assert (
        apply_column_function(spark, dates.parse_date, "string", date_strings)
        == [date(2024, 2, 29)] + [None] * 6
    )


def test_parse_instant_requires_and_applies_utc_offset(spark):
    timestamp = datetime(2024, 1, 2, 5, tzinfo=UTC)
    cases = {
        "2024-01-02T05:00:00Z": timestamp,
        "2024-01-02T05:00Z": timestamp,
        "2024-01-02T00:00:00-05:00": timestamp,
        "2024-01-02T10:30:00+0530": timestamp,
        "2024-01-02T05:00:00.25Z": timestamp.replace(microsecond=250_000),
        "2024-01-02T05:00:00": None,
        "2024-01-02": None,
        "2024-02-30T05:00:00Z": None,
        "now": None,
    }
    assert apply_column_function(spark, dates.parse_instant, "string", cases) == list(
        cases.values()
    )


def test_timestamp_to_date_conversion_uses_utc(spark):
    expected_dates = [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
    ]
    millis = [-1, 0, 86_399_999, 86_400_000]
    assert apply_column_function(
        spark, dates.date_of_millis, "bigint", [*millis, 2**62]
    ) == [*expected_dates, None]
    timestamps = [datetime.fromtimestamp(value / 1000, UTC) for value in millis]
    assert (
        apply_column_function(spark, dates.utc_date, "timestamp", timestamps)
        == expected_dates
    )


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        dates.timestamp_literal(datetime(2024, 1, 1))


def test_to_hundredths_rounds_the_exact_binary_value(spark):
    rng = random.Random(1)
    values = [
        2.675,
        0.125,
        0.375,
        1e22,
        -1234567.895,
        *(n / 1000 for n in range(-3000, 3000)),
    ]
    values += [rng.uniform(-1e6, 1e6) for _ in range(2000)]
    assert apply_column_function(spark, numbers.to_hundredths, "double", values) == [
        round(v, 2) for v in values
    ]
    zero, infinite = apply_column_function(
        spark, numbers.to_hundredths, "double", [-0.001, math.inf]
    )
    assert (math.copysign(1, zero), infinite) == (1, math.inf)


def test_spark_and_numpy_vector_validation_agree(spark):
    values, expected = map(list, zip(*EDGE_CASE_VECTORS))
    assert (
        apply_column_function(
            spark, lambda v: vectors.is_usable_vector(v, 2), "array<double>", values
        )
        == expected
    )
    indices, unit_vectors = vectors.normalize_usable_vectors(pa.array(values), 2)
    assert indices.tolist() == np.flatnonzero(expected).tolist()
    assert unit_vectors == pytest.approx(np.array([[0.6, 0.8]] * 3))


def test_unpack_handles_sliced_arrays():
    matrix = np.arange(12.0).reshape(4, 3)
    packed = vectors.pack(matrix)
    assert vectors.unpack(packed[1:3], 3).tolist() == matrix[1:3].tolist()
    assert vectors.unpack(packed[:0], 3).shape == (0, 3)

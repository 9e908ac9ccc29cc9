import csv
import io
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.functions import numeric
from riskframe.functions.cells import split_cells, strict_cast
from riskframe.functions.names import (
    column_names,
    constant_array,
    feature_name,
    sql_literal,
)
from riskframe.storage import create_small_dataframe

INF, NAN = math.inf, math.nan


def evaluate(spark, function, rows, dtype="double"):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    names = [f"c{index}" for index in range(len(rows[0]))]
    df = create_small_dataframe(
        spark, rows, ", ".join(f"{name} {dtype}" for name in names)
    )
    return [row[0] for row in df.select(function(*map(F.col, names))).collect()]


def test_ratio_returns_signed_infinity_for_zero_denominator_and_null_when_undefined(
    spark,
):
    rows = [
        (5, 0),
        (-5, 0),
        (5, -0.0),
        (0, 0),
        (None, 2),
        (2, None),
        (NAN, 1),
        (INF, INF),
        (500, 2),
    ]
    assert evaluate(spark, numeric.ratio, rows) == [
        INF,
        -INF,
        INF,
        None,
        None,
        None,
        None,
        None,
        250,
    ]


def test_only_positive_infinity_is_replaced(spark):
    replaced = evaluate(
        spark, lambda x: numeric.replace_infinity(x, 100), [INF, -INF, 250, None]
    )
    assert replaced == [100, -INF, 250, None]


def test_positive_part_returns_zero_for_null_and_nan(spark):
    assert evaluate(spark, numeric.positive_part, [3, 0, -2, None, NAN]) == [
        3,
        0,
        0,
        0,
        0,
    ]


def test_difference_of_infinities_is_null(spark):
    assert evaluate(spark, numeric.difference, [(INF, INF), (1, None), (1, 3)]) == [
        None,
        None,
        -2,
    ]


def test_clamp_preserves_null(spark):
    assert evaluate(spark, lambda x: numeric.clamp(x, 0, 1), [-1, 0.5, 7, None]) == [
        0,
        0.5,
        1,
        None,
    ]
    assert evaluate(spark, lambda x: numeric.clamp(x, low=0), [-1, 7]) == [0, 7]


def test_round_and_truncate_to_int(spark):
    assert evaluate(spark, numeric.round_to_int, [20.5, 21.5, -0.5, 3e9, None]) == [
        20,
        22,
        0,
        None,
        None,
    ]
    assert evaluate(spark, numeric.truncate_to_int, [5.9, -5.9]) == [5, -5]


def test_percent_rounds_half_to_even(spark):
    rows = [
        (1, 16),
        (3, 16),
        (3, 2000),
        (1, 2000),
        (1, 100_000),
        (7, 7),
        (10**15 + 1, 16 * 10**15),
    ]
    assert evaluate(spark, numeric.percent, rows, "bigint") == [
        6.2,
        18.8,
        0.2,
        0.0,
        0.0,
        100.0,
        6.3,
    ]


def test_magnitude_buckets_are_monotonic(spark):
    values = [-1e308, -2.5, -1, -5e-324, 0, 5e-324, 0.999, 1, 1.001, 1.1, 1e308]
    buckets = evaluate(spark, numeric.magnitude_cell, values)
    assert buckets == sorted(buckets)
    assert len(set(buckets)) == len(values) - 1


def test_column_names_resolve_case_insensitive_collisions():
    assert feature_name("", "amount", "max") == "amount_max"
    assert column_names(["j_A", "j_a", "j_a#2", "ID", "${x}"], ["id"]) == [
        "j_A",
        "j_a#2",
        "j_a#2#2",
        "ID#2",
        "$_{x}",
    ]


def test_sql_literals_round_trip_special_characters(spark):
    texts = [
        "it's",
        'a"b',
        "back\\slash",
        "${env:HOME}",
        "",
        "物流",
        "line\nbreak",
        "😀",
    ]
    df = spark.range(1).select(
        *(F.expr(sql_literal(text)) for text in texts), constant_array(texts, "string")
    )
    assert list(df.first()) == [*texts, texts]


def test_split_cells_returns_null_for_malformed_quoting(spark):
    lines = [
        'a,"b',
        '"a"b,c',
        '"a""',
        '"',
        'a"b,"c"',
        '"",',
        ",",
        '"' + "x" * 200_000 + '"',
    ]
    expected = [
        None,
        None,
        None,
        None,
        ['a"b', "c"],
        ["", ""],
        ["", ""],
        ["x" * 200_000],
    ]
    assert evaluate(spark, split_cells, lines, "string") == expected


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.lists(st.text(' ,"aé\\', max_size=5), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_split_cells_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(spark, split_cells, buffer.getvalue().splitlines(), "string")
        == records
    )


def test_strict_cast_returns_null_for_invalid_numbers(spark):
    texts = [
        "+7",
        "-0",
        "1.5",
        "1E+3",
        " 1",
        "1 ",
        "1d",
        "0x10",
        "Infinity",
        "1\n",
        "3000000000",
        "٣",
    ]
    assert evaluate(spark, lambda col: strict_cast(col, "int"), texts, "string") == [
        7,
        0,
        *[None] * 10,
    ]
    assert evaluate(spark, lambda col: strict_cast(col, "double"), texts, "string") == [
        7,
        0,
        1.5,
        1000,
        *[None] * 6,
        3e9,
        None,
    ]

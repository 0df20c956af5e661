import datetime

import pytest

from fraudsieve.functions.features import transaction_time
from fraudsieve.functions.parsing import (
    decode_cp1251,
    read_number,
    read_time,
    read_whole_number,
)
from fraudsieve.session import create_small_dataframe


def parse_values(spark, parser, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"raw {data_type}"
    )
    return dict(df.select("raw", parser("raw")).collect())


def test_timestamp_parsing_accepts_only_one_format(spark):
    expected = {
        "'2024-01-31 23:05:09.120'": datetime.datetime(2024, 1, 31, 23, 5, 9, 120000),
        "''2024-03-10 02:30:00.000''": datetime.datetime(2024, 3, 10, 2, 30),
        "2024-02-29 00:00:00.000": datetime.datetime(2024, 2, 29),
    }
    # Synthetic malformed timestamps.
    malformed = [
        "2023-02-29 00:00:00.000",
        "2024-01-31 24:00:00.000",
        "2024-01-31 23:59:60.000",
        "2024-01-31",
    ]
    malformed += [
        "2024-1-31 23:05:09.000",
        " 2024-01-31 23:05:09.000",
        "2024-01-31 23:05:09.000\n",
        "now",
        "",
        None,
    ]
    expected |= dict.fromkeys(
        [*malformed, "0000-01-01 00:00:00.000", "2024-01-31T23:05:09.000"]
    )
    assert parse_values(spark, read_time, expected) == expected


def test_number_parsing_accepts_only_finite_decimal_literals(spark):
    expected = {
        " 2 ": 2,
        "2.0": 2,
        "1e0": 1,
        "+3": 3,
        "-.5": -0.5,
        "5.": 5,
        "1E-2": 0.01,
    }
    expected |= dict.fromkeys(
        [
            "1,5",
            "inf",
            "NaN",
            "",
            ".",
            "1e",
            "1e999",
            "2d",
            "0x1p3",
            "\t2",
            "2\n",
            "٣",
            None,
        ]
    )
    assert parse_values(spark, read_number, expected) == expected


def test_integer_parsing_preserves_64_bit_precision(spark):
    expected = {
        "12.0": 12,
        " +007 ": 7,
        "1e3": 1000,
        "120e-1": 12,
        "-0.0": 0,
        "0e999999999": 0,
    }
    expected |= {
        f"{2**53 + 1}.0": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.0": -(2**63),
    }
    expected |= dict.fromkeys(
        ["12.5", str(2**63), "1e19", "1e-999999999", "1e999999999", "x", "", None]
    )
    assert parse_values(spark, read_whole_number, expected) == expected


def test_every_byte_decodes_as_windows_1251(spark):
    contents = [bytes(range(256)), b"plain", b""]
    expected = {
        content: content.decode("cp1251", errors="replace") for content in contents
    }
    assert parse_values(spark, decode_cp1251, contents, "binary") == expected


def test_transaction_time_uses_highest_priority_available_column(spark):
    df = create_small_dataframe(
        spark,
        [
            (
                datetime.datetime(2021, 1, 1),
                "2022-01-01 00:00:00.000",
                "'2023-01-01 00:00:00.000'",
            )
        ],
        "trans_datetime timestamp_ntz, transdatetime_clean string, transdatetime string",
    )
    for year in (2021, 2022, 2023):
        assert df.select(transaction_time(df)).first()[0].year == year
        df = df.drop(df.columns[0])
    with pytest.raises(ValueError, match="no transaction time"):
        transaction_time(df)

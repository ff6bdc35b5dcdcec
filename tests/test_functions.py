"""Test number and timestamp parsing under different session settings."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from cartlake.functions.events import checked_cast_count
from cartlake.functions.numbers import lenient_int, price_amount, strict_bigint
from cartlake.functions.time import (
    epoch_date,
    epoch_timestamp,
    utc_midnight,
    format_utc,
    week_start,
)
from tests.support import NON_DEFAULT_SESSION_SETTINGS, collect_rows, table

MAX_BIGINT = 2**63 - 1


@pytest.fixture(params=[{}, NON_DEFAULT_SESSION_SETTINGS], ids=["utc-ansi", "foreign"])
def check(request, spark, settings):
    settings(request.param)

    def check_cases(function, input_type: str, cases: dict) -> None:
        input_df = table(spark, f"given {input_type}", [(value,) for value in cases])
        assert (
            dict(collect_rows(input_df.select("given", function(col("given")))))
            == cases
        )

    return check_cases


def test_lenient_int_truncates_plain_decimals(check):
    variants_of_twelve = [
        "12",
        " 12 ",
        "\t12\n",
        "12.7",
        "+12",
        "0012",
        "12.",
        "0" * 30 + "12",
    ]
    cases = dict.fromkeys(variants_of_twelve, 12)
    cases |= dict.fromkeys([".5", "-.5", ".", "-0"], 0)
    cases |= {
        "-12.7": -12,
        str(MAX_BIGINT): MAX_BIGINT,
        str(-MAX_BIGINT - 1): -MAX_BIGINT - 1,
    }
    check(lenient_int, "string", cases)


def test_lenient_int_returns_null_on_invalid_input_or_overflow(check):
    invalid = [
        "1e3",
        "0x1F",
        "1_000",
        "1 2",
        "1.2.3",
        "true",
        "+",
        "",
        " ",
        "12,50",
        "+-1",
    ]
    invalid += ["١٢", None]
    check(
        lenient_int,
        "string",
        dict.fromkeys([*invalid, "12\u00a0", "12\u2028", str(MAX_BIGINT + 1)]),
    )
    int32_cases = {"2147483647": 2**31 - 1, "-2147483648": -(2**31), "2147483648": None}
    check(lambda text: lenient_int(text, "int"), "string", int32_cases)


def test_strict_bigint_accepts_only_digits_with_optional_sign(check):
    invalid = [
        " 12",
        "12 ",
        "12\n",
        "12.0",
        "1.7E+12",
        "NULL",
        "١٢",
        "-",
        "",
        str(MAX_BIGINT + 1),
    ]
    check(
        strict_bigint,
        "string",
        {"12": 12, "+12": 12, "-012": -12, **dict.fromkeys(invalid)},
    )


def test_price_amount_accepts_only_well_formed_prices(check):
    invalid = [
        "1234567890",
        "1.234",
        "12,50",
        " 5",
        "5\n",
        "-5",
        "+5",
        "5.",
        ".5",
        None,
    ]
    valid = {text: Decimal(text) for text in ["49.90", "0.5", "7", "999999999.99"]}
    check(price_amount, "string", valid | dict.fromkeys(invalid))


EPOCH_MILLIS_TO_DATETIME = {
    1704067199999: datetime(2023, 12, 31, 23, 59, 59),
    1704067200000: datetime(2024, 1, 1),
    1730608200000: datetime(2024, 11, 3, 4, 30),
    -1: datetime(1970, 1, 1),
    -1500: datetime(1969, 12, 31, 23, 59, 59),
    253402300799999: datetime(9999, 12, 31, 23, 59, 59),
    -62135596800999: datetime(1, 1, 1),
    **dict.fromkeys(
        [253402300800000, -62135596801000, MAX_BIGINT, -MAX_BIGINT - 1, None]
    ),
}


def test_epoch_timestamp_truncates_toward_zero_and_returns_null_when_out_of_range(
    check,
):
    check(epoch_timestamp, "bigint", EPOCH_MILLIS_TO_DATETIME)


def test_dates_and_formatted_timestamps_use_utc(check):
    check(
        epoch_date,
        "bigint",
        {ms: dt and dt.date() for ms, dt in EPOCH_MILLIS_TO_DATETIME.items()},
    )
    formatted = {
        ms: dt and dt.isoformat(" ") for ms, dt in EPOCH_MILLIS_TO_DATETIME.items()
    }
    check(lambda ms: format_utc(epoch_timestamp(ms)), "bigint", formatted)
    check(lambda _: utc_midnight(date(2024, 3, 10)), "int", {0: datetime(2024, 3, 10)})


def test_weeks_start_on_monday(check):
    monday = date(2024, 1, 1)
    cases = {
        monday: monday,
        date(2024, 1, 7): monday,
        date(1970, 1, 1): date(1969, 12, 29),
    }
    check(week_start, "date", cases)


def test_checked_cast_count_downcasts_or_raises_on_overflow(check):
    check(lambda _: checked_cast_count("given"), "bigint", {0: 0, 2**31 - 1: 2**31 - 1})
    with pytest.raises(PySparkException, match="overflows int"):
        check(lambda _: checked_cast_count("given"), "bigint", {2**31: None})

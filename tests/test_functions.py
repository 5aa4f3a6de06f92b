"""Tests for column functions against hand-written cases and Python string methods. Contact details are synthetic."""

import itertools
import random
from datetime import datetime
from functools import partial, reduce

import pytest
from pyspark.sql import functions as F

from tillbook.functions import labels, money, numbers, privacy, text
from tillbook.functions.dates import month_name, parse_timestamp
from tillbook.functions.digest import row_digest
from tillbook.functions.free_form_dates import parse_free_form
from tillbook.functions.headings import heading_name, normalize_heading

JAN_15 = datetime(2024, 1, 15)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Assert that a column function maps each key of ``cases`` to its value, with and without ANSI mode."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cases(function, cases, input_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {input_type}"
        )
        assert (
            dict(input_df.select("value", function(F.col("value"))).collect()) == cases
        )

    return assert_cases


def generate_random_texts(count=1500):
    rng = random.Random(3)
    alphabet = "abzAZ  '-4.\t\n\x1c\x85\xa0 　​éÉßǆǅİıŉﬁжЖª中😀́~!"
    return {
        "".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(count)
    } | {"ΟΔΟΣ ΑΣ", "ΑΣ", "x" * 9000}


@pytest.mark.parametrize(
    ("function", "method"),
    [
        (text.strip, str.strip),
        (text.title_case, str.title),
        (text.capitalize, str.capitalize),
        (heading_name, normalize_heading),
    ],
)
def test_text_functions_match_python_equivalents(check, function, method):
    check(
        function,
        {None: None, **{value: method(value) for value in generate_random_texts()}},
    )


def test_plain_name(check):
    check(
        text.plain_name,
        {
            " Men's  JACKET, X-5 ": "men s jacket x 5",
            "Café_Ж": "café ж",
            "?!": "",
            None: None,
        },
    )


def test_standardize_category(check):
    unknown_cases = dict.fromkeys(
        ["toys", "", "home  appliances", "Unknown", None], "Unknown"
    )
    check(
        labels.standardize_category,
        {" HOME ": "Home Appliances", "Elec\xa0": "Electronics", **unknown_cases},
    )
    check(
        lambda value: labels.standardize_category(value, {"toy": "Toys"}),
        {"TOY": "Toys", "elec": "Unknown"},
    )
    check(lambda value: labels.standardize_category(value, {}), {"elec": "Unknown"})


def test_standardize_payment_method(check):
    cases = {
        " upi": "UPI",
        "NETBANKING": "NetBanking",
        "upi lite": "Upi Lite",
        "net banking": "Net Banking",
    }
    standardize = partial(
        reduce, lambda value, step: step(value), labels.LABEL_STEPS["payment_method"]
    )
    check(standardize, {**cases, "e-wallet": "E-Wallet", " ": "", None: None})


def test_is_successful_ignores_case_but_not_whitespace(check):
    check(
        labels.is_successful,
        {
            "SUCCESSFUL": True,
            "Successful ": False,
            "Success": False,
            "": False,
            None: False,
        },
    )


def test_parse_decimal(check):
    invalid = dict.fromkeys(
        [
            "1d",
            "0.5f",
            "0x10",
            "NaN",
            "inf",
            "1,5",
            "١",
            ".",
            "e5",
            "1e",
            "--1",
            "1 1",
            "",
            None,
        ]
    )
    check(
        numbers.parse_decimal,
        {"\xa01.5\n": 1.5, "+.5": 0.5, "5.": 5.0, "-1E-1": -0.1, **invalid},
    )


def test_parse_whole_number(check):
    valid = dict.fromkeys(
        ["7", " +7 ", "007", "7.", "7.000", "0.7e1", "700e-2", ".007E3"], 7
    )
    invalid = dict.fromkeys(
        [
            "7.5",
            "#7",
            "7." + "0" * 50 + "1",
            "75e-1",
            "1e19",
            str(2**63),
            "1e999999999",
            "",
            None,
        ]
    )
    boundary_cases = {
        f"{2**63 - 1}.0": 2**63 - 1,
        str(-(2**63)): -(2**63),
        f"{2**53 + 1}.0": 2**53 + 1,
        "-0.0": 0,
        "1e18": 10**18,
    }
    check(numbers.parse_whole_number, {**valid, **invalid, **boundary_cases})


def test_format_numbers_as_text(check):
    check(
        numbers.number_text,
        {9876543210.0: "9876543210", 45306.9: "45306.9", 1e30: "1.0E30", None: None},
        "double",
    )


def test_discount_is_clipped_and_never_rescaled(check):
    no_discount = dict.fromkeys(
        ["-1", "-inf", "10%", "NaN", "1d", "0,2", "", None], 0.0
    )
    full_discount = dict.fromkeys(["1", "15", "inf", "+INFINITY", "1e999"], 1.0)
    check(
        numbers.normalize_discount,
        {" 0.1 ": 0.1, "1e-1": 0.1, ".5": 0.5, **no_discount, **full_discount},
    )


def test_mask_email(check):
    hashed = {
        "asha@example.com": "b22b87fd@example.com",
        "Asha@example.com": "504222d0@example.com",
        "@example.com": "e3b0c442@example.com",
        "a@b@c": "ca978112@b@c",
    }
    check(privacy.mask_email, {**hashed, "nope": "***", "": "***", None: "***"})


def test_mask_phone(check):
    fully_masked = dict.fromkeys(["123", " 123\t", "", None], "XXXXXXXXXX")
    check(
        privacy.mask_phone,
        {
            "4321": "XXXXXX4321",
            " +91 90000-00003\xa0": "XXXXXX0003",
            "12😀😀😀": "XXXXXX2😀😀😀",
            **fully_masked,
        },
    )


def test_row_digest_matches_distinct_semantics(spark):
    texts = [None, "", "null", "a", '"', 'a","']
    amounts = [None, 0.0, -0.0, float("nan"), 0.3, 0.1 + 0.2]
    rows = list(
        itertools.product(
            texts, texts, amounts, [JAN_15, JAN_15.replace(microsecond=1)]
        )
    )
    df = spark.createDataFrame(
        rows, "one string, `an.other` string, amount double, at timestamp_ntz"
    )
    assert (
        df.select(row_digest(df.schema)).distinct().count()
        == df.distinct().count()
        == 6 * 6 * 5 * 2
    )


def test_rounding_and_formatting(check):
    check(
        money.round_kpi, {0.125: 0.12, 0.375: 0.38, -0.125: -0.12, None: None}, "double"
    )
    check(
        money.format_money,
        {1234567.891: "₹1,234,567.89", -5.0: "₹-5.00", 0.0: "₹0.00", None: None},
        "double",
    )
    check(money.format_percent, {9.0: "9.0%", 8.96: "9.0%", None: None}, "double")
    check(
        money.comparable,
        {109.3728125 - 1e-13: 109.372813, 109.3728125 + 1e-13: 109.372813},
        "double",
    )


def test_parse_excel_serial_dates(check):
    check(
        parse_timestamp,
        {
            **dict.fromkeys(["45306", " 45306.9 ", "045306"], JAN_15),
            "60": datetime(1900, 2, 28),
            "-0.5": datetime(1899, 12, 30),
            "-1.5": datetime(1899, 12, 29),
            "-81182": datetime(1677, 9, 22),
            "106751.9": datetime(2192, 4, 8),
            **dict.fromkeys(
                ["106752", "-81183", "1234567", "45306.", "+45306", "45306 10:30"]
            ),
        },
    )


def test_parse_default_date_formats(check):
    valid = [
        "2024-1-15",
        "1/15/2024",
        "15/1/2024",
        "01-15-2024",
        "15-01-2024",
        "2024/1/15",
        "15-JAN-2024",
    ]
    valid += [
        "15 jan 2024",
        "15 January 2024",
        "Jan 15, 2024",
        "JANUARY 15, 2024",
        "20240115",
        "\t2024-01-15\n",
    ]
    invalid = [
        "2024-02-30",
        "02/30/2024",
        "31/31/2024",
        "0000-00-00",
        "1/2/24",
        "15.01.2024",
        "1/15-2024",
    ]
    invalid += [
        "15-January-2024",
        "15 Janu 2024",
        "9999-12-31",
        "1677-09-21 23:59",
        "2262-04-12",
        "junk",
        "",
        None,
    ]
    check(
        parse_timestamp,
        {
            **dict.fromkeys(valid, JAN_15),
            **dict.fromkeys(invalid),
            "03/04/2024": datetime(2024, 3, 4),
            "13/04/2024": datetime(2024, 4, 13),
            "1 May 2024": datetime(2024, 5, 1),
            "1677-09-22": datetime(1677, 9, 22),
        },
    )


def test_parse_time_of_day(check):
    check(
        parse_timestamp,
        {
            "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
            "20240115 9:05:07": datetime(2024, 1, 15, 9, 5, 7),
            "Jan 15, 2024 23:59": datetime(2024, 1, 15, 23, 59),
            "2024-01-15T10:30:00.123456+05:30": datetime(
                2024, 1, 15, 10, 30, 0, 123456
            ),
            "2024-1-15T0:30Z": datetime(2024, 1, 15, 0, 30),
            "2262-04-11 23:59:59": datetime(2262, 4, 11, 23, 59, 59),
            **dict.fromkeys(
                [
                    "2024-01-15 24:00",
                    "2024-01-15 10:60",
                    "2024-01-15 10",
                    "2024-01-15 10:30:00.1234567",
                ]
            ),
            **dict.fromkeys(
                ["1/15/2024T10:30", "1/15/2024 10:30:00.5", "1/15/2024 10:30Z"]
            ),
        },
    )


def test_parse_custom_date_formats(check):
    check(
        lambda raw: parse_timestamp(raw, ["d.M.yyyy"]),
        {"3.4.2024 9:30": datetime(2024, 4, 3, 9, 30), "3/4/2024": None},
    )
    with pytest.raises(ValueError, match="d.M.yy"):
        parse_timestamp(F.col("value"), ["d.M.yy"])


def test_parse_free_form_dates(check):
    valid = [
        "1/15/24",
        "15.01.2024",
        "15.1.24",
        "2024.01.15",
        "Monday January 15 2024",
        "Mon, 15 Jan 2024",
    ]
    valid += [
        "15th of January, 2024",
        "Jan. 15 '24",
        "15JAN24",
        "2024 Jan 15",
        "15-January-2024",
    ]
    invalid = [
        "TBD",
        "not a date",
        "########",
        "2024-02-30",
        "31/31/2024",
        "0000-00-00",
        "9999-12-31",
        "106752",
        "Jan 15",
    ]
    invalid += [
        "2024-05-06 25:10",
        "1/15/24 13:00 pm",
        "15 Janet 2024",
        "10:30",
        "",
        None,
    ]
    check(
        parse_free_form,
        {
            **dict.fromkeys(valid, JAN_15),
            **dict.fromkeys(invalid),
            "03.04.2024": datetime(2024, 3, 4),
            "1/2/99": datetime(1999, 1, 2),
            "Sept 2024": datetime(2024, 9, 1),
            "Fri, 5th of Jan. '24 at 3:07 pm": datetime(2024, 1, 5, 15, 7),
            "1/15/24 12 AM": JAN_15,
            "Mon Jan 15 10:30:05 UTC 2024": datetime(2024, 1, 15, 10, 30, 5),
            "2024-01-15T10:30:00.123456789+0530": datetime(
                2024, 1, 15, 10, 30, 0, 123456
            ),
        },
    )


def test_month_name_returns_full_name(check):
    check(
        month_name,
        {
            datetime(2024, 1, 31, 23): "January",
            datetime(2024, 12, 1): "December",
            None: None,
        },
        "timestamp_ntz",
    )

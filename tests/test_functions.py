"""Edge-case tests for parsers, string functions and tokenizers. The malformed values are synthetic."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyloom.functions import dates, distributions, numbers, strings, tokens

CASES = {
    "money": (
        partial(numbers.money, data_type="decimal(18,2)"),
        {"$1,234.505": Decimal("1234.51"), "-$0.50": Decimal("-0.50")},
        ["$", "1e3", " 5", "5\n", "5.", "٣", "9" * 17],
    ),
    "whole_number": (
        numbers.whole_number,
        {"007": 7, "9" * 18: 10**18 - 1},
        ["9" * 19, "-1", "1.0", ""],
    ),
    "iso_date": (
        dates.iso_date,
        {"2024-02-29": date(2024, 2, 29)},
        ["2023-02-29", "2023-2-1", "0000-01-01", "2023"],
    ),
    "iso_time": (
        dates.iso_time,
        {"2016-03-13 02:30:00": datetime(2016, 3, 13, 2, 30)},
        ["2016-03-13 24:00:00", "2016-03-13 02:30:60", "2016-03-13"],
    ),
    "clock_first_time": (
        dates.clock_first_time,
        {
            "08:05:00,02-01-2023": datetime(2023, 1, 2, 8, 5),
            "2:5:0,12-3-2023": datetime(2023, 3, 12, 2, 5),
        },
        [
            "25:00:00,02-01-2023",
            "08:05:00,31-04-2023",
            "08:05:00,02-01-23",
            "2023-01-12 08:30:00",
        ],
    ),
    "offset_stamp_time": (
        partial(dates.offset_stamp_time, utc_offset=timedelta(hours=-5)),
        {
            "Wed Nov 30 22:42:17 -0800 2016": datetime(2016, 12, 1, 1, 42, 17),
            "??? Mar 13 13:00:00 +0530 2016": datetime(2016, 3, 13, 2, 30),
            "Fri Jul 01 00:00:00 -0330 2016": datetime(2016, 6, 30, 22, 30),
        },
        [
            "Wed Nov 31 08:42:17 -0800 2016",
            "Wed NOV 30 08:42:17 -0800 2016",
            "Wed Nov 30 08:42:17 -0875 2016",
            "x",
        ],
    ),
    "title_case": (
        strings.title_case,
        {"mary-ANN o'néil 2nd": "Mary-Ann O'Néil 2Nd", "": ""},
        [],
    ),
    "capitalize": (
        strings.capitalize,
        {"del Mavor": "Del mavor", "élan": "Élan", "": ""},
        [],
    ),
    "match_key": (strings.match_key, {"\t Fro  Zel \n": "fro  zel"}, []),
    "path_piece": (
        partial(strings.path_piece, position=5),
        {"https://h/r/63/x/": "63"},
        ["https://h/r//x", "a/b"],
    ),
    "season_episode": (
        lambda text: strings.season_episode(text)["episode"],
        {"Winter (S3E17)": 17},
        ["Winter"],
    ),
    "sentence": (
        lambda text: strings.normalize_sentence(strings.strip_accents(F.lower(text))),
        {"Ça va, Élise?": "ca va elise ?", "Straße 5!!": "stra e ! !"},
        [],
    ),
    "ascii_words": (
        tokens.ascii_words,
        {"Café x2 a_b It's": ["it", "s"], "𝒜bc": []},
        [],
    ),
    "hyphenated_words": (
        tokens.hyphenated_words,
        {"All-purpose 2-inch ½cup jalapeño oil": ["all-purpose", "oil"]},
        [],
    ),
    "pairs": (
        lambda text: tokens.append_bigrams(tokens.tokenize_words(text)),
        {"aa b cc dd": ["aa", "cc", "dd", "aa cc", "cc dd"], "aa": ["aa"], "": []},
        [],
    ),
    "no_word_lists": (
        lambda text: tokens.lemmatize(
            tokens.remove_stop_words(tokens.tokenize_letters(text), []), {}
        ),
        {"two eggs": ["two", "eggs"]},
        [],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_text_functions_in_dst_time_zone(table, configure, name):
    configure("spark.sql.session.timeZone", "America/New_York")
    function, valid_cases, invalid_inputs = CASES[name]
    expected = {**valid_cases, **dict.fromkeys([*invalid_inputs, None])}
    assert (
        dict(
            table(zip(expected), "text string")
            .select("text", function("text"))
            .collect()
        )
        == expected
    )


def test_partial_end_date_includes_entire_period(table):
    days_df = table(
        zip(
            [
                date(2019, 12, 31),
                date(2020, 1, 1),
                date(2022, 10, 31),
                date(2022, 11, 1),
            ]
        ),
        "day date",
    )
    in_period = [
        row[0]
        for row in days_df.select(dates.in_period("day", "2020", "2022-10")).collect()
    ]
    assert in_period == [False, True, True, False]


def test_student_t_tail_matches_closed_forms(table):
    closed_forms = {
        1: lambda t: 0.5 - math.atan(t) / math.pi,
        2: lambda t: 0.5 - t / (2 * math.sqrt(2 + t * t)),
        10**7: lambda t: math.erfc(t / math.sqrt(2)) / 2,
    }
    cases = [
        (t, dof)
        for t in (-30.0, -1.7, 0.0, 1e-9, 0.4, 1.75, 3.0, None)
        for dof in closed_forms
    ]
    rows = (
        table(cases, "t double, n bigint")
        .select("*", distributions.student_t_tail("t", "n"))
        .collect()
    )
    for t, dof, tail in rows:
        assert tail == (
            None if t is None else pytest.approx(closed_forms[dof](t), abs=1e-7)
        )


def test_dickey_fuller_p_value_is_five_percent_at_critical_value(table):
    critical = distributions.dickey_fuller_critical_value("n")
    rows = (
        table([(100_000,), (None,)], "n int")
        .select(distributions.dickey_fuller_p_value(critical))
        .collect()
    )
    assert [row[0] for row in rows] == [pytest.approx(0.05, abs=1e-3), None]

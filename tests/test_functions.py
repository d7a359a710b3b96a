import re
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import get

from newstide.functions import fields, json_text, names, times
from tests.support import make_df, collect_sorted_rows, utc


def apply(spark, column_fn, values, data_type="string"):
    df = make_df(spark, enumerate(values), f"place int, value {data_type}")
    results = collect_sorted_rows(
        df.select("place", column_fn(F.col("value")).alias("result"))
    )
    return {value: result for value, (_, result) in zip(values, results, strict=True)}


def assert_column_results(spark, column_fn, expected, data_type="string"):
    assert apply(spark, column_fn, list(expected), data_type) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_record_times_are_utc_in_any_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    # The first timestamp falls in a New York DST gap, and the second on a day that Apia skipped.
    timestamps = {
        "20200308023000": utc("2020-03-08 02:30"),
        "20111230235959": utc("2011-12-30 23:59:59"),
        "19691231000001": utc("1969-12-31 00:00:01"),
    }
    dates = {text: timestamp.date() for text, timestamp in timestamps.items()}
    assert_column_results(session, times.record_time, timestamps)
    assert_column_results(session, times.record_day, dates)
    assert_column_results(
        session, lambda col: times.to_utc_date(times.record_time(col)), dates
    )


def test_invalid_timestamps_parse_to_null(spark):
    invalid = [
        None,
        "",
        "2020022",
        "20190229000000",
        "20200101240000",
        "20200101000060",
    ]
    invalid += [
        "20200101000000\n",
        " 20200101000000",
        "00000101000000",
        "2020010100000x",
    ]
    assert_column_results(spark, times.record_day, dict.fromkeys(invalid))
    assert_column_results(spark, times.record_time, dict.fromkeys(invalid))


def test_cut_day_does_not_validate_date(spark):
    assert_column_results(
        spark,
        times.cut_day,
        {"20159999000000": "2015-99-99", "2015021": None, None: None},
    )


def test_iso_day_requires_exact_format(spark):
    invalid = dict.fromkeys(
        ["2019-02-29", "2019-2-3", "2019-02-03 ", "2019-02-03T00", "20190203"]
    )
    assert_column_results(
        spark, times.iso_day, {"2020-02-29": date(2020, 2, 29), **invalid}
    )


def test_day_labels_are_space_padded(spark):
    labels = {date(2019, 2, 3): " 3 Feb 2019", date(2020, 9, 30): "30 Sep 2020"}
    assert_column_results(spark, times.day_label, labels, "date")


def test_extracts_topics_from_name_list(spark):
    text = "A,1;;,;,40;B, Inc,2;A,3; A;"
    assert_column_results(
        spark,
        names.listed_topics,
        {text: ["A", "", "", "", "B", "A", " A", ""], None: None},
    )
    assert_column_results(
        spark,
        names.named_topics,
        {text: ["A", "B", "A", " A"], ",1;x\ny": ["x\ny"], None: None},
    )
    assert_column_results(
        spark, names.distinct_topics, {text: ["A", "B", " A"], "": []}
    )


def test_parses_item_numbers(spark):
    invalid = dict.fromkeys(["A", "7", "A,", "A,-1", "A,1234567890", "A,1,x", "A,٣"])
    assert_column_results(
        spark, names.item_number, {"A,007": 7, "A, Inc,12": 12, **invalid}
    )


def test_normalization_ignores_case_whitespace_and_unicode_composition(spark):
    variants = ["Café Inn", " CAFÉ  INN\t", "café　inn\u0085"]
    expected = {**dict.fromkeys(variants, "café inn"), "A  B ": "a b", " ": ""}
    assert_column_results(spark, names.normalized_topic, {**expected, None: None})


def test_list_normalization_matches_per_topic_normalization(spark):
    # Includes a Greek question mark, a final sigma, and a combining accent with no base character.
    topics = [
        " A ",
        "\u00a0",
        "B\u037e",
        "\u0391\u03a3",
        "\u03a3",
        "E",
        "\u0301x",
        "\tC  D ",
    ]
    expected = list(apply(spark, names.normalized_topic, topics).values())
    assert_column_results(spark, names.normalized_topics, {",".join(topics): expected})


def test_field_is_null_only_when_line_has_too_few_fields(spark):
    expected = {
        "a\tb\tc\td\te": "c",
        "a\tb\tc": "c",
        "\t\t": "",
        "a\tb": None,
        "": None,
    }
    assert_column_results(
        spark, lambda col: get(fields.split_line_fields(col, first=3), 2), expected
    )


def test_strict_integer_parsing(spark):
    invalid = dict.fromkeys(["", " 1", "1.0", "2147483648", "1\n"])
    assert_column_results(
        spark, fields.strict_integer, {"+07": 7, "-2147483648": -(2**31), **invalid}
    )


def test_country_codes_are_distinct_values_of_third_subfield(spark):
    expected = {
        "1#A#xa#r;1#B#XA;1#C;1#D##r;##XB": ["XA", "XB"],
        "1#A;x#y": [],
        None: None,
    }
    assert_column_results(spark, fields.country_codes, expected)


def test_tone_value_accepts_only_plain_decimals(spark):
    invalid = dict.fromkeys(["", "NaN,1", "n/a", "+1", "1.", ".5", "1e3", " 1"])
    assert_column_results(
        spark, fields.tone_value, {"-1.5,2,3": -1.5, "4": 4.0, **invalid}
    )


def test_document_must_be_exactly_one_json_value(spark):
    # Deliberately invalid input.
    invalid = dict.fromkeys(
        ["", "[1", "[1] x", "[1][2]", "[1],[2]", "[1]]", "['1']", "[1,]", "{}"]
    )
    expected = {" [1,\n 2] ": [1, 2], '[1, "x"]': [1, None], "[]": [], **invalid}

    def parse_int_array(col):
        return json_text.json_elements(json_text.parse_json_value(col)).try_cast(
            "array<int>"
        )

    assert_column_results(spark, parse_int_array, expected)


def test_list_entry_requires_string_topic_and_keeps_last_duplicate_key(spark):
    expected = {
        '{"topic":"A","count":1,"topic":"B","count":2}': ("B", 2),
        '{"topic":"A","topic":{"x":1},"count":1,"count":[1]}': (None, None),
        '{"topic":["a"],"count":1.5}': (None, None),
        '{"topic":true,"count":"7"}': (None, 7),
        r'{"t\u006fpic":"{\"x\":1}\\","count":null}': ('{"x":1}\\', None),
        '{"topic":""}': ("", None),
        '"topic"': (None, None),
    }
    assert_column_results(
        spark,
        lambda col: json_text.list_entry(json_text.parse_json_value(col)),
        expected,
    )


def test_characters_that_skip_normalization_are_nfc_stable_in_any_context():
    skipped_chars = re.findall(
        f"[{names._COMPOSED_CHAR_RANGES}]", "".join(map(chr, range(0xD800)))
    )
    nfd_suffixes = {
        unicodedata.normalize("NFD", chr(code_point))[1:]
        for code_point in range(0xD800)
    }
    assert all(unicodedata.is_normalized("NFC", char) for char in skipped_chars)
    assert not any(map(unicodedata.combining, skipped_chars))
    assert not set(skipped_chars) & set("".join(nfd_suffixes))

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keytally.functions.counts import decode_count, encode_count
from keytally.functions.instants import format_instant, parse_instant, utc_day
from keytally.functions.payloads import (
    FieldKind,
    as_double,
    as_int,
    as_long,
    parse_json_fields,
    json_object,
)
from keytally.functions.text import UNICODE_WORD, delimited_field, tokenize
from keytally.operators.records import evaluate_once
from tests.builders import make_df

LAYOUT = {"name": FieldKind.TEXT, "amount": FieldKind.NUMBER}


def evaluate(spark, inputs, expression, data_type="string") -> dict:
    """Evaluate ``expression`` on column ``x`` and return a dict mapping each input to its result."""
    table = (
        make_df(spark, [(value,) for value in inputs], f"x {data_type}")
        .select("x", expression.alias("y"))
        .toArrow()
    )
    return dict(zip(table["x"].to_pylist(), table["y"].to_pylist()))


def test_tokenize_keeps_leading_and_drops_trailing_empty_tokens(spark):
    expected = {
        "Hello, World!": ["hello", "world"],
        " hi": ["", "hi"],
        "": [""],
        "!!!": [],
        "\n": [],
        "a\n b\n": ["a", "b"],
        "don't a_b 42": ["don", "t", "a_b", "42"],
        "café": ["caf"],
        "İs King": ["i", "s", "king"],
        None: None,
    }
    assert evaluate(spark, expected, tokenize("x")) == expected


def test_tokenize_preserves_unicode_words(spark):
    expected = {
        " Café d'été": ["café", "d", "été"],
        "ΟΔΟΣ 東京-x_1": ["οδος", "東京", "x_1"],
        "": [],
        "🙂": [],
    }
    assert (
        evaluate(spark, expected, tokenize("x", UNICODE_WORD, drop_empty=True))
        == expected
    )


def test_delimited_fields_are_extracted_verbatim(spark):
    expected = {
        "a,red": "red",
        "a, red": " red",
        "a,red,x": "red",
        "a,": "",
        "a,,red": "",
        "a": None,
        None: None,
    }
    assert evaluate(spark, expected, delimited_field("x", 1)) == expected
    expected_first = {"a,red": "a", ",red": "", ",": "", "": "", "é": "é", None: None}
    assert evaluate(spark, expected_first, delimited_field("x", 0)) == expected_first
    expected_third = {"a,b": None, ",": None, ",,": "", "a,b,é,d": "é"}
    assert evaluate(spark, expected_third, delimited_field("x", 2)) == expected_third
    assert evaluate(spark, ["a|b.c"], delimited_field("x", 1, "|")) == {"a|b.c": "b.c"}


def test_instants_are_parsed_strictly_and_formatted_in_utc(spark):
    expected = {
        "2024-03-10T02:30:00Z": "2024-03-10T02:30:00Z",
        "2024-03-10T05:45:00.5Z": "2024-03-10T05:45:00.500Z",
        "2024-02-29T00:00:01.123999999Z": "2024-02-29T00:00:01.123Z",
        "2024-01-01T00:00:00.0009Z": "2024-01-01T00:00:00Z",
        "1969-12-31T23:59:59.9999Z": "1969-12-31T23:59:59.999Z",
        "0001-01-01T00:00:00.01Z": "0001-01-01T00:00:00.010Z",
    }
    invalid = [
        "2024-01-01",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00Z",
        "2024-01-01T00:00:00+02:00",
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
        "2024-01-01T00:00:00.Z",
        "2024-01-01T00:00:00.0123456789Z",
        "2024-01-01T00:00:00Z\n",
        None,
    ]
    expected.update(dict.fromkeys(invalid))
    assert (
        evaluate(spark, expected, format_instant(parse_instant(F.col("x")))) == expected
    )


def test_utc_day_returns_utc_date(spark):
    expected = {
        "2024-03-10T00:00:00Z": "2024-03-10",
        "1969-12-31T23:59:59.999Z": "1969-12-31",
    }
    assert (
        evaluate(spark, expected, utc_day(parse_instant(F.col("x"))).cast("string"))
        == expected
    )


def test_count_binary_encoding_round_trip(spark):
    counts = [0, 1, 258, -1, 2**63 - 1, -(2**63)]
    encoded = {count: count.to_bytes(8, "big", signed=True) for count in counts}
    assert evaluate(spark, counts, encode_count("x"), "bigint") == encoded
    decoded = {value: count for count, value in encoded.items()} | dict.fromkeys(
        [b"", b"\x01", b"\xff" * 9, None]
    )
    assert evaluate(spark, decoded, decode_count("x"), "binary") == decoded


def test_json_is_written_compactly_with_nulls(spark):
    expected = {
        'a"\\/\t\x1fé🙂': '{"name":"a\\"\\\\/\\t\\u001Fé🙂","n":1}',
        None: '{"name":null,"n":1}',
    }
    assert (
        evaluate(spark, expected, json_object(name=F.col("x"), n=F.lit(1))) == expected
    )


def parse_payloads(spark, payloads: list[str]) -> list:
    """Parse each payload with Spark into ``(name, amount)``, or None if the payload is invalid.

    ``amount`` is a (double, int, long) tuple, or None if the field is missing.
    """
    parsed_df = evaluate_once(
        make_df(spark, [(text,) for text in payloads], "x string"),
        "f",
        parse_json_fields("x", LAYOUT),
    )
    amount = F.col("f.amount")
    fields_df = parsed_df.select(
        F.isnull("f"),
        "f.name",
        amount.isNull(),
        as_double(amount),
        as_int(amount),
        as_long(amount),
    )
    return [
        None if row[0] else (row[1], None if row[2] else tuple(row[3:]))
        for row in fields_df.collect()
    ]


def parse_payload_in_python(payload: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        content = json.loads(
            payload,
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    if not isinstance(content, dict):
        return None
    name = content["name"] if isinstance(content.get("name"), str) else None
    if "amount" not in content:
        return name, None
    amount = content["amount"]
    if isinstance(amount, str) and re.fullmatch(
        r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", amount, re.ASCII
    ):
        amount = Decimal(amount)
    if amount is True:
        return name, (1.0, 1, 0)
    if not isinstance(amount, Decimal) or math.isinf(float(amount)):
        return name, (0.0, 0, 0)
    clamped = max(-(2**31), min(2**31 - 1, int(float(amount))))
    return name, (
        float(amount),
        clamped,
        int(amount) if -(2**63) <= int(amount) < 2**63 else 0,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_case_payloads_match_strict_parser(spark, ansi):
    # Synthetic payloads that are deliberately malformed or unusual.
    amounts = (
        '2.7 -2.7 "12" "-1.5e2" true "true" false null "abc" "" "+1" "01" "1d" "NaN" [1] {"amount":1} 1e400 "1e400" '
        "3000000000 -3e9 9007199254740993 9223372036854775807 9223372036854775808 -9223372036854775808 1E2 4.5e-07 "
        '1e19 "1e-999999999" 01 1. .5 +1 NaN Infinity tru'
    ).split()
    payloads = [
        template % amount
        for amount in amounts
        for template in ('{"name":"a","amount":%s}', '{ "amount": %s }')
    ]
    payloads += [
        *(
            "",
            " ",
            "null",
            "17",
            '"text"',
            "plain text",
            "{}",
            "[]",
            '[{"amount":1}]',
            "{'amount':1}",
            "{amount:1}",
        ),
        *(
            '{"amount":1',
            '{"amount":1,}',
            '{"amount":1} x',
            '{"amount":1}{}',
            '{"amount":1},{}',
            '{"amount":1}] [',
        ),
        *(
            '{"Amount":1}',
            '{"in":{"amount":1}}',
            '{"amount":1,"amount":2}',
            '{"amount":1,"amount":null}',
        ),
        *(
            '{"name":5,"amount":1}',
            '{"name":"a\tb","amount":1}',
            '{"name":"\\u00e9\\"\\/","\\u0061mount":1}',
        ),
        *(
            '{"name":"a:,}","amount":1}',
            '{"name":"","amount":1}\n',
            '{"amount":1,"x":"\\q"}',
            '{"amount":1}// note',
        ),
        *(
            '{"amount":1,"x":{"a":1,"a":2}}',
            '{"amount":{"a":1,"a":2},"name":"b"}',
            '{"amount":[{"b":{"a":1,"a":2}}]}',
        ),
    ]
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert dict(zip(payloads, parse_payloads(spark, payloads))) == {
            text: parse_payload_in_python(text) for text in payloads
        }
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(),
    st.floats(-1e15, 1e15),
    st.text(max_size=6),
    st.integers().map(str),
)


@st.composite
def _payloads(draw) -> str:
    content = draw(
        st.fixed_dictionaries(
            {}, optional={"name": _VALUES, "amount": _VALUES, "more": st.lists(_VALUES)}
        )
    )
    separators = draw(st.sampled_from([(",", ":"), (", ", ": ")]))
    text = json.dumps(content, separators=separators, ensure_ascii=draw(st.booleans()))
    return text[: len(text) - draw(st.sampled_from([0, 0, 0, 1, 3]))]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(payloads=st.lists(_payloads(), min_size=40, max_size=60))
def test_random_payloads_match_strict_parser(spark, payloads):
    assert parse_payloads(spark, payloads) == [
        parse_payload_in_python(text) for text in payloads
    ]

"""Tests for message decoding, validation and recovery. The corrupt payloads are synthetic."""

import math

from pyspark.sql.functions import concat, lit

from orderloom.operators.messages import (
    decode_order_items,
    judge_messages,
    recover_quarantined_sales,
)
from orderloom.operators.topic_audit import profile_schema_drift
from orderloom.schemas import ORDER_ITEM_COLUMNS
from tests.helpers import (
    multiset,
    frame,
    make_message,
    make_order_payload,
    collect_multiset,
)

TIME = "2024-07-15-09-00-00"
NULL_ITEM = (None, None, None, None)


def add_nested_fields(payload: bytes) -> bytes:
    nested = b'{"timestamp": 5, "price_per_unit": NaN, "note": "\\"timestamp\\": {"}'
    return b'{"before": %s, %s, "after": [%s]}' % (nested, payload[1:-1], nested)


# Each case is (payload, expected order item, expected quarantine reason).
CASES = [
    (make_order_payload(), (1, 1, 10.0, TIME), None),
    (
        make_order_payload(2**63 - 1, -(2**31), 0),
        (2**63 - 1, -(2**31), 0.0, TIME),
        None,
    ),
    (
        b' {"timestamp":"2024-07-15-09-00-00","gift":{"quantity":9},\n'
        b'"price_per_unit":25e-1,"quantity":3,"product_id":1,"product_id":2} ',
        (2, 3, 2.5, TIME),
        None,
    ),
    (None, NULL_ITEM, "no_value"),
    (b"", NULL_ITEM, "no_value"),
    (b" ", NULL_ITEM, "not_object"),
    (b"null", NULL_ITEM, "not_object"),
    (b"ping", NULL_ITEM, "not_object"),
    (make_order_payload()[:-1], NULL_ITEM, "not_object"),
    (make_order_payload() + b"]", NULL_ITEM, "not_object"),
    (make_order_payload() + b",null]", NULL_ITEM, "not_object"),
    (make_order_payload() + make_order_payload(), NULL_ITEM, "not_object"),
    (make_order_payload(quantity="2")[:-1], NULL_ITEM, "not_object"),
    (b"[" + make_order_payload() + b"]", NULL_ITEM, "not_object"),
    (make_order_payload().replace(b'"', b"'"), NULL_ITEM, "not_object"),
    (make_order_payload().replace(b"2024", b"\xff"), NULL_ITEM, "not_object"),
    (b"{}", NULL_ITEM, "bad_product_id"),
    (
        make_order_payload().replace(b"product_id", b"Product_ID"),
        (None, 1, 10.0, TIME),
        "bad_product_id",
    ),
    (make_order_payload(product_id="1"), (None, 1, 10.0, TIME), "bad_product_id"),
    (make_order_payload(product_id=2**63), (None, 1, 10.0, TIME), "bad_product_id"),
    (
        make_order_payload(product_id={"quantity": 7}),
        (None, 1, 10.0, TIME),
        "bad_product_id",
    ),
    (make_order_payload(quantity=2.5), (1, None, 10.0, TIME), "bad_quantity"),
    (make_order_payload(quantity=2**31), (1, None, 10.0, TIME), "bad_quantity"),
    (make_order_payload(quantity=[1]), (1, None, 10.0, TIME), "bad_quantity"),
    (make_order_payload(price="10.0"), (1, 1, None, TIME), "bad_price"),
    (make_order_payload(price="NaN"), (1, 1, None, TIME), "bad_price"),
    (make_order_payload(price=1e39), (1, 1, None, TIME), "bad_price"),
    (make_order_payload(price=-math.inf), (1, 1, -math.inf, TIME), "bad_price"),
    (make_order_payload(timestamp=None), (1, 1, 10.0, None), "bad_timestamp"),
    (
        make_order_payload(timestamp=f" {TIME}"),
        (1, 1, 10.0, f" {TIME}"),
        "bad_timestamp",
    ),
    (
        make_order_payload(timestamp=1721005200),
        (1, 1, 10.0, "1721005200"),
        "bad_timestamp",
    ),
    (
        make_order_payload(timestamp=1721005200.25),
        (1, 1, 10.0, "1721005200.25"),
        "bad_timestamp",
    ),
    (
        make_order_payload(timestamp={"s": [1721005200.25, "}"]}),
        (1, 1, 10.0, '{"s": [1721005200.25, "}"]}'),
        "bad_timestamp",
    ),
    (make_order_payload(timestamp=math.nan), (1, 1, 10.0, "NaN"), "bad_timestamp"),
    (make_order_payload(timestamp='"1.5"'), (1, 1, 10.0, '"1.5"'), "bad_timestamp"),
    (
        b'{"timestamp": 1, "\\u0074imestamp" :\n-0.50 }',
        (None, None, None, "-0.50"),
        "bad_product_id",
    ),
    (
        add_nested_fields(make_order_payload(price="NaN")),
        (1, 1, None, TIME),
        "bad_price",
    ),
    (
        add_nested_fields(make_order_payload(price=1e39)),
        (1, 1, None, TIME),
        "bad_price",
    ),
    (
        add_nested_fields(make_order_payload(timestamp=1721005200.25)),
        (1, 1, 10.0, "1721005200.25"),
        "bad_timestamp",
    ),
]


def make_messages(spark, payloads):
    return frame(
        spark, "order_messages", [make_message(*pair) for pair in enumerate(payloads)]
    )


def test_fields_are_decoded_independently(spark):
    validated_df = judge_messages(
        make_messages(spark, [payload for payload, _, _ in CASES])
    )
    rows = (
        validated_df.orderBy("msg_offset")
        .select("value", *ORDER_ITEM_COLUMNS, "reason")
        .collect()
    )
    assert [(row[0], tuple(row[1:-1]), row[-1]) for row in rows] == CASES


def test_canonical_format_decoding_matches_json_parser(sample):
    # A leading space makes a payload non-canonical without changing its meaning.
    messages_df = sample.order_messages()
    padded_df = messages_df.withColumn("value", concat(lit(b" "), "value"))
    assert (
        decode_order_items(messages_df)
        .exceptAll(decode_order_items(padded_df))
        .isEmpty()
    )


def test_unquoted_nan_price_is_preserved(spark):
    row = judge_messages(
        make_messages(spark, [make_order_payload(price=math.nan)])
    ).first()
    assert math.isnan(row.price_per_unit)
    assert row.reason == "bad_price"


def test_keep_overflow_decodes_out_of_range_price_as_infinity(spark):
    payloads = [
        make_order_payload(price=1e39),
        make_order_payload(price=-(10**39)),
        add_nested_fields(make_order_payload(price="Infinity")),
    ]
    items_df = decode_order_items(make_messages(spark, payloads), keep_overflow=True)
    assert collect_multiset(items_df, "price_per_unit") == multiset(
        (math.inf,), (-math.inf,), (None,)
    )


def test_schema_drift_uses_last_value_of_duplicate_key_in_wide_message(spark):
    fields = b",".join(b'"f%d": 1' % i for i in range(50_000))
    drift_df = profile_schema_drift(
        make_messages(spark, [b'{%s, "f0": "text"}' % fields])
    )
    assert collect_multiset(drift_df, "json_type") == {
        ("number",): 49_999,
        ("string",): 1,
    }


def test_recovers_only_simple_formatting_errors(spark):
    unrecoverable_payloads = [
        make_order_payload(quantity=2.5),
        make_order_payload(quantity="two"),
        make_order_payload(price="NaN"),
        make_order_payload()[:-1],
        None,
    ]
    recoverable_payload = make_order_payload("7", "-2", "2.25", "2024/7/15 9:00")
    recovered_df = recover_quarantined_sales(
        make_messages(spark, [recoverable_payload, *unrecoverable_payloads])
    )
    assert list(map(tuple, recovered_df.select(*ORDER_ITEM_COLUMNS).collect())) == [
        (7, -2, 2.25, TIME)
    ]

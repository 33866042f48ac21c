"""Decoding payment messages (JSON) and payment lines (comma-separated) into
typed transactions, with undecodable input set aside with a reason."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.sources.delimited import (
    INTEGER_TEXT,
    PLAIN_DECIMAL_TEXT,
    TIME_TEXT,
    split_fields,
    strip,
    typed_or_reject,
)

PAYMENT_TYPES = ("CSH", "CRD")
#: Keys of a payment message with their types.
MESSAGE_FIELDS = {
    "transactionId": "bigint",
    "eventTime": "bigint",
    "payeeId": "bigint",
    "beneficiaryId": "bigint",
    "paymentAmount": "decimal(18,4)",
    "paymentType": "string",
    "ingestionTimestamp": "bigint",
    "totalFare": "decimal(18,4)",
}
#: What a value may look like in JSON for each type.
JSON_KINDS = {"bigint": "BIGINT|VOID", "string": "STRING|VOID", "decimal(18,4)": r"BIGINT|DECIMAL\(.*\)|DOUBLE|FLOAT|VOID"}
LINE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def known_type(t) -> F.Column:
    """The payment type when it is exactly one of the known codes, else null."""
    return F.when(t.isin(*PAYMENT_TYPES), t)


def decode_messages(messages: DataFrame, seq: str = "msg_id", value: str = "value") -> tuple[DataFrame, DataFrame]:
    """JSON payment messages to transactions, and rejects with ``msg_id`` and a reason.

    A message must be one JSON object (surrounding white space ignored) whose
    ids and times are integers and whose amounts are numbers; transaction
    id, event time and payee are required. Unknown keys are ignored.
    """
    text = strip(F.col(value))
    # Inside an array, anything after the first object makes bad JSON or a second element.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    staged = messages.select(seq, text.alias("_text"), listed.alias("_json"))
    fields = {name: F.try_variant_get("_json", f"$[0].{name}", kind) for name, kind in MESSAGE_FIELDS.items()}
    right_kinds = [
        F.coalesce(
            F.schema_of_variant(F.try_variant_get("_json", f"$[0].{name}", "variant")).rlike(f"^({JSON_KINDS[kind]})$"), F.lit(True)
        )
        for name, kind in MESSAGE_FIELDS.items()
    ]
    well_formed = F.col("_json").isNotNull() & F.try_variant_get("_json", "$[1]", "variant").isNull() & reduce(and_, right_kinds)
    staged = staged.select("*", F.struct(*(column.alias(name) for name, column in fields.items())).alias("_m"), well_formed.alias("_ok"))

    def too_large(name: str) -> F.Column:
        """A number that is there but does not fit."""
        given = F.schema_of_variant(F.try_variant_get("_json", f"$[0].{name}", "variant"))
        return F.col(f"_m.{name}").isNull() & F.coalesce(given != "VOID", F.lit(False))

    amount, fare = F.col("_m.paymentAmount"), F.col("_m.totalFare")
    checks = [
        (F.col("_text").isNull() | ~F.col("_text").startswith("{") | ~F.col("_text").endswith("}"), "not a JSON object"),
        (~F.col("_ok"), "bad JSON or wrong value type"),
        (
            F.col("_m.transactionId").isNull() | F.col("_m.eventTime").isNull() | F.col("_m.payeeId").isNull(),
            "missing required field",
        ),
        (
            too_large("paymentAmount") | too_large("totalFare"),
            "amount out of range",
        ),
    ]
    cols = [
        F.col(seq).alias("arrival_seq"),
        F.col("_m.transactionId").alias("transaction_id"),
        F.col("_m.eventTime").alias("event_time"),
        F.col("_m.payeeId").alias("payee_id"),
        F.col("_m.beneficiaryId").alias("beneficiary_id"),
        amount.alias("payment_amount"),
        known_type(F.col("_m.paymentType")).alias("payment_type"),
        F.col("_m.ingestionTimestamp").alias("ingestion_ts"),
        fare.alias("total_fare"),
    ]
    return typed_or_reject(staged, checks, cols, [seq])


def decode_lines(lines: DataFrame, seq: str = "line_no", line: str = "line") -> tuple[DataFrame, DataFrame]:
    """``id,time,payee,beneficiary,type,amount,ingestion_ms,fare`` lines to
    transactions, and rejects with ``line_no`` and a reason.

    Trailing empty fields are dropped, then exactly eight fields are needed;
    nothing is trimmed. The time is ``yyyy-MM-dd HH:mm:ss`` in UTC.
    """
    f = split_fields(F.col(line), ",", drop_trailing_empty=True)
    staged = lines.select(seq, F.col(line).alias("_line"), f.alias("_f"))

    def g(i: int):
        return F.get("_f", i)

    ts = F.try_to_timestamp(g(1), F.lit(LINE_TIME_FORMAT))
    ints = [0, 2, 3, 6]
    decs = [5, 7]
    checks = [
        (F.col("_line").isNull() | (F.col("_line") == "") | (F.size("_f") != 8), "wrong field count"),
    ]
    for i in ints:
        checks.append((~g(i).rlike(INTEGER_TEXT) | g(i).try_cast("bigint").isNull(), f"bad integer in field {i + 1}"))
    for i in decs:
        checks.append((~g(i).rlike(PLAIN_DECIMAL_TEXT) | g(i).try_cast("decimal(18,4)").isNull(), f"bad decimal in field {i + 1}"))
    checks.append((~g(1).rlike(TIME_TEXT) | ts.isNull(), "bad time"))
    cols = [
        F.col(seq).alias("arrival_seq"),
        g(0).try_cast("bigint").alias("transaction_id"),
        F.unix_millis(ts).alias("event_time"),
        g(2).try_cast("bigint").alias("payee_id"),
        g(3).try_cast("bigint").alias("beneficiary_id"),
        g(5).try_cast("decimal(18,4)").alias("payment_amount"),
        known_type(g(4)).alias("payment_type"),
        g(6).try_cast("bigint").alias("ingestion_ts"),
        g(7).try_cast("decimal(18,4)").alias("total_fare"),
    ]
    return typed_or_reject(staged, checks, cols, [seq])

"""Parsing the rule-change feed into a typed rule log.

A feed line is either a JSON object (when it starts with ``{``) or nine
comma-separated fields ``id,state,keys,unique,field,aggregate,operator,limit,
minutes`` where brackets are decoration and keys are joined by ``&``. Lines
that cannot be used are set aside with a reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.rulefields import COUNT_FIELDS, PAYMENT_KEY_FIELDS

RULE_STATES = ("ACTIVE", "PAUSE", "DELETE", "CONTROL")
AGGREGATES = ("SUM", "AVG", "MIN", "MAX")
CONTROL_TYPES = (
    "CLEAR_STATE_ALL",
    "CLEAR_STATE_ALL_STOP",
    "DELETE_RULES_ALL",
    "EXPORT_RULES_CURRENT",
)
# Limit operators: JSON enum name and the symbol stored in the rule log.
OPERATOR_SYMBOLS = {
    "EQUAL": "=",
    "NOT_EQUAL": "!=",
    "GREATER_EQUAL": ">=",
    "LESS_EQUAL": "<=",
    "GREATER": ">",
    "LESS": "<",
}

RULE_JSON_SCHEMA = (
    "ruleId string, ruleState string, groupingKeyNames array<string>, "
    "`unique` array<string>, aggregateFieldName string, "
    "aggregatorFunctionType string, limitOperatorType string, `limit` string, "
    "windowMinutes string, controlType string, _corrupt_record string"
)

INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

RULE_LOG_COLUMNS = (
    "seq",
    "effective_at",
    "rule_id",
    "rule_state",
    "grouping_key_names",
    "aggregate_field_name",
    "aggregator_function_type",
    "limit_operator_type",
    "limit",
    "window_minutes",
    "control_type",
)


def _symbol_of(name: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in OPERATOR_SYMBOLS.items() for x in kv])
    return F.element_at(m, name)


def _bad_number(text: Column, pattern: str) -> Column:
    return text.isNotNull() & ~text.rlike(pattern)


def parse_rule_feed(
    feed: DataFrame,
    key_fields: Sequence[str] | None = PAYMENT_KEY_FIELDS,
    measure_fields: Sequence[str] | None = PAYMENT_KEY_FIELDS,
    line_col: str = "line",
) -> tuple[DataFrame, DataFrame]:
    """Split a rule feed into ``(rule_log, rejects)``.

    ``feed`` carries ``seq``, ``effective_at`` and the raw line. Keys and
    measures must name one of ``key_fields`` / ``measure_fields`` (or a
    counting pseudo-field); pass ``None`` to accept any name.
    A rule may leave out its measure, aggregate, operator, limit or window: it is
    stored and exported with nulls and never fires.
    Rejects carry ``seq``, ``line`` and ``reason``.
    """
    line = F.col(line_col)
    is_json = line.startswith("{")
    js = F.from_json(
        line, RULE_JSON_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}
    )

    # Inside an array, anything after the object makes bad JSON or a second element.
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    one_object = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()

    fields = F.split(F.regexp_replace(F.translate(line, "()", ""), r",+\z", ""), ",", -1)
    n_fields = F.when(line == "", F.lit(0)).otherwise(F.size(fields))

    def fld(i: int) -> Column:
        return F.get(fields, i)

    plain_keys = F.when(fld(2) == "", F.array().cast("array<string>")).otherwise(F.split(fld(2), "&", -1))

    parsed = feed.select(
        "*",
        is_json.alias("_is_json"),
        F.when(is_json, js).alias("_js"),
        F.when(is_json, one_object).alias("_one_object"),
        n_fields.alias("_n"),
        F.when(is_json, js["ruleId"]).otherwise(fld(0)).alias("_id_text"),
        F.when(is_json, js["ruleState"]).otherwise(F.upper(fld(1))).alias("_state"),
        F.when(is_json, F.coalesce(js["groupingKeyNames"], F.array().cast("array<string>")))
        .otherwise(plain_keys)
        .alias("_keys"),
        F.when(is_json, js["aggregateFieldName"]).otherwise(F.nullif(fld(4), F.lit(""))).alias("_field"),
        F.when(is_json, js["aggregatorFunctionType"])
        .otherwise(F.nullif(F.upper(fld(5)), F.lit("")))
        .alias("_agg"),
        F.when(is_json, _symbol_of(js["limitOperatorType"])).otherwise(F.nullif(fld(6), F.lit(""))).alias("_op"),
        F.when(is_json, js["limitOperatorType"]).otherwise(fld(6)).alias("_op_text"),
        F.when(is_json, js["limit"]).otherwise(F.nullif(fld(7), F.lit(""))).alias("_limit_text"),
        F.when(is_json, js["windowMinutes"]).otherwise(F.nullif(fld(8), F.lit(""))).alias("_minutes_text"),
        F.when(is_json, js["controlType"]).alias("_control"),
    )

    rule_id = F.col("_id_text").try_cast("int")
    limit = F.col("_limit_text").try_cast("decimal(18,4)")
    minutes = F.col("_minutes_text").try_cast("int")
    state = F.col("_state")

    key_ok = F.lit(True)
    if key_fields is not None:
        allowed = F.array(*[F.lit(k) for k in key_fields])
        key_ok = F.forall(F.col("_keys"), lambda k: F.array_contains(allowed, k))
    field = F.col("_field")
    field_ok = F.lit(True) if measure_fields is None else field.isin(*measure_fields, *COUNT_FIELDS)
    known_ops = list(OPERATOR_SYMBOLS.values())
    agg, op, op_text = F.col("_agg"), F.col("_op"), F.col("_op_text")
    op_given = op_text.isNotNull() & (op_text != "")
    not_control = state != "CONTROL"

    reason = (
        F.when(F.col("_is_json") & (F.col("_js._corrupt_record").isNotNull() | ~F.col("_one_object")), "bad json")
        .when(~F.col("_is_json") & (F.col("_n") != 9), "wrong field count")
        .when(_bad_number(F.col("_id_text"), INT_TEXT) | (F.col("_id_text").isNotNull() & rule_id.isNull()), "bad rule id")
        .when(
            _bad_number(F.col("_limit_text"), DECIMAL_TEXT) | (F.col("_limit_text").isNotNull() & limit.isNull()),
            "bad limit",
        )
        .when(
            _bad_number(F.col("_minutes_text"), INT_TEXT)
            | (F.col("_minutes_text").isNotNull() & (minutes.isNull() | (minutes < 0))),
            "bad window",
        )
        .when(state.isNull() | ~state.isin(*RULE_STATES), "unknown state")
        .when((state == "CONTROL") & ~F.col("_is_json"), "plain-text control")
        .when(
            (state == "CONTROL") & (F.col("_control").isNull() | ~F.col("_control").isin(*CONTROL_TYPES)),
            "unknown control type",
        )
        .when(not_control & rule_id.isNull(), "missing rule id")
        .when(~agg.isin(*AGGREGATES), "unknown aggregate")
        .when(op_given & (op.isNull() | ~op.isin(*known_ops)), "unknown operator")
        .when(field.isNotNull() & ~field_ok, "unknown measure")
        .when(not_control & ~key_ok, "unknown key")
    )

    checked = parsed.withColumn("_reason", reason)
    rules = checked.where(F.col("_reason").isNull()).select(
        "seq",
        "effective_at",
        rule_id.alias("rule_id"),
        state.alias("rule_state"),
        F.col("_keys").alias("grouping_key_names"),
        F.col("_field").alias("aggregate_field_name"),
        F.col("_agg").alias("aggregator_function_type"),
        F.col("_op").alias("limit_operator_type"),
        limit.alias("limit"),
        minutes.alias("window_minutes"),
        F.col("_control").alias("control_type"),
    )
    rejects = checked.where(F.col("_reason").isNotNull()).select(
        "seq", F.col(line_col).alias("line"), F.col("_reason").alias("reason")
    )
    return rules, rejects

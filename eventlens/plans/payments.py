"""Payment rule jobs: each function reads the tables from ``data_dir`` and
returns the job's result as a DataFrame.

The rule feed is parsed into a rule log, the log into rule versions, and the
payments are fanned out to the rules and judged over trailing windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.rulefields import compare, key_text
from eventlens.operators import rules as R
from eventlens.operators.ranking import exact_quantiles, positions_within
from eventlens.operators.spells import spell_starts
from eventlens.operators.trailing import count_with_reset, trailing_stats, with_window, arrival_stats
from eventlens.session import stored, use_utc
from eventlens.sources.rules import RULE_LOG_COLUMNS, parse_rule_feed
from eventlens.sources.tables import read_table

PAYMENT_FIELDS = (
    "transaction_id",
    "event_time",
    "payee_id",
    "beneficiary_id",
    "payment_amount",
    "payment_type",
    "ingestion_ts",
    "total_fare",
)


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, "payments")


def rule_log(spark: SparkSession, data_dir: str) -> DataFrame:
    rules, _ = parse_rule_feed(read_table(use_utc(spark), data_dir, "rule_feed"))
    return rules


def rule_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted rule messages as a typed rule log."""
    return rule_log(spark, data_dir).select(*RULE_LOG_COLUMNS)


def rule_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule messages that were set aside, with the reason."""
    _, rejects = parse_rule_feed(read_table(use_utc(spark), data_dir, "rule_feed"))
    return rejects


def rule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule versions with their validity intervals."""
    return R.rule_versions(rule_log(spark, data_dir)).select(
        "seq", "rule_id", "rule_state", "valid_from", "valid_to"
    )


# --- per-payee trailing aggregates over 20 minutes ---------------------------

TRAILING_MINUTES = 20


def _payee_stats(spark: SparkSession, data_dir: str, value) -> DataFrame:
    rows = payments(spark, data_dir).select("arrival_seq", "payee_id", "event_time", value.alias("_v"))
    rows = with_window(rows, TRAILING_MINUTES)
    return trailing_stats(rows, ["payee_id"], "event_time", "arrival_seq", "_w_ms", "_v")


def trailing_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trailing 20-minute sum of amounts per payee, ties by arrival."""
    s = _payee_stats(spark, data_dir, F.col("payment_amount"))
    return s.select("arrival_seq", "payee_id", F.col("f_sum").cast("decimal(28,4)").alias("value"))


def trailing_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 20-minute mean amount per payee, rounded half-up to 8 places."""
    s = _payee_stats(spark, data_dir, F.col("payment_amount"))
    # Narrow operands keep enough fractional digits for the half-up rounding.
    mean = F.when(F.col("f_cnt") > 0, F.col("f_sum").cast("decimal(28,4)") / F.col("f_cnt").cast("decimal(10,0)"))
    return s.select("arrival_seq", "payee_id", mean.cast("decimal(22,8)").alias("value"))


def trailing_min(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _payee_stats(spark, data_dir, F.col("payment_amount"))
    return s.select("arrival_seq", "payee_id", F.col("f_min").cast("decimal(18,4)").alias("value"))


def trailing_max(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _payee_stats(spark, data_dir, F.col("payment_amount"))
    return s.select("arrival_seq", "payee_id", F.col("f_max").cast("decimal(18,4)").alias("value"))


def trailing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the trailing 20 minutes per payee, whatever their amounts."""
    s = _payee_stats(spark, data_dir, F.lit(1).cast("decimal(24,4)"))
    return s.select("arrival_seq", "payee_id", F.col("f_cnt").cast("bigint").alias("value"))


RESET_LIMIT = 3


def trailing_count_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a payee's trailing 20-minute count reaches 3, then forget its history."""
    rows = payments(spark, data_dir).select(
        "arrival_seq",
        "payee_id",
        "event_time",
        F.lit(TRAILING_MINUTES * 60_000).cast("bigint").alias("_w_ms"),
        F.lit(">=").alias("_op"),
        F.lit(RESET_LIMIT).cast("decimal(18,4)").alias("_limit"),
        F.lit("SUM").alias("_agg"),
        F.lit(True).alias("_judge"),
    )
    res = count_with_reset(
        rows, ["payee_id"], "event_time", "arrival_seq", "_w_ms", "_op", "_limit", "_agg", "_judge",
        carry=["arrival_seq", "payee_id"],
    )
    return res.where("r_fired").select("arrival_seq", "payee_id", F.col("r_value").cast("bigint").alias("value"))


def trailing_as_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 20-minute sum per payee over payments that had already arrived."""
    rows = with_window(
        payments(spark, data_dir).select("arrival_seq", "payee_id", "event_time", "payment_amount"),
        TRAILING_MINUTES,
    )
    s = arrival_stats(rows, ["payee_id"], "event_time", "arrival_seq", "_w_ms", "payment_amount", carry=["arrival_seq"])
    return s.select("arrival_seq", "payee_id", F.col("f_sum").cast("decimal(28,4)").alias("value"))


def dedupe_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of payments equal in every business field (first arrival kept).

    Grouping on all eight fields is a hash aggregate with a map-side partial
    step, so a heavily redelivered transaction never gathers in one place.
    """
    p = payments(spark, data_dir)
    kept = p.groupBy(*PAYMENT_FIELDS).agg(F.min("arrival_seq").alias("arrival_seq"))
    return kept.select("arrival_seq", *PAYMENT_FIELDS)


# --- key text and thresholds --------------------------------------------------

DYNAMIC_KEY_NAMES = ("payment_type", "payee_id")


def dynamic_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grouping-key text of each payment for the key list [payment_type, payee_id]."""
    return payments(spark, data_dir).select("arrival_seq", key_text(list(DYNAMIC_KEY_NAMES)).alias("key"))


THRESHOLDS = ((">", "100"), (">=", "100"), ("<", "0"), ("<=", "12.5"), ("=", "50"), ("!=", "50"))


def threshold_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment's amount against several (operator, limit) pairs."""
    pairs = F.array(
        *[F.struct(F.lit(op).alias("op"), F.lit(lim).cast("decimal(18,4)").alias("limit")) for op, lim in THRESHOLDS]
    )
    p = payments(spark, data_dir).select("arrival_seq", "payment_amount", F.explode(pairs).alias("_p"))
    return p.select(
        "arrival_seq",
        F.col("_p.op").alias("op"),
        F.col("_p.limit").alias("limit"),
        compare(F.col("payment_amount"), F.col("_p.op"), F.col("_p.limit")).alias("fired"),
    )


# --- rule evaluation ----------------------------------------------------------


def _alert_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("rule_id").cast("int").alias("rule_id"),
        "arrival_seq",
        "transaction_id",
        "key",
        F.col("value").cast("decimal(38,8)").alias("value"),
    )


def rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every breach of the currently stored ACTIVE rules, over all payments."""
    ev = R.current_rule_evaluations(payments(spark, data_dir), rule_log(spark, data_dir))
    return _alert_columns(ev.where("fired"))


def rule_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every evaluation of the current rules, fired or not, with a readable line."""
    return trace_lines(R.current_rule_evaluations(payments(spark, data_dir), rule_log(spark, data_dir)))


def trace_lines(ev: DataFrame) -> DataFrame:
    """Evaluations shaped as trace rows with a readable line."""
    line = F.format_string(
        "rule %s key %s value %s %s",
        F.col("rule_id"),
        F.col("key"),
        F.coalesce(F.col("value").cast("string"), F.lit("null")),
        F.when(F.col("fired"), F.lit("FIRED")).otherwise(F.lit("not fired")),
    )
    return ev.select(
        F.col("rule_id").cast("int").alias("rule_id"),
        "arrival_seq",
        "key",
        F.col("value").cast("decimal(38,8)").alias("value"),
        "fired",
        line.alias("line"),
    )


def rule_lifecycle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the rule history: versions judge payments in their intervals."""
    ev = R.lifecycle_evaluations(payments(spark, data_dir), rule_log(spark, data_dir))
    return ev.where("fired").select(
        F.col("rule_id").cast("int").alias("rule_id"),
        "rule_seq",
        "arrival_seq",
        "transaction_id",
        "key",
        F.col("value").cast("decimal(38,8)").alias("value"),
    )


def rule_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule and UTC day: alerts, distinct keys and the largest value."""
    ev = R.lifecycle_evaluations(payments(spark, data_dir), rule_log(spark, data_dir)).where("fired")
    day = F.to_date(F.timestamp_millis("event_time"))
    return ev.groupBy(F.col("rule_id").cast("int").alias("rule_id"), day.alias("day")).agg(
        F.count("*").alias("alerts"),
        F.count_distinct("key").alias("keys"),
        F.max("value").cast("decimal(38,8)").alias("max_value"),
    )


INCIDENT_BLOCK_MS = 6 * 3_600_000


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts folded into incidents: per rule and key, one for each unbroken spell.

    An alert goes on with the incident before it if it lies within its own
    rule version's window of the last alert.
    """
    ev = R.lifecycle_evaluations(payments(spark, data_dir), rule_log(spark, data_dir), extra=["window_minutes"])
    return incidents(stored(ev.where("fired"), "alerts"))


def incidents(alerts: DataFrame) -> DataFrame:
    """``alert_incidents`` over given alerts, which are read twice."""
    window = F.col("window_minutes").cast("bigint") * 60_000
    spells = spell_starts(alerts, ["rule_id", "key"], ["event_time", "arrival_seq"], window, INCIDENT_BLOCK_MS, "started_ms")
    out = spells.groupBy("rule_id", "key", "started_ms").agg(
        F.min_by("arrival_seq", F.struct("event_time", "arrival_seq")).alias("first_arrival_seq"),
        F.max("event_time").alias("ended_ms"),
        F.count("*").alias("alerts"),
        F.max("value").cast("decimal(38,8)").alias("max_value"),
    )
    rule = F.col("rule_id").cast("int").alias("rule_id")
    return out.select(rule, "first_arrival_seq", "key", "started_ms", "ended_ms", "alerts", "max_value")


def _all_stored_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules stored after both rule feeds, paused ones included.

    The messages of ``rule_updates`` are numbered on from those of
    ``rule_feed``, which come first where both take effect at the same time.
    """
    feed, updates = (read_table(use_utc(spark), data_dir, name) for name in ("rule_feed", "rule_updates"))
    last, first = feed.agg(F.max("seq")).first()[0], updates.agg(F.min("seq")).first()[0]
    if last is not None and first is not None:
        updates = updates.withColumn("seq", F.col("seq") - F.lit(first) + F.lit(last + 1))
    rules, _ = parse_rule_feed(feed.unionByName(updates))
    return R.stored_rules(R.rule_versions(R.small_table(rules)))


CALIBRATION_PERMILLES = (10, 500, 900, 990, 999)


def rule_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How high each stored rule's trailing values run, to set its limit before it is activated."""
    values = R.trailing_values(payments(spark, data_dir), _all_stored_rules(spark, data_dir))
    found = exact_quantiles(values, "rule_id", "value", CALIBRATION_PERMILLES)
    return found.select(F.col("rule_id").cast("int").alias("rule_id"), "permille", "value", F.col("size").alias("payments"))


def key_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored rule and UTC day, the grouping keys by evaluations and alerts; paused rules are judged too."""
    ev = R.evaluate_all(payments(spark, data_dir), _all_stored_rules(spark, data_dir))
    day = F.to_date(F.timestamp_millis("event_time")).alias("day")
    keys = ev.groupBy(F.col("rule_id").cast("int").alias("rule_id"), day, "key").agg(
        F.count("*").alias("evaluations"), F.count_if("fired").alias("alerts")
    )
    keys = stored(keys, "key-loads")
    totals = stored(keys.groupBy("rule_id", "day").agg(F.sum("evaluations").alias("_all")), "rule-loads")
    ranked = positions_within(keys, ["rule_id", "day"], [F.desc("evaluations"), F.desc("alerts"), F.col("key")])
    share = (F.col("evaluations") / F.col("_all")).alias("share")
    return ranked.join(totals, ["rule_id", "day"]).select("rule_id", "day", "key", "evaluations", "alerts", share, "position")


def rule_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each payment per rule version in force at its event time."""
    fanned = R.fan_out(payments(spark, data_dir), R.rule_versions(rule_log(spark, data_dir)), bounded=True)
    return fanned.select(
        "arrival_seq", F.col("rule_id").cast("int").alias("rule_id"), "rule_seq", "rule_state", "key"
    )


def rules_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rules_in_force(payments(spark, data_dir), rule_log(spark, data_dir))


def rules_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules stored at each export command."""
    return R.rules_export(rule_log(spark, data_dir)).select(
        "export_seq", F.col("rule_id").cast("int").alias("rule_id"), "rule_seq", "rule_state"
    )


def rules_export_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON message per exported rule, as published on the export output."""
    ex = R.rules_export(rule_log(spark, data_dir))
    return ex.select("export_seq", "rule_id", F.to_json(R.rule_json_struct()).alias("value"))


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flagship alert as one nested JSON message."""
    p = payments(spark, data_dir)
    log = rule_log(spark, data_dir)
    ev = R.current_rule_evaluations(p, log, extra=list(PAYMENT_FIELDS)).where("fired")
    versions = R.rule_versions(log).select([F.col(c).alias(f"v_{c}") for c in ("seq", "rule_id", "rule_state", *R.RULE_PARAMS)])
    versions = R.small_table(versions)
    if versions.count() <= R.MAX_LITERAL_RULES:
        versions = F.broadcast(versions)
    joined = ev.join(versions, ev["rule_seq"] == versions["v_seq"])
    msg = F.struct(
        F.col("rule_id").alias("ruleId"),
        R.rule_json_struct("v_").alias("violatedRule"),
        F.col("key").alias("key"),
        R.payment_json_struct().alias("triggeringEvent"),
        F.col("value").alias("triggeringValue"),
    )
    return joined.select(F.col("rule_id").cast("int").alias("rule_id"), "arrival_seq", F.to_json(msg).alias("value"))


def alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per second in each 60-second window of payment event time."""
    ev = R.current_rule_evaluations(payments(spark, data_dir), rule_log(spark, data_dir)).where("fired")
    w = F.window(F.timestamp_millis("event_time"), "60 seconds")
    out = ev.groupBy(w.alias("w")).agg(F.count("*").alias("alerts"))
    return out.select(
        F.col("w.end").alias("window_end"), "alerts", (F.col("alerts") / F.lit(60.0)).alias("per_second")
    )


LATENCY_CLOCK = "2026-04-01 00:00:00"


def latency_average(spark: SparkSession, data_dir: str, clock: str = LATENCY_CLOCK) -> DataFrame:
    """Mean evaluation latency per 10-second event-time window, one sample per fan-out row."""
    spark = use_utc(spark)
    fanned = R.fan_out(payments(spark, data_dir), R.rule_versions(rule_log(spark, data_dir)), bounded=True)
    now = F.unix_millis(F.to_timestamp(F.lit(clock)))
    w = F.window(F.timestamp_millis("event_time"), "10 seconds")
    out = fanned.groupBy(w.alias("w")).agg(
        F.avg((now - F.col("ingestion_ts")).cast("double")).alias("avg_latency_ms"),
        F.count("*").alias("samples"),
    )
    return out.select(F.col("w.end").alias("window_end"), "avg_latency_ms", "samples")


INGESTION_CLOCK_MS = 1775001600000


def ingestion_stamp(spark: SparkSession, data_dir: str, clock_ms: int | None = INGESTION_CLOCK_MS) -> DataFrame:
    """Overwrite the ingestion time with the processing clock (fixed, or now)."""
    clock = F.lit(clock_ms).cast("bigint") if clock_ms is not None else F.unix_millis(F.current_timestamp())
    return payments(spark, data_dir).select("arrival_seq", "transaction_id", clock.alias("ingestion_ts"))


def event_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch ms to timestamp, floored to the second, formatted and parsed back."""
    spark = use_utc(spark)
    ts = F.timestamp_millis("event_time")
    sec = F.date_trunc("second", ts)
    text = F.date_format(sec, "yyyy-MM-dd HH:mm:ss")
    back = F.unix_millis(F.to_timestamp(text, "yyyy-MM-dd HH:mm:ss"))
    return payments(spark, data_dir).select(
        "arrival_seq", ts.alias("ts"), sec.alias("ts_second"), text.alias("text"), back.alias("back_ms")
    )


# --- reference SQL (DuckDB) for the queries whose result SQL states exactly ---

_PAYEE_FRAME = (
    "q.payee_id = p.payee_id AND q.event_time BETWEEN p.event_time - 1200000 AND p.event_time "
    "AND (q.event_time < p.event_time OR q.arrival_seq <= p.arrival_seq)"
)
TRAILING_SUM_SQL = (
    "SELECT arrival_seq, payee_id, CAST((SELECT sum(q.payment_amount) FROM payments q WHERE "
    + _PAYEE_FRAME
    + ") AS DECIMAL(28,4)) AS value FROM payments p"
)
TRAILING_AVG_SQL = (
    "SELECT arrival_seq, payee_id, CAST((SELECT round(sum(q.payment_amount) / count(q.payment_amount), 8) "
    "FROM payments q WHERE " + _PAYEE_FRAME + ") AS DECIMAL(22,8)) AS value FROM payments p"
)
TRAILING_MIN_SQL = (
    "SELECT arrival_seq, payee_id, (SELECT min(q.payment_amount) FROM payments q WHERE "
    + _PAYEE_FRAME
    + ") AS value FROM payments p"
)
TRAILING_MAX_SQL = (
    "SELECT arrival_seq, payee_id, (SELECT max(q.payment_amount) FROM payments q WHERE "
    + _PAYEE_FRAME
    + ") AS value FROM payments p"
)
TRAILING_COUNT_SQL = (
    "SELECT arrival_seq, payee_id, (SELECT count(*) FROM payments q WHERE " + _PAYEE_FRAME + ") AS value FROM payments p"
)
TRAILING_AS_ARRIVED_SQL = (
    "SELECT arrival_seq, payee_id, CAST((SELECT sum(q.payment_amount) FROM payments q WHERE "
    "q.payee_id = p.payee_id AND q.event_time BETWEEN p.event_time - 1200000 AND p.event_time "
    "AND q.arrival_seq <= p.arrival_seq) AS DECIMAL(28,4)) AS value FROM payments p"
)
DEDUPE_PAYMENTS_SQL = (
    "SELECT min(arrival_seq) AS arrival_seq, transaction_id, event_time, payee_id, beneficiary_id, "
    "payment_amount, payment_type, ingestion_ts, total_fare FROM payments "
    "GROUP BY transaction_id, event_time, payee_id, beneficiary_id, payment_amount, payment_type, ingestion_ts, total_fare"
)
DYNAMIC_KEY_SQL = (
    "SELECT arrival_seq, '{payment_type=' || coalesce(payment_type, 'null') || ';payee_id=' "
    "|| coalesce(CAST(payee_id AS VARCHAR), 'null') || '}' AS key FROM payments"
)
THRESHOLD_CHECK_SQL = (
    "SELECT arrival_seq, t.op, CAST(t.lim AS DECIMAL(18,4)) AS \"limit\", coalesce(CASE t.op "
    "WHEN '>' THEN payment_amount > t.lim WHEN '>=' THEN payment_amount >= t.lim "
    "WHEN '<' THEN payment_amount < t.lim WHEN '<=' THEN payment_amount <= t.lim "
    "WHEN '=' THEN payment_amount = t.lim WHEN '!=' THEN payment_amount <> t.lim END, false) AS fired "
    "FROM payments, (VALUES ('>', 100.0), ('>=', 100.0), ('<', 0.0), ('<=', 12.5), ('=', 50.0), ('!=', 50.0)) t(op, lim)"
)
INGESTION_STAMP_SQL = "SELECT arrival_seq, transaction_id, CAST(1775001600000 AS BIGINT) AS ingestion_ts FROM payments"
EVENT_TIME_COLUMNS_SQL = (
    "SELECT arrival_seq, make_timestamp(event_time * 1000) AS ts, "
    "make_timestamp((event_time - ((event_time % 1000) + 1000) % 1000) * 1000) AS ts_second, "
    "strftime(make_timestamp((event_time - ((event_time % 1000) + 1000) % 1000) * 1000), '%Y-%m-%d %H:%M:%S') AS text, "
    "event_time - ((event_time % 1000) + 1000) % 1000 AS back_ms FROM payments"
)

ORACLE_SQL = {
    "trailing_sum": TRAILING_SUM_SQL,
    "trailing_avg": TRAILING_AVG_SQL,
    "trailing_min": TRAILING_MIN_SQL,
    "trailing_max": TRAILING_MAX_SQL,
    "trailing_count": TRAILING_COUNT_SQL,
    "trailing_as_arrived": TRAILING_AS_ARRIVED_SQL,
    "dedupe_payments": DEDUPE_PAYMENTS_SQL,
    "dynamic_key": DYNAMIC_KEY_SQL,
    "threshold_check": THRESHOLD_CHECK_SQL,
    "ingestion_stamp": INGESTION_STAMP_SQL,
    "event_time_columns": EVENT_TIME_COLUMNS_SQL,
}

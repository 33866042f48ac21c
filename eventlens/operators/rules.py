"""Dynamic threshold rules over payments: versions, fan-out and evaluation.

A rule names grouping keys, a measure, an aggregate, an operator, a limit and
a trailing window in minutes. The rule log (see ``sources.rules``) turns into
*versions* with validity intervals; payments are copied once per rule version
that applies to them (the fan-out), and each copy is judged against the
trailing aggregate of its key.

All rules are evaluated in one pass: the rule id, the rule's chain of history
and the key values are the partition key of one trailing-window computation,
so rules with different keys share a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.rulefields import (
    COUNT_FIELD,
    COUNT_FIELDS,
    COUNT_WITH_RESET_FIELD,
    MEASURE_TYPE,
    compare,
    key_text,
    key_text_for,
    key_values_for,
    measure_for,
)
from eventlens.operators.frames import frame_stats
from eventlens.operators.intervals import interval_join
from eventlens.operators.trailing import arrival_stats, count_with_reset
from eventlens.sources.rules import OPERATOR_SYMBOLS

MAX_CONTROL_COMMANDS = 10_000

RULE_PARAMS = (
    "grouping_key_names",
    "aggregate_field_name",
    "aggregator_function_type",
    "limit_operator_type",
    "limit",
    "window_minutes",
)


def _order(at: str, seq: str) -> Column:
    return F.struct(F.col(at).alias("at"), F.col(seq).alias("seq"))


def _first_of(a: Column, b: Column) -> Column:
    """The earlier of two (at, seq) structs; a null means none."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.least(a, b))


def rule_versions(rule_log: DataFrame) -> DataFrame:
    """One row per ACTIVE or PAUSE message: that version and its validity.

    ``valid_to`` is the time of the first later message (in
    ``(effective_at, seq)`` order) that stores or deletes the same rule id, or
    a ``DELETE_RULES_ALL`` command. Versions also carry the closing message
    (``closed_at``, ``closed_seq``) and their chain of unbroken history:
    consecutive versions of one rule id with equal keys, measure and window,
    each closed by the next; ``chain_start`` and ``chain_end`` bound it.
    """
    per_rule = rule_log.where(
        F.col("rule_state").isin("ACTIVE", "PAUSE", "DELETE") & F.col("rule_id").isNotNull()
    )
    by_rule = Window.partitionBy("rule_id").orderBy("effective_at", "seq")
    per_rule = per_rule.withColumn("_next", F.lead(_order("effective_at", "seq")).over(by_rule))
    versions = per_rule.where(F.col("rule_state").isin("ACTIVE", "PAUSE"))

    wipes = rule_log.where(
        (F.col("rule_state") == "CONTROL") & (F.col("control_type") == "DELETE_RULES_ALL")
    ).select(F.col("effective_at").alias("_w_at"), F.col("seq").alias("_w_seq"))
    if wipes.count() > MAX_CONTROL_COMMANDS:
        raise ValueError("too many DELETE_RULES_ALL commands in the rule log")
    later = (F.col("_w_at") > F.col("effective_at")) | (
        (F.col("_w_at") == F.col("effective_at")) & (F.col("_w_seq") > F.col("seq"))
    )
    next_wipe = (
        versions.select("seq", "effective_at")
        .join(F.broadcast(wipes), later, "inner")
        .groupBy("seq")
        .agg(F.min(F.struct(F.col("_w_at").alias("at"), F.col("_w_seq").alias("seq"))).alias("_wipe"))
    )
    versions = versions.join(next_wipe, "seq", "left")
    closer = _first_of(F.col("_next"), F.col("_wipe"))
    versions = versions.select(
        "*",
        closer["at"].alias("valid_to"),
        closer["at"].alias("closed_at"),
        closer["seq"].alias("closed_seq"),
    ).drop("_next", "_wipe")

    by_version = Window.partitionBy("rule_id").orderBy("effective_at", "seq")
    same_shape = (
        (F.lag("grouping_key_names").over(by_version) == F.col("grouping_key_names"))
        & (F.lag("aggregate_field_name").over(by_version) == F.col("aggregate_field_name"))
        & (F.lag("window_minutes").over(by_version) == F.col("window_minutes"))
    )
    continues = F.coalesce(
        (F.lag("closed_seq").over(by_version) == F.col("seq")) & same_shape, F.lit(False)
    )
    versions = versions.withColumn("_break", F.when(continues, 0).otherwise(1))
    versions = versions.withColumn(
        "chain_no",
        F.sum("_break").over(by_version.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    chain = Window.partitionBy("rule_id", "chain_no")
    versions = versions.select(
        "*",
        F.min("effective_at").over(chain).alias("chain_start"),
        F.max_by(F.col("valid_to"), _order("effective_at", "seq")).over(chain).alias("chain_end"),
    ).drop("_break")
    return versions.select(
        "seq",
        "rule_id",
        "rule_state",
        F.col("effective_at").alias("valid_from"),
        "valid_to",
        *RULE_PARAMS,
        "closed_at",
        "closed_seq",
        "chain_no",
        "chain_start",
        "chain_end",
    )


def stored_rules(versions: DataFrame) -> DataFrame:
    """Versions still in force at the end of the log, paused ones included."""
    return versions.where(F.col("valid_to").isNull())


def current_rules(versions: DataFrame) -> DataFrame:
    """Versions still in force at the end of the log, in state ACTIVE."""
    return stored_rules(versions).where(F.col("rule_state") == "ACTIVE")


def clear_times(rule_log: DataFrame) -> list[int]:
    """Epoch-ms times of ``CLEAR_STATE_ALL`` commands (a small control list)."""
    clears = rule_log.where(
        (F.col("rule_state") == "CONTROL") & (F.col("control_type") == "CLEAR_STATE_ALL")
    ).select(F.unix_millis("effective_at").alias("c"))
    rows = clears.limit(MAX_CONTROL_COMMANDS + 1).collect()
    if len(rows) > MAX_CONTROL_COMMANDS:
        raise ValueError("too many CLEAR_STATE_ALL commands in the rule log")
    return sorted({r["c"] for r in rows})


def clear_epoch(ts_ms: Column, clears: list[int]) -> Column:
    """How many clears happened at or before ``ts_ms``."""
    if not clears:
        return F.lit(0).cast("bigint")
    total = F.lit(0)
    for c in clears:
        total = total + F.when(ts_ms >= F.lit(c), 1).otherwise(0)
    return total.cast("bigint")


MAX_LITERAL_RULES = 2_000


def _rule_side(versions: DataFrame, bounded: bool) -> DataFrame:
    return versions.select(
        F.col("seq").alias("rule_seq"),
        "rule_id",
        "rule_state",
        *RULE_PARAMS,
        "chain_no",
        (F.unix_millis("valid_from") if bounded else F.lit(None).cast("bigint")).alias("_from_ms"),
        (F.unix_millis("valid_to") if bounded else F.lit(None).cast("bigint")).alias("_to_ms"),
    )


def small_table(df: DataFrame, max_rows: int = MAX_LITERAL_RULES) -> DataFrame:
    """Materialize a small control table (rule log, versions) once.

    Later plans then start from local rows instead of re-reading and
    re-parsing the feed for every action. Above ``max_rows`` the table is
    left as it is.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return df.sparkSession.createDataFrame(rows, df.schema)


def _rule_params(r, fields) -> Column:
    cols = []
    for f in fields:
        v = r[f.name]
        if f.name == "grouping_key_names":
            lit = F.array(*[F.lit(x) for x in v]) if v else F.array()
        else:
            lit = F.lit(v)
        cols.append(lit.cast(f.dataType).alias(f.name))
    return F.struct(*cols)


def _by_key_list(rows, make) -> Column:
    """``CASE grouping_key_names WHEN [...] THEN make(names)`` over the distinct key lists."""
    lists = sorted({tuple(r["grouping_key_names"] or []) for r in rows})
    expr = None
    for names in lists:
        target = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
        cond = F.col("grouping_key_names") == target
        expr = F.when(cond, make(list(names))) if expr is None else expr.when(cond, make(list(names)))
    return expr


def _by_measure(rows) -> Column:
    """The measure column named by each row's rule, over the distinct measures."""
    fields = sorted({r["aggregate_field_name"] for r in rows if r["aggregate_field_name"]})
    expr = None
    for field in fields:
        value = F.lit(1).cast(MEASURE_TYPE) if field in COUNT_FIELDS else F.col(field).try_cast(MEASURE_TYPE)
        cond = F.col("aggregate_field_name") == F.lit(field)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast(MEASURE_TYPE)


def _key_values(names: list[str]) -> Column:
    return F.array(*[F.col(n).cast("string") for n in names]) if names else F.array().cast("array<string>")


def _literal_rules(side: DataFrame):
    """The rule side as literal rows, if it is small enough (else None).

    Rules are control data: a few rows that every task can carry in its plan,
    which turns the fan-out into a filter-and-explode with no join at all.
    """
    rows = side.limit(MAX_LITERAL_RULES + 1).collect()
    if len(rows) > MAX_LITERAL_RULES or not rows:
        return None
    return rows


def _window_ms() -> Column:
    return F.coalesce(F.col("window_minutes").cast("bigint") * 60_000, F.lit(0).cast("bigint"))


def may_fire(judge: Column) -> Column:
    """``judge``, but never for a rule without a window."""
    return judge & F.col("window_minutes").isNotNull()


def fan_out(payments: DataFrame, versions: DataFrame, bounded: bool = True, ts: str = "event_time") -> DataFrame:
    """Copy each payment once per rule version applying to it.

    With ``bounded`` a version applies to payments whose event time lies in
    its validity interval; otherwise every version applies to every payment.
    Adds the rule columns, the key values and key text, the measure and the
    window length in milliseconds.

    A small rule side travels as a literal array that each row filters by its
    event time and explodes; a large one goes through ``interval_join``.
    """
    side = _rule_side(versions, bounded)
    rows = _literal_rules(side)
    if rows is not None:
        if bounded:
            joined = interval_join(payments, ts, side, "_from_ms", "_to_ms").select(
                *payments.columns, *[f.name for f in side.schema.fields]
            )
        else:
            arr = F.array(*[_rule_params(r, side.schema.fields) for r in rows])
            joined = payments.select("*", F.explode(arr).alias("_r")).select(*payments.columns, "_r.*")
        return joined.select(
            *payments.columns,
            "rule_seq",
            "rule_id",
            "rule_state",
            *RULE_PARAMS,
            "chain_no",
            _by_key_list(rows, _key_values).alias("_key_vals"),
            _by_key_list(rows, key_text).alias("key"),
            _by_measure(rows).alias("_v"),
            _window_ms().alias("_w_ms"),
        )
    joined = interval_join(payments, ts, side, "_from_ms", "_to_ms")
    return joined.select(
        *payments.columns,
        "rule_seq",
        "rule_id",
        "rule_state",
        *RULE_PARAMS,
        "chain_no",
        key_values_for(F.col("grouping_key_names")).alias("_key_vals"),
        key_text_for(F.col("grouping_key_names")).alias("key"),
        measure_for(F.col("aggregate_field_name")).alias("_v"),
        _window_ms().alias("_w_ms"),
    )


def verdict(stats: DataFrame) -> DataFrame:
    """Add the aggregate ``value`` of each frame and whether the rule ``fired``."""
    agg = F.col("aggregator_function_type")
    limit = F.col("limit").cast("decimal(38,8)")
    op = F.col("limit_operator_type")
    # Narrow operands keep 14 fractional digits in the quotient before the
    # half-up rounding to 8 places.
    avg = F.when(
        F.col("f_cnt") > 0, F.col("f_sum").cast("decimal(28,4)") / F.col("f_cnt").cast("decimal(10,0)")
    )
    out = "decimal(38,8)"
    value = (
        F.when(agg == "SUM", F.col("f_sum").cast(out))
        .when(agg == "MIN", F.col("f_min").cast(out))
        .when(agg == "MAX", F.col("f_max").cast(out))
        .when(agg == "AVG", avg.cast(out))
    )
    hit = F.when(
        agg == "AVG", compare(F.col("f_sum").cast("decimal(38,8)"), op, limit * F.col("f_cnt"))
    ).otherwise(compare(value, op, limit))
    fired = F.col("_judge") & (F.col("f_cnt") > 0) & hit
    return stats.withColumn("value", value).withColumn("fired", F.coalesce(fired, F.lit(False)))


def evaluate(
    fanned: DataFrame,
    partition: list[str],
    judge: Column,
    carry: list[str],
    order: str = "event_time",
    seq: str = "arrival_seq",
    ts: str = "event_time",
) -> DataFrame:
    """Judge every fanned-out row; returns ``carry`` plus ``value`` and ``fired``.

    ``partition`` lists the columns that delimit one history (at least the rule
    id and ``_key_vals``). ``judge`` says which rows may fire (ACTIVE versions).
    ``order`` is ``event_time`` (frames by event time, ties by arrival) or
    ``arrival`` (a row sees only rows that arrived before it).
    """
    # The key text travels anyway; the hash tells apart the few keys that print alike, and sorts fast.
    partition = ["_kh", *(c for c in partition if c != "_key_vals"), "key"]
    rows = fanned.withColumn("_judge", may_fire(judge)).withColumn("_kh", F.xxhash64("_key_vals"))
    resets = rows.where(F.col("aggregate_field_name") == COUNT_WITH_RESET_FIELD)
    normal = rows.where(~F.col("aggregate_field_name").eqNullSafe(COUNT_WITH_RESET_FIELD))

    need = list(dict.fromkeys([*carry, "aggregator_function_type", "limit_operator_type", "limit", "_judge"]))
    # Only the columns the verdict needs travel through the sorts.
    normal = normal.select(*dict.fromkeys([*partition, ts, seq, "_w_ms", "_v", *need]))
    if order == "arrival":
        stats = arrival_stats(normal, partition, ts, seq, "_w_ms", "_v", carry=need)
    else:
        stats = frame_stats(normal, partition, ts, seq, "_w_ms", "_v", "aggregator_function_type")
    judged = verdict(stats).select(*carry, "value", "fired")

    reset_out = count_with_reset(
        resets,
        partition,
        ts,
        seq,
        "_w_ms",
        "limit_operator_type",
        "limit",
        "aggregator_function_type",
        "_judge",
        carry=carry,
        arrival_order=(order == "arrival"),
    ).select(*carry, F.col("r_value").alias("value"), F.col("r_fired").alias("fired"))
    return judged.unionByName(reset_out)


def trailing_values(payments: DataFrame, versions: DataFrame) -> DataFrame:
    """``rule_id`` and ``value`` of every version on every payment, whatever its limit.

    Counting rules count on without a reset. Versions without a measure,
    aggregate or window have no values.
    """
    usable = versions.dropna(subset=["aggregate_field_name", "aggregator_function_type", "window_minutes"])
    resets = F.col("aggregate_field_name") == COUNT_WITH_RESET_FIELD
    usable = usable.withColumn("aggregate_field_name", F.when(resets, COUNT_FIELD).otherwise(F.col("aggregate_field_name")))
    fanned = fan_out(payments, small_table(usable), bounded=False).withColumn("_judge", F.lit(False))
    need = ["rule_id", "rule_seq", "key", "event_time", "arrival_seq", "_w_ms", "_v"]
    need += ["aggregator_function_type", "limit_operator_type", "limit", "_judge"]
    fanned = fanned.select(*need, F.xxhash64("_key_vals").alias("_kh"))
    keys = ["_kh", "rule_id", "rule_seq", "key"]
    stats = frame_stats(fanned, keys, "event_time", "arrival_seq", "_w_ms", "_v", "aggregator_function_type")
    return verdict(stats).select("rule_id", "value").where("value is not null")


ALERT_CARRY = ["rule_id", "rule_seq", "arrival_seq", "transaction_id", "key", "event_time"]


def current_rule_evaluations(
    payments: DataFrame, rule_log: DataFrame, extra: list[str] | None = None, order: str = "event_time"
) -> DataFrame:
    """Every (payment, current ACTIVE rule) evaluation, fired or not."""
    return evaluate_all(payments, current_rules(rule_versions(small_table(rule_log))), extra, order)


def evaluate_all(payments: DataFrame, versions: DataFrame, extra: list[str] | None = None, order: str = "event_time") -> DataFrame:
    """Every (payment, version) evaluation, each version judging all payments."""
    fanned = fan_out(payments, small_table(versions), bounded=False)
    carry = list(dict.fromkeys(ALERT_CARRY + (extra or [])))
    return evaluate(fanned, ["rule_id", "rule_seq", "_key_vals"], F.lit(True), carry, order=order)


def lifecycle_evaluations(
    payments: DataFrame,
    rule_log: DataFrame,
    order: str = "event_time",
    seq: str = "arrival_seq",
    extra: list[str] | None = None,
) -> DataFrame:
    """Replay the whole rule history: each version judges payments in its interval.

    A rule's history starts with its chain (pauses and limit changes keep it;
    deletes and changes of keys, measure or window restart it), and each
    ``CLEAR_STATE_ALL`` starts a new epoch of history for every rule.
    """
    rule_log = small_table(rule_log)
    versions = small_table(rule_versions(rule_log))
    clears = clear_times(rule_log)
    fanned = fan_out(payments, versions, bounded=True).withColumn(
        "_epoch", clear_epoch(F.col("event_time"), clears)
    )
    carry = list(dict.fromkeys(["rule_id", "rule_seq", seq, "transaction_id", "key", "event_time"] + (extra or [])))
    return evaluate(
        fanned,
        ["rule_id", "chain_no", "_epoch", "_key_vals"],
        F.col("rule_state") == "ACTIVE",
        carry,
        order=order,
        seq=seq,
    )


def rules_in_force(payments: DataFrame, rule_log: DataFrame) -> DataFrame:
    """Per payment, how many ACTIVE and PAUSE versions were in force."""
    side = _rule_side(small_table(rule_versions(small_table(rule_log))), True)
    rows = _literal_rules(side)
    t = F.col("event_time")
    if rows is not None:
        # A sum of per-version interval tests: plain expressions, compiled
        # with the rest of the stage.
        def in_force(r) -> Column:
            ok = F.lit(True)
            if r["_from_ms"] is not None:
                ok = ok & (t >= F.lit(r["_from_ms"]))
            if r["_to_ms"] is not None:
                ok = ok & (t < F.lit(r["_to_ms"]))
            return F.when(ok, 1).otherwise(0)

        def count(state: str) -> Column:
            terms = [in_force(r) for r in rows if r["rule_state"] == state]
            total = F.lit(0)
            for term in terms:
                total = total + term
            return total.cast("bigint")

        return payments.select("arrival_seq", count("ACTIVE").alias("n_active"), count("PAUSE").alias("n_paused"))
    fanned = interval_join(
        payments.select("arrival_seq", "event_time"), "event_time", side, "_from_ms", "_to_ms", how="left"
    )
    return fanned.groupBy("arrival_seq").agg(
        F.count(F.when(F.col("rule_state") == "ACTIVE", 1)).alias("n_active"),
        F.count(F.when(F.col("rule_state") == "PAUSE", 1)).alias("n_paused"),
    )


def rules_export(rule_log: DataFrame) -> DataFrame:
    """For each ``EXPORT_RULES_CURRENT`` command, the versions stored at that moment."""
    versions = rule_versions(rule_log)
    exports = rule_log.where(
        (F.col("rule_state") == "CONTROL") & (F.col("control_type") == "EXPORT_RULES_CURRENT")
    ).select(F.col("seq").alias("export_seq"), F.col("effective_at").alias("_e_at"))
    if exports.count() > MAX_CONTROL_COMMANDS:
        raise ValueError("too many EXPORT_RULES_CURRENT commands in the rule log")
    cmd = F.struct(F.col("_e_at").alias("at"), F.col("export_seq").alias("seq"))
    stored = (_order("valid_from", "seq") < cmd) & (
        F.col("closed_seq").isNull() | (F.struct(F.col("closed_at").alias("at"), F.col("closed_seq").alias("seq")) > cmd)
    )
    return versions.join(F.broadcast(exports), stored, "inner").select(
        "export_seq",
        "rule_id",
        F.col("seq").alias("rule_seq"),
        "rule_state",
        *RULE_PARAMS,
    )


OPERATOR_NAMES = {v: k for k, v in OPERATOR_SYMBOLS.items()}


def rule_json_struct(prefix: str = "") -> Column:
    """A rule version as the nested record used in exported messages."""
    names = F.create_map(*[F.lit(x) for kv in OPERATOR_NAMES.items() for x in kv])
    def c(n: str) -> Column:
        return F.col(f"{prefix}{n}")

    return F.struct(
        c("rule_id").alias("ruleId"),
        c("rule_state").alias("ruleState"),
        c("grouping_key_names").alias("groupingKeyNames"),
        c("aggregate_field_name").alias("aggregateFieldName"),
        c("aggregator_function_type").alias("aggregatorFunctionType"),
        F.element_at(names, c("limit_operator_type")).alias("limitOperatorType"),
        c("limit").alias("limit"),
        c("window_minutes").alias("windowMinutes"),
    )


def payment_json_struct() -> Column:
    """A payment row under the message field names."""
    return F.struct(
        F.col("transaction_id").alias("transactionId"),
        F.col("event_time").alias("eventTime"),
        F.col("payee_id").alias("payeeId"),
        F.col("beneficiary_id").alias("beneficiaryId"),
        F.col("payment_amount").alias("paymentAmount"),
        F.col("payment_type").alias("paymentType"),
        F.col("ingestion_ts").alias("ingestionTimestamp"),
        F.col("total_fare").alias("totalFare"),
    )

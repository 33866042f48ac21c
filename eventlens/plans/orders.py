"""Book-order jobs: parse space-separated order lines, total per name in SQL,
rank globally and write the result with a custom separator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.ranking import global_positions
from eventlens.session import run_dir, use_utc
from eventlens.sources.delimited import DECIMAL_TEXT, INTEGER_TEXT, split_fields, strip, typed_or_reject
from eventlens.sources.tables import read_table

SINK_SEPARATOR = " | "
TOTALS_SQL = "SELECT name, SUM(price) AS total FROM orders GROUP BY name ORDER BY total DESC, name"
SCAN_SQL = "SELECT id, name, price FROM orders WHERE price >= 100"


def parse_orders(lines: DataFrame, trim: bool = True) -> tuple[DataFrame, DataFrame]:
    """``id name book price`` lines to typed rows, and rejects with a reason.

    Fields are split at single spaces and must be exactly four; with
    ``trim`` surrounding white space of the line is removed first.
    """
    line = strip(F.col("line")) if trim else F.col("line")
    f = split_fields(line, " ")
    staged = lines.select("line_no", "line", f.alias("_f"))
    id_t, price_t = F.get("_f", 0), F.get("_f", 3)
    checks = [
        (F.size("_f") != 4, "wrong field count"),
        (~id_t.rlike(INTEGER_TEXT) | id_t.try_cast("bigint").isNull(), "bad id"),
        (~price_t.rlike(DECIMAL_TEXT), "bad price"),
    ]
    cols = [
        "line_no",
        id_t.try_cast("bigint").alias("id"),
        F.get("_f", 1).alias("name"),
        F.get("_f", 2).alias("book"),
        price_t.try_cast("double").alias("price"),
    ]
    return typed_or_reject(staged, checks, cols, ["line_no", "line"])


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    good, _ = parse_orders(read_table(use_utc(spark), data_dir, "order_lines"))
    return good


def delimited_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted order lines as typed rows (trimmed)."""
    return order_rows(spark, data_dir)


def delimited_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    _, bad = parse_orders(read_table(use_utc(spark), data_dir, "order_lines"))
    return bad


def totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy("name").agg(F.sum("price").alias("total"))


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total order price per customer name."""
    return totals(order_rows(spark, data_dir))


def ranked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer totals in one global order, largest first, ties by name."""
    ranked = global_positions(grouped_sum(spark, data_dir), [F.col("total").desc(), F.col("name").asc()])
    return ranked.select("position", "name", "total")


def write_delimited(rows: DataFrame, path: str, columns: list[str], sep: str = SINK_SEPARATOR) -> None:
    """Write ``columns`` as UTF-8 text lines joined by ``sep``: no header, no quoting."""
    rows.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in columns]).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def read_delimited(spark: SparkSession, path: str, sep: str = SINK_SEPARATOR) -> DataFrame:
    parts = split_fields(F.col("value"), sep) if len(sep) == 1 else F.split(F.col("value"), _literal(sep), 2)
    return spark.read.text(path).select(F.get(parts, 0).alias("name"), F.get(parts, 1).try_cast("double").alias("total"))


def _literal(sep: str) -> str:
    return "".join("\\" + ch if ch in ".|*+?()[]{}^$\\" else ch for ch in sep)


def delimited_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranked totals as ``name | total`` lines, then read them back."""
    path = f"{run_dir(spark, 'delimited_sink')}/totals"
    write_delimited(ranked_totals(spark, data_dir).orderBy("position"), path, ["name", "total"])
    return read_delimited(spark, path)


def book_orders_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order file, register it as ``orders``, total per name in SQL,
    sort, and write the result with the `` | `` separator."""
    spark = use_utc(spark)
    order_rows(spark, data_dir).select("id", "name", "book", "price").createOrReplaceTempView("orders")
    result = spark.sql(TOTALS_SQL)
    path = f"{run_dir(spark, 'book_orders_sql_job')}/totals"
    write_delimited(result, path, ["name", "total"])
    ranked = global_positions(result, [F.col("total").desc(), F.col("name").asc()])
    return ranked.select("position", "name", "total")


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register parsed orders as the view ``orders`` and scan it with SQL."""
    order_rows(spark, data_dir).select("id", "name", "book", "price").createOrReplaceTempView("orders")
    return spark.sql(SCAN_SQL)


# --- reference SQL (DuckDB) ---------------------------------------------------

_PARSED = (
    "(SELECT line_no, string_split(regexp_replace(line, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), ' ') AS f "
    "FROM order_lines)"
)
DELIMITED_INGEST_SQL = (
    "SELECT line_no, CAST(f[1] AS BIGINT) AS id, f[2] AS name, f[3] AS book, CAST(f[4] AS DOUBLE) AS price "
    f"FROM {_PARSED} WHERE len(f) = 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') "
    "AND regexp_full_match(f[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
)
GROUPED_SUM_SQL = f"SELECT name, sum(price) AS total FROM ({DELIMITED_INGEST_SQL}) GROUP BY name"
RANKED_TOTALS_SQL = (
    "SELECT row_number() OVER (ORDER BY total DESC, name) AS position, name, total FROM (" + GROUPED_SUM_SQL + ")"
)
SQL_OVER_VIEWS_SQL = f"SELECT id, name, price FROM ({DELIMITED_INGEST_SQL}) WHERE price >= 100"

ORACLE_SQL = {
    "delimited_ingest": DELIMITED_INGEST_SQL,
    "grouped_sum": GROUPED_SUM_SQL,
    "ranked_totals": RANKED_TOTALS_SQL,
    "book_orders_sql_job": RANKED_TOTALS_SQL,
    "delimited_sink": GROUPED_SUM_SQL,
    "sql_over_views": SQL_OVER_VIEWS_SQL,
}

"""Operators on raw log records.

Log files hold records ``session,time,item[,category]`` (clicks) and
``session,time,item,price,quantity`` (buys).  A line may hold several
records separated by blanks; each whitespace-free token is one record.
Trailing commas are deleted before splitting on commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.records import checked_long, field, record_fields, wall_clock, whole_number
from shoplens.functions.text import TOKEN_SEPARATORS


def log_records(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row per record of ``col``, with ``record`` (its text) and ``fields`` (split).

    Blank lines give no rows; the caller's other columns are carried along.
    """
    others = [c for c in lines.columns if c != col]
    tokens = lines.select(*others, F.explode(F.split(col, TOKEN_SEPARATORS)).alias("record"))
    records = tokens.where(F.col("record") != "")
    # Checks and columns read the fields many times; behind an explode they are split once per record.
    return records.select("*", F.explode(F.array(record_fields("record"))).alias("fields"))


def click_problem(fields: Column) -> Column:
    """Why a record cannot be read as a click, or null when it can."""
    return F.when(F.size(fields) < 3, F.lit("fewer than 3 fields")).when(
        wall_clock(field(fields, 1)).isNull(), F.lit("bad time")
    )


def buy_problem(fields: Column) -> Column:
    """Why a record cannot be read as a buy, or null when it can."""
    return (
        F.when(F.size(fields) < 3, F.lit("fewer than 3 fields"))
        .when(wall_clock(field(fields, 1)).isNull(), F.lit("bad time"))
        .when(F.size(fields) < 5, F.lit("fewer than 5 fields"))
        .when(checked_long(field(fields, 3)).isNull(), F.lit("price is not a 64-bit integer"))
        .when(checked_long(field(fields, 4)).isNull(), F.lit("quantity is not a 64-bit integer"))
    )


def fail_on(df: DataFrame, problem: Column, what: str) -> DataFrame:
    """Keep ``df`` unchanged but raise on the first row where ``problem`` is set.

    The check is a filter, so it stays in the plan even when later
    projections drop the columns it reads.
    """
    message = F.concat(F.lit(f"bad {what} record ("), problem, F.lit("): "), F.col("record"))
    return df.where(F.when(problem.isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def click_records(records: DataFrame) -> DataFrame:
    """Typed clicks ``(session_id, ts, item_id, category)`` from raw records.

    ``category`` is field 3 when present, else null.  The record kind is not
    checked, so a buy record also reads as a click.  A record with fewer than
    3 fields or a bad time raises.
    """
    f = F.col("fields")
    checked = fail_on(records, click_problem(f), "click")
    return checked.select(
        field(f, 0).alias("session_id"),
        wall_clock(field(f, 1)).alias("ts"),
        field(f, 2).alias("item_id"),
        field(f, 3).alias("category"),
    )


def buy_records(records: DataFrame) -> DataFrame:
    """Typed buys ``(session_id, ts, item_id, price, quantity)`` from raw records.

    Further fields are ignored.  A record with fewer than 5 fields, a bad
    time or a price or quantity that is not a 64-bit integer raises.
    """
    f = F.col("fields")
    checked = fail_on(records, buy_problem(f), "buy")
    return checked.select(
        field(f, 0).alias("session_id"),
        wall_clock(field(f, 1)).alias("ts"),
        field(f, 2).alias("item_id"),
        checked_long(field(f, 3)).alias("price"),
        checked_long(field(f, 4)).alias("quantity"),
    )


def classify_events(records: DataFrame) -> DataFrame:
    """``(item_id, kind)``: exactly 5 fields is a ``buy``, anything else a ``click``.

    Which file a record came from plays no part, and times and prices are
    not read.  A record with fewer than 3 fields raises.
    """
    f = F.col("fields")
    problem = F.when(F.size(f) < 3, F.lit("fewer than 3 fields"))
    checked = fail_on(records, problem, "log")
    kind = F.when(F.size(f) == 5, F.lit("buy")).otherwise(F.lit("click"))
    return checked.select(field(f, 2).alias("item_id"), kind.alias("kind"))


def bad_records(click_lines: DataFrame, buy_lines: DataFrame, col: str = "line") -> DataFrame:
    """``(source, path, line_no, record)``: every record the readers would reject.

    An empty result means the click and buy readers succeed on these lines.
    """
    def bad(lines: DataFrame, source: str, problem) -> DataFrame:
        records = log_records(lines.select("path", "line_no", col), col)
        return records.where(problem(F.col("fields")).isNotNull()).select(
            F.lit(source).alias("source"), "path", "line_no", "record"
        )

    return bad(click_lines, "clicks", click_problem).unionByName(
        bad(buy_lines, "buys", buy_problem)
    )


def _with_good(records: DataFrame, columns: dict[str, Column], needed: list[str]) -> DataFrame:
    typed = records.select("*", *[column.alias(name) for name, column in columns.items()])
    good = F.lit(True)
    for name in needed:
        good = good & F.col(name).isNotNull()
    return typed.withColumn("good", good)


def typed_clicks(records: DataFrame) -> DataFrame:
    """Records with the typed columns of a click, and ``good``: whether all but the category are there and valid."""
    f = F.col("fields")
    columns = {
        "session_id": whole_number(field(f, 0)), "ts": wall_clock(field(f, 1)), "item_id": field(f, 2), "category": field(f, 3),
    }
    return _with_good(records, columns, ["session_id", "ts", "item_id"])


def typed_buys(records: DataFrame) -> DataFrame:
    """Records with the typed columns of a buy, and ``good``: whether all of them are there and valid."""
    f = F.col("fields")
    columns = {
        "session_id": whole_number(field(f, 0)), "ts": wall_clock(field(f, 1)), "item_id": field(f, 2),
        "price": whole_number(field(f, 3)), "quantity": whole_number(field(f, 4)),
    }
    return _with_good(records, columns, list(columns))

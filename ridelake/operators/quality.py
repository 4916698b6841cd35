"""Declarative data-quality expectations over a whole table.

An expectation is a small spec (kind, column, arguments).  A suite of specs is
compiled into aggregate expressions and evaluated in **one** ``agg`` over the
table, so a suite costs one scan however many rules it has.  The aggregate
row is reshaped into one report row per expectation with
``inline(array(struct(...)))`` on the executors.

Report columns: expectation, column_name, element_count, missing_count,
unexpected_count, success.

Supported kinds:

- ``expect_table_columns_to_match_ordered_list`` (``column_list``): the
  column names equal the list, same order and case; types are not checked.
- ``expect_column_values_to_not_be_null`` (``column``): no nulls.
- ``expect_column_values_to_be_between`` (``column``, ``min_value``,
  ``max_value``, ``mostly``): non-null values within the inclusive bounds for at
  least ``mostly`` of the non-null values; a missing bound is open, a missing
  ``mostly`` is 1.0, NaN is out of range and a column without non-null values
  passes.

Unknown kinds, and rules that name a missing column, report success false with
null counts.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.schemas import BRONZE_COLUMNS

COLUMNS_ORDERED = "expect_table_columns_to_match_ordered_list"
NOT_NULL = "expect_column_values_to_not_be_null"
BETWEEN = "expect_column_values_to_be_between"

REPORT_COLUMNS = [
    "expectation",
    "column_name",
    "element_count",
    "missing_count",
    "unexpected_count",
    "success",
]


@dataclass(frozen=True)
class Expectation:
    kind: str
    column: str | None = None
    kwargs: dict = field(default_factory=dict, hash=False, compare=False)
    suite: str | None = None
    order: int | None = None


# The bronze suite: ordered columns, trip_id and ts not null, durations
# between 0 and 21600 seconds for at least 98% of non-null values.
BRONZE_SUITE = [
    Expectation(COLUMNS_ORDERED, None, {"column_list": list(BRONZE_COLUMNS)}),
    Expectation(NOT_NULL, "trip_id", {"column": "trip_id"}),
    Expectation(NOT_NULL, "ts", {"column": "ts"}),
    Expectation(
        BETWEEN,
        "duration_sec",
        {"column": "duration_sec", "min_value": 0, "max_value": 21600, "mostly": 0.98},
    ),
]


def suite_from_rules(rules: DataFrame, suite_name: str | None = None) -> list[Expectation]:
    """Read declared rules (suite_name, rule_order, expectation_type, column_name, kwargs).

    The rules table is configuration of bounded size, so it is collected.
    """
    if suite_name is not None:
        rules = rules.where(F.col("suite_name") == suite_name)
    out = []
    for r in rules.orderBy("suite_name", "rule_order").collect():
        try:
            kwargs = json.loads(r["kwargs"]) if r["kwargs"] else {}
        except ValueError:
            kwargs = {}
        if not isinstance(kwargs, dict):
            kwargs = {}
        out.append(
            Expectation(
                r["expectation_type"],
                r["column_name"] if r["column_name"] is not None else kwargs.get("column"),
                kwargs,
                r["suite_name"],
                r["rule_order"],
            )
        )
    return out


def _target(e: Expectation) -> str | None:
    return e.kwargs.get("column", e.column)


def _num(v) -> float | None:
    if v is None or isinstance(v, bool):
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _measures(df: DataFrame, e: Expectation, i: int) -> tuple[list[Column], tuple]:
    """Aggregates for expectation ``i`` and the report struct built from them."""
    columns = df.columns
    n = F.col("__rows")
    null_long = F.lit(None).cast("bigint")
    target = _target(e)
    known = e.kind in (COLUMNS_ORDERED, NOT_NULL, BETWEEN)
    if not known or (e.kind != COLUMNS_ORDERED and target not in columns):
        return [], (null_long, null_long, null_long, F.lit(False))
    if e.kind == COLUMNS_ORDERED:
        ok = list(columns) == list(e.kwargs.get("column_list") or [])
        return [], (n, null_long, null_long, F.lit(ok))
    c = F.col(f"`{target}`")
    miss = f"__m{i}"
    aggs = [F.count_if(c.isNull()).alias(miss)]
    if e.kind == NOT_NULL:
        m = F.col(miss)
        return aggs, (n, m, m, m == 0)
    kind = df.schema[target].dataType
    bounds = e.kwargs.get("min_value"), e.kwargs.get("max_value")
    dated = isinstance(kind, (T.DateType, T.TimestampType))
    lo, hi = (v if dated else _num(v) for v in bounds)
    mostly = _num(e.kwargs.get("mostly"))
    mostly = 1.0 if mostly is None else mostly
    if dated:
        # Bounds are dates or times as text; one that cannot be read lets nothing pass.
        c_present = c.isNotNull()
        lo, hi = (None if v is None else F.lit(str(v)).try_cast(kind) for v in (lo, hi))
        out = F.lit(False)
    elif not isinstance(kind, T.NumericType):
        # Text and other values are read as numbers; one that cannot be read is out of range.
        c = c.try_cast("double")
        out = c.isNull() | F.isnan(c)
        c_present = F.col(f"`{target}`").isNotNull()
    else:
        out = F.isnan(c)
        c_present = c.isNotNull()
    if lo is not None:
        out = out | (c < lo)
    if hi is not None:
        out = out | (c > hi)
    unexp = f"__u{i}"
    aggs.append(F.count_if(c_present & F.coalesce(out, F.lit(True))).alias(unexp))
    nonnull = n - F.col(miss)
    u = F.col(unexp)
    success = F.when(nonnull == 0, F.lit(True)).otherwise((nonnull - u) / nonnull >= F.lit(mostly))
    return aggs, (n, F.col(miss), u, success)


def _report(df: DataFrame, suite: list[Expectation], by: list[str]) -> DataFrame:
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    structs = []
    for i, e in enumerate(suite):
        a, (elements, missing, unexpected, success) = _measures(df, e, i)
        aggs.extend(a)
        structs.append(
            F.struct(
                F.lit(e.suite).cast("string").alias("suite_name"),
                F.lit(e.order).cast("int").alias("rule_order"),
                F.lit(e.kind).cast("string").alias("expectation"),
                F.lit(_target(e)).cast("string").alias("column_name"),
                elements.cast("bigint").alias("element_count"),
                missing.cast("bigint").alias("missing_count"),
                unexpected.cast("bigint").alias("unexpected_count"),
                success.alias("success"),
            )
        )
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return grouped.select(*[F.col(b) for b in by], F.inline(F.array(*structs)))


def validate(df: DataFrame, suite: list[Expectation]) -> DataFrame:
    """Evaluate a suite over the whole table in one scan; one report row per rule."""
    return _report(df, suite, []).select(*REPORT_COLUMNS)


def validate_by(df: DataFrame, suite: list[Expectation], by: list[str]) -> DataFrame:
    """Evaluate a suite separately per group (e.g. per event-date partition).

    One report row per (group, rule) over groups that have rows.
    """
    return _report(df, suite, by).select(*by, *REPORT_COLUMNS)


def expect_columns_ordered(df: DataFrame, column_list: list[str]) -> DataFrame:
    """Report: the column names equal ``column_list``, same order and case."""
    return validate(df, [Expectation(COLUMNS_ORDERED, None, {"column_list": list(column_list)})])


def expect_not_null(df: DataFrame, column: str) -> DataFrame:
    """Report: ``column`` has no nulls."""
    return validate(df, [Expectation(NOT_NULL, column, {"column": column})])


def expect_between(
    df: DataFrame, column: str, min_value: float | None = None, max_value: float | None = None, mostly: float = 1.0
) -> DataFrame:
    """Report: at least ``mostly`` of the non-null values lie in the inclusive range."""
    kwargs = {"column": column, "min_value": min_value, "max_value": max_value, "mostly": mostly}
    return validate(df, [Expectation(BETWEEN, column, kwargs)])


def run_name(run_ts: dt.datetime | str, suffix: str = "bronze") -> Column:
    """Run name ``YYYYMMDD-HHMMSS-<suffix>`` of a checkpoint run at ``run_ts`` (UTC)."""
    return F.concat(F.date_format(F.lit(run_ts).cast("timestamp"), "yyyyMMdd-HHmmss"), F.lit(f"-{suffix}"))


def validate_run(df: DataFrame, suite: list[Expectation], run_ts, suffix: str = "bronze") -> DataFrame:
    """A checkpoint run: the suite's report with the run's name on every row."""
    return validate(df, suite).withColumn("run_name", run_name(run_ts, suffix))


def validate_rules(df: DataFrame, rules: list[Expectation]) -> DataFrame:
    """Every declared rule against one table, with each suite's verdict.

    The report has one row per rule; the verdict window runs over that small
    report, not over the table.
    """
    verdict = F.min(F.col("success").cast("int")).over(Window.partitionBy("suite_name")) == 1
    return (
        _report(df, rules, [])
        .select("suite_name", "rule_order", *REPORT_COLUMNS)
        .withColumn("suite_success", verdict)
    )


def rule_violations(df: DataFrame, lo: int = 0, hi: int = 21600) -> DataFrame:
    """One row per (bronze row, broken row-level rule) of the bronze suite.

    Rules: trip_id_null, ts_null, duration_out_of_range (non-null and outside
    [lo, hi]).  A row breaking two rules is listed twice.
    """
    d = F.col("duration_sec")
    rules = F.array(
        F.when(F.col("trip_id").isNull(), F.lit("trip_id_null")),
        F.when(F.col("ts").isNull(), F.lit("ts_null")),
        F.when(d.isNotNull() & ((d < lo) | (d > hi)), F.lit("duration_out_of_range")),
    )
    return df.select(*BRONZE_COLUMNS, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def passed(report: DataFrame) -> bool:
    """True when every report row succeeded (the report is a few rows)."""
    return all(bool(r["success"]) for r in report.select("success").collect())


# Reference SQL (DuckDB dialect) for the bronze suite checks.
_BRONZE_COLUMN_LIST = ",".join(BRONZE_COLUMNS)

EXPECT_COLUMNS_ORDERED_SQL = f"""
SELECT 'expect_table_columns_to_match_ordered_list' AS expectation, CAST(NULL AS VARCHAR) AS column_name,
       count(*) AS element_count, CAST(NULL AS BIGINT) AS missing_count, CAST(NULL AS BIGINT) AS unexpected_count,
       (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns
        WHERE table_name = 'bronze_trips') = '{_BRONZE_COLUMN_LIST}' AS success
FROM bronze_trips
"""

EXPECT_NOT_NULL_SQL = """
SELECT 'expect_column_values_to_not_be_null' AS expectation, 'trip_id' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE trip_id IS NULL) AS missing_count,
       count(*) FILTER (WHERE trip_id IS NULL) AS unexpected_count,
       count(*) FILTER (WHERE trip_id IS NULL) = 0 AS success
FROM bronze_trips
UNION ALL
SELECT 'expect_column_values_to_not_be_null', 'ts', count(*), count(*) FILTER (WHERE ts IS NULL),
       count(*) FILTER (WHERE ts IS NULL), count(*) FILTER (WHERE ts IS NULL) = 0
FROM bronze_trips
"""

EXPECT_DURATION_BETWEEN_SQL = """
SELECT 'expect_column_values_to_be_between' AS expectation, 'duration_sec' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE duration_sec IS NULL) AS missing_count,
       count(*) FILTER (WHERE duration_sec < 0 OR duration_sec > 21600) AS unexpected_count,
       CASE WHEN count(duration_sec) = 0 THEN true
            ELSE (count(duration_sec) - count(*) FILTER (WHERE duration_sec < 0 OR duration_sec > 21600))::DOUBLE
                 / count(duration_sec) >= 0.98 END AS success
FROM bronze_trips
"""

_SUITE_BODY = f"""
SELECT {{by}} 'expect_table_columns_to_match_ordered_list' AS expectation, CAST(NULL AS VARCHAR) AS column_name,
       count(*) AS element_count, CAST(NULL AS BIGINT) AS missing_count, CAST(NULL AS BIGINT) AS unexpected_count,
       (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns
        WHERE table_name = 'bronze_trips') = '{_BRONZE_COLUMN_LIST}' AS success {{extra}}
FROM bronze_trips {{group}}
UNION ALL
SELECT {{by}} 'expect_column_values_to_not_be_null', 'trip_id', count(*), count(*) FILTER (WHERE trip_id IS NULL),
       count(*) FILTER (WHERE trip_id IS NULL), count(*) FILTER (WHERE trip_id IS NULL) = 0 {{extra}}
FROM bronze_trips {{group}}
UNION ALL
SELECT {{by}} 'expect_column_values_to_not_be_null', 'ts', count(*), count(*) FILTER (WHERE ts IS NULL),
       count(*) FILTER (WHERE ts IS NULL), count(*) FILTER (WHERE ts IS NULL) = 0 {{extra}}
FROM bronze_trips {{group}}
UNION ALL
SELECT {{by}} 'expect_column_values_to_be_between', 'duration_sec', count(*),
       count(*) FILTER (WHERE duration_sec IS NULL),
       count(*) FILTER (WHERE duration_sec < 0 OR duration_sec > 21600),
       CASE WHEN count(duration_sec) = 0 THEN true
            ELSE (count(duration_sec) - count(*) FILTER (WHERE duration_sec < 0 OR duration_sec > 21600))::DOUBLE
                 / count(duration_sec) >= 0.98 END {{extra}}
FROM bronze_trips {{group}}
"""

# The suite as one checkpoint run at 2025-09-29 00:00:00 UTC.
VALIDATE_BRONZE_SUITE_SQL = _SUITE_BODY.format(by="", extra=", '20250929-000000-bronze' AS run_name", group="")

# The suite per event-date partition, null date included.
DAILY_PARTITION_QUALITY_SQL = _SUITE_BODY.format(by="event_date,", extra="", group="GROUP BY event_date")

ROW_RULE_VIOLATIONS_SQL = """
SELECT *, 'trip_id_null' AS rule FROM bronze_trips WHERE trip_id IS NULL
UNION ALL
SELECT *, 'ts_null' AS rule FROM bronze_trips WHERE ts IS NULL
UNION ALL
SELECT *, 'duration_out_of_range' AS rule FROM bronze_trips WHERE duration_sec < 0 OR duration_sec > 21600
"""


# Every declared rule of every suite against bronze: rule arguments read from
# the JSON kwargs, bronze unpivoted into (column, is_null, number) so each rule
# joins the values of its own column.
_NUMERIC_BRONZE = {"pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon", "duration_sec", "distance_km", "fare"}


def _as_number(c: str) -> str:
    return f"CAST({c} AS DOUBLE)" if c in _NUMERIC_BRONZE else f"TRY_CAST(CAST({c} AS VARCHAR) AS DOUBLE)"


_UNPIVOTED_BRONZE = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS col, {c} IS NULL AS is_null, {_as_number(c)} AS x FROM bronze_trips" for c in BRONZE_COLUMNS
)

VALIDATE_DECLARED_SUITES_SQL = f"""
WITH r AS (
  SELECT suite_name, rule_order, expectation_type,
         coalesce(json_extract_string(kwargs, '$.column'), column_name) AS col,
         TRY_CAST(json_extract(kwargs, '$.min_value') AS DOUBLE) AS lo,
         TRY_CAST(json_extract(kwargs, '$.max_value') AS DOUBLE) AS hi,
         coalesce(TRY_CAST(json_extract(kwargs, '$.mostly') AS DOUBLE), 1.0) AS mostly,
         array_to_string(CAST(json_extract_string(kwargs, '$.column_list[*]') AS VARCHAR[]), ',') AS wanted_columns
  FROM quality_rules
), v AS (
  {_UNPIVOTED_BRONZE}
), n AS (
  SELECT count(*) AS rows FROM bronze_trips
), stored AS (
  SELECT string_agg(column_name, ',' ORDER BY ordinal_position) AS columns
  FROM information_schema.columns WHERE table_name = 'bronze_trips'
), m AS (
  SELECT r.suite_name, r.rule_order,
         count(v.col) FILTER (WHERE v.is_null) AS nulls,
         count(v.col) FILTER (WHERE NOT v.is_null) AS present,
         count(v.col) FILTER (WHERE NOT v.is_null AND (v.x IS NULL OR isnan(v.x)
                                  OR (r.lo IS NOT NULL AND v.x < r.lo) OR (r.hi IS NOT NULL AND v.x > r.hi))) AS out,
         count(v.col) > 0 AS known_column
  FROM r LEFT JOIN v ON v.col = r.col
  GROUP BY r.suite_name, r.rule_order
), report AS (
  SELECT r.suite_name, r.rule_order, r.expectation_type AS expectation, r.col AS column_name,
         CASE WHEN r.expectation_type = '{COLUMNS_ORDERED}' THEN n.rows
              WHEN r.expectation_type IN ('{NOT_NULL}', '{BETWEEN}') AND m.known_column THEN n.rows END AS element_count,
         CASE WHEN r.expectation_type IN ('{NOT_NULL}', '{BETWEEN}') AND m.known_column THEN m.nulls END AS missing_count,
         CASE WHEN r.expectation_type = '{NOT_NULL}' AND m.known_column THEN m.nulls
              WHEN r.expectation_type = '{BETWEEN}' AND m.known_column THEN m.out END AS unexpected_count,
         CASE WHEN r.expectation_type = '{COLUMNS_ORDERED}' THEN stored.columns = r.wanted_columns
              WHEN r.expectation_type = '{NOT_NULL}' AND m.known_column THEN m.nulls = 0
              WHEN r.expectation_type = '{BETWEEN}' AND m.known_column
                THEN m.present = 0 OR (m.present - m.out)::DOUBLE / m.present >= r.mostly
              ELSE false END AS success
  FROM r JOIN m USING (suite_name, rule_order) CROSS JOIN n CROSS JOIN stored
)
SELECT *, bool_and(success) OVER (PARTITION BY suite_name) AS suite_success FROM report
"""

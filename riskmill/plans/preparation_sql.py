"""DuckDB reference SQL for the queries in ``preparation``."""

from riskmill.plans.shared_sql import (
    TRANSACTIONS,
    UNPARSED_TRANSACTIONS,
    number,
    parse_timestamp,
)
from riskmill.schema import (
    CATEGORY_COLUMNS,
    MODEL_FEATURES,
    RECEIVED_AT,
    START_TIME,
    TRANSACTION_TYPES,
)

IN_HISTORY = "received_at < TIMESTAMP '2024-03-01'"

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _export_column_sql(name: str, data_type: str) -> str:
    raw_expr = f"nullif(body.fields[list_position(header.fields, '{name}')], '')"
    cast_expr = f"try_cast({raw_expr} AS {data_type})"
    if name == START_TIME:
        return f"{parse_timestamp(raw_expr)} AS start_time"
    if data_type == "string":
        return f"{raw_expr} AS {name}"
    pattern = (
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        if data_type == "double"
        else r"[+-]?\d+"
    )
    is_number = f"regexp_full_match({raw_expr}, '{pattern}') AND isfinite({cast_expr})"
    return f"if({is_number}, {cast_expr}, NULL) AS {name}"


_EXPORT_COLUMNS = ", ".join(
    _export_column_sql(name, data_type)
    for name, data_type in TRANSACTION_TYPES.items()
    if name != RECEIVED_AT
)

SPLIT_LINES = f"""(
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN
        [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
    FROM export_lines)"""

VALIDATED_LINES = f"""(
    WITH split AS {SPLIT_LINES}
    SELECT body.file_id, body.line_no, {_EXPORT_COLUMNS},
        CASE WHEN body.line_no = 1 THEN 'header'
             WHEN body.line_text = '' THEN 'empty'
             WHEN len(body.fields) <= len(header.fields) THEN 'accepted'
             ELSE 'quarantined' END AS outcome
    FROM split body
    LEFT JOIN (FROM split WHERE line_no = 1 AND line_text != '') header USING (file_id))"""

CSV_INGEST = (
    f"SELECT * EXCLUDE (outcome) FROM {VALIDATED_LINES} WHERE outcome = 'accepted'"
)

TRANSACTION_TIME_FEATURES = f"""
SELECT transaction_id, received_at, transaction_start_time AS start_time,
    hour(start_time)::INT AS transaction_hour,
    day(start_time)::INT AS transaction_day,
    month(start_time)::INT AS transaction_month,
    year(start_time)::INT AS transaction_year,
    (isodow(start_time) - 1)::INT AS transaction_day_of_week,
    if(isodow(start_time) >= 6, 1, 0) AS is_weekend
FROM {TRANSACTIONS}"""

PURCHASE_EXTRACT = f"""
SELECT transaction_id, received_at, customer_id, product_category,
    transaction_start_time AS start_time, amount
FROM {TRANSACTIONS} WHERE amount > 0"""

SIGNED_LOG_AMOUNTS = f"""
SELECT transaction_id, received_at,
    sign(amount) * ln(1 + abs(amount)) AS amount,
    sign(txn_value) * ln(1 + abs(txn_value::DOUBLE)) AS txn_value
FROM {TRANSACTIONS}"""

CAP_OUTLIERS = f"""
WITH t AS {TRANSACTIONS},
quartiles AS (
    SELECT quantile_cont(amount, [0.25, 0.75]) AS a,
        quantile_cont(txn_value::DOUBLE, [0.25, 0.75]) AS v
    FROM t),
reaches AS (SELECT a, v, 1.5 * (a[2] - a[1]) AS ra, 1.5 * (v[2] - v[1]) AS rv FROM quartiles)
SELECT transaction_id, customer_id, received_at,
    if(amount ISNULL, NULL, least(greatest(amount, a[1] - ra), a[2] + ra)) AS amount_capped,
    if(txn_value ISNULL, NULL, least(greatest(txn_value, v[1] - rv), v[2] + rv)) AS value_capped,
    coalesce(amount_capped != amount, false) AS amount_is_outlier,
    coalesce(value_capped != txn_value, false) AS value_is_outlier
FROM t, reaches"""

_CONSTANT_TESTS = " UNION ALL ".join(
    f"SELECT {i} AS place, '{name}' AS name, count(DISTINCT {name}) <= 1 AS is_constant FROM t"
    for i, name in enumerate(TRANSACTION_TYPES)
)

CONSTANT_COLUMN_DROP = f"""
WITH t AS {UNPARSED_TRANSACTIONS}
SELECT name AS column_name, is_constant,
    if(is_constant, NULL, row_number() OVER (PARTITION BY is_constant ORDER BY place))::INT
        AS kept_no
FROM ({_CONSTANT_TESTS})"""


def _per_feature_sql(template: str) -> str:
    select_list = ", ".join(
        f"{template.format(x=number(name))} AS {name}" for name in MODEL_FEATURES
    )
    return f"SELECT customer_id, {select_list} FROM labelled_customers"


IMPUTE_MEDIAN = _per_feature_sql("coalesce({x}, quantile_cont({x}, 0.5) OVER ())")

SCALE_STANDARD = _per_feature_sql(
    "({x} - avg({x}) OVER ()) / coalesce(nullif(stddev_pop({x}) OVER (), 0), 1)"
)


def _impute_mode_sql(name: str) -> str:
    return f"""coalesce(t.{name}, (
        SELECT {name} FROM fitted WHERE {name} IS NOT NULL
        GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1))"""


def _one_hot_sql(name: str, value_expr: str) -> str:
    categories = f"""(
        SELECT coalesce(list(DISTINCT {name} ORDER BY {name}), [])
        FROM fitted WHERE {name} IS NOT NULL)"""
    return f"(SELECT [if(c = v, 1, 0) FOR c IN cs] FROM (SELECT {categories} AS cs, {value_expr} AS v))"


def _fit_transform_sql(fit_condition: str, select_list: str) -> str:
    return f"""
    WITH t AS {TRANSACTIONS}, fitted AS (FROM t WHERE {fit_condition})
    SELECT transaction_id, received_at, {select_list} FROM t"""


def _scale_sql(value_expr: str, centre_expr: str, scale_expr: str) -> str:
    return f"""({value_expr} - (SELECT {centre_expr} FROM (SELECT {value_expr} AS x FROM fitted)))
        / (SELECT if({scale_expr} = 0, 1, {scale_expr}) FROM (SELECT {value_expr} AS x FROM fitted))"""


def preprocess_sql(fit_condition: str, centre_expr: str, scale_expr: str) -> str:
    """Build SQL to impute, scale and encode transactions, fitted on rows matching ``fit_condition``.

    ``centre_expr`` and ``scale_expr`` are aggregate expressions over ``x``.
    """
    amount_expr, value_expr = (
        _scale_sql(
            f"coalesce({name}, (SELECT quantile_cont({name}, 0.5) FROM fitted))",
            centre_expr,
            scale_expr,
        )
        for name in ("amount", "txn_value")
    )
    one_hot_expr = " || ".join(
        _one_hot_sql(name, _impute_mode_sql(name)) for name in CATEGORY_COLUMNS
    )
    select_list = f"{amount_expr} AS amount_scaled, {value_expr} AS value_scaled, {one_hot_expr} AS flags"
    return _fit_transform_sql(fit_condition, select_list)


IMPUTE_MODE = _fit_transform_sql(
    "true", ", ".join(f"{_impute_mode_sql(c)} AS {c}" for c in CATEGORY_COLUMNS)
)

SCALE_MINMAX = _fit_transform_sql(
    IN_HISTORY,
    f"""{_scale_sql("amount", "min(x)", "max(x) - min(x)")} AS amount_scaled,
    {_scale_sql("txn_value", "min(x)", "max(x) - min(x)")} AS value_scaled""",
)

ONE_HOT_ENCODE = _fit_transform_sql(
    IN_HISTORY,
    f"""{_one_hot_sql("product_category", "t.product_category")} AS category_flags,
    {_one_hot_sql("channel_id", "t.channel_id")} AS channel_flags,
    {_one_hot_sql("provider_id", "t.provider_id")} AS provider_flags""",
)

PREPROCESS_TRANSACTIONS = preprocess_sql("true", "avg(x)", "stddev_pop(x)")

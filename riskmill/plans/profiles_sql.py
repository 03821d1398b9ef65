"""DuckDB definitions of the queries in ``profiles``."""

from collections.abc import Iterable
from itertools import combinations, product

from riskmill.plans.customers_sql import CUSTOMER_BEHAVIOR
from riskmill.plans.preparation_sql import SPLIT_LINES
from riskmill.plans.shared_sql import (
    TRANSACTIONS,
    UNPARSED_TRANSACTIONS,
    days_between,
    round_half_even,
    unpivot_sql,
    number,
    padded,
    summary_stats_sql,
)
from riskmill.schema import (
    CATEGORY_COLUMNS,
    LABEL,
    MODEL_FEATURES,
    MONEY_COLUMNS,
    RECEIVED_AT,
    START_TIME,
    TRANSACTION_TYPES,
)

_NUMBERS = ("country_code", "amount", "txn_value", "pricing_strategy", "fraud_result")
_MONEY = f"({unpivot_sql(padded('raw_transactions'), MONEY_COLUMNS)})"


def _column_profile_sql(position: int, name: str) -> str:
    kind = (
        "time"
        if name in (START_TIME, RECEIVED_AT)
        else "number" if name in _NUMBERS else "text"
    )
    x = f"{name}::DOUBLE" if kind == "number" else "NULL::DOUBLE"
    distinct_expr = f"count(DISTINCT {name})" if kind == "text" else "NULL::BIGINT"
    return f"""
    SELECT '{name}' AS column_name, {position} AS column_no, '{kind}' AS kind,
        count(*) AS row_count, count(*) - count({name}) AS missing_count,
        {distinct_expr} AS distinct_count, avg({x}) AS mean, min({x}) AS minimum, max({x}) AS maximum
    FROM t"""


TABLE_OVERVIEW = f"WITH t AS {TRANSACTIONS}" + " UNION ALL ".join(
    _column_profile_sql(position, name)
    for position, name in enumerate(TRANSACTION_TYPES, start=1)
)

MISSING_REPORT = f"""
SELECT *,
    (row_number() OVER (ORDER BY missing_percent DESC, column_name))::INT AS rank_no,
    (sum((missing_count > 0)::INT) OVER ())::INT AS incomplete_columns,
    (sum((missing_count = 0)::INT) OVER ())::INT AS clean_columns
FROM (
    SELECT column_name, missing_count,
        {round_half_even("100 * missing_count / nullif(row_count, 0)", 4)} AS missing_percent
    FROM ({TABLE_OVERVIEW}))"""

_PREVIEWED = (
    f"received_at, transaction_id, customer_id, product_category, amount, {START_TIME}"
)

FIRST_ARRIVALS_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY {_PREVIEWED}))::INT AS row_no, {_PREVIEWED}
FROM {UNPARSED_TRANSACTIONS} QUALIFY row_no <= 5"""

PORTFOLIO_FACTS = f"""
SELECT count(*) AS row_count,
    min(transaction_start_time) AS earliest,
    max(transaction_start_time) AS latest,
    {days_between("earliest", "latest")} AS span_days,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT transaction_id) AS transaction_count,
    row_count / nullif(customer_count, 0) AS rows_per_customer,
    coalesce(sum(fraud_result), 0)::BIGINT AS fraud_count,
    fraud_count / nullif(count(fraud_result), 0) AS fraud_rate,
    count(*) FILTER (amount > 0) AS debit_count,
    debit_count / nullif(row_count, 0) AS debit_share,
    count(*) FILTER (amount < 0) AS credit_count,
    credit_count / nullif(row_count, 0) AS credit_share
FROM {TRANSACTIONS}"""

DESCRIBE_AMOUNTS = (
    f"SELECT name AS column_name, {summary_stats_sql(2)} FROM {_MONEY} GROUP BY name"
)

SKEW_PROFILE = f"""
SELECT *, CASE WHEN skewness > 1 THEN 'right-skewed'
               WHEN skewness < -1 THEN 'left-skewed'
               ELSE 'roughly normal' END AS shape
FROM (
    SELECT name AS column_name,
        if(count(x) < 3, NULL, if(min(x) = max(x), 0, skewness(x))) AS skewness,
        quantile_cont(x, 0.5) AS median, avg(x) AS mean, stddev_samp(x) AS std
    FROM {_MONEY} GROUP BY name)"""

_FENCED = """
    SELECT *,
        quantile_cont(x, 0.25) OVER (PARTITION BY name) AS q1,
        quantile_cont(x, 0.75) OVER (PARTITION BY name) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence,
        x < lower_fence OR x > upper_fence AS is_outlier"""

BOX_OUTLIER_SUMMARY = f"""
SELECT name AS column_name, count(x) AS value_count, q1, quantile_cont(x, 0.5) AS median, q3,
    lower_fence, upper_fence,
    least(q1, min(x) FILTER (x >= lower_fence)) AS lower_whisker,
    greatest(q3, max(x) FILTER (x <= upper_fence)) AS upper_whisker,
    count(*) FILTER (is_outlier) AS outlier_count,
    outlier_count / nullif(value_count, 0) AS outlier_share
FROM ({_FENCED} FROM {_MONEY}) GROUP BY name, q1, q3, lower_fence, upper_fence"""

OUTLIER_FRAUD_BY_CATEGORY = f"""
WITH sized AS (
    SELECT product_category AS name, txn_value::DOUBLE AS x, fraud_result
    FROM {TRANSACTIONS} WHERE product_category IS NOT NULL AND txn_value IS NOT NULL)
SELECT name AS product_category, lower_fence, upper_fence,
    count(*) FILTER (is_outlier) AS outlier_count,
    count(*) FILTER (NOT is_outlier) AS inlier_count,
    avg(fraud_result) FILTER (is_outlier) AS outlier_fraud_rate,
    avg(fraud_result) FILTER (NOT is_outlier) AS inlier_fraud_rate
FROM ({_FENCED} FROM sized) GROUP BY name, lower_fence, upper_fence"""


def _histograms_sql(values: str, bins: int) -> str:
    return f"""
    WITH points AS (FROM ({values}) WHERE x IS NOT NULL),
    ranges AS (
        SELECT name, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo,
            max(x) + margin AS hi, quantile_cont(x, 0.5) AS series_median
        FROM points GROUP BY name),
    counts AS (
        SELECT name, least(floor({bins} * (x - lo) / (hi - lo)), {bins - 1}) AS bin, count(*) AS n
        FROM points JOIN ranges USING (name) GROUP BY ALL)
    SELECT name AS series, bin::INT AS bin_no,
        lo + (hi - lo) * bin / {bins} AS lower_edge,
        lo + (hi - lo) * (bin + 1) / {bins} AS upper_edge,
        coalesce(n, 0) AS row_count, series_median
    FROM (SELECT *, unnest(range({bins})) AS bin FROM ranges) LEFT JOIN counts USING (name, bin)"""


_AMOUNT_SERIES = unpivot_sql("t", ("amount", "purchase", "log_purchase", "txn_value"))

AMOUNT_HISTOGRAMS = f"""
WITH t AS (
    SELECT *, if(amount > 0, amount, NULL) AS purchase, ln(1 + purchase) AS log_purchase
    FROM {UNPARSED_TRANSACTIONS})
SELECT * EXCLUDE (series_median) FROM ({_histograms_sql(_AMOUNT_SERIES, 60)})"""

CUSTOMER_HISTOGRAMS = f"""
WITH t AS ({CUSTOMER_BEHAVIOR})
SELECT * RENAME (row_count AS customer_count)
FROM ({_histograms_sql(unpivot_sql("t", ("transaction_count", "total_amount")), 50)})"""

CUSTOMER_BEHAVIOR_SUMMARY = f"""
WITH t AS ({CUSTOMER_BEHAVIOR})
SELECT name AS measure, {summary_stats_sql(2)}
FROM ({unpivot_sql(padded("t"), ("transaction_count", "total_amount", "avg_amount", "tenure_days"))})
GROUP BY name"""

_CATEGORIES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name}::VARCHAR AS category FROM raw_transactions"
    for name in CATEGORY_COLUMNS
)

CATEGORY_COUNTS = f"""
SELECT column_name, category, count(*) AS row_count,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category))::INT AS rank_no
FROM ({_CATEGORIES}) WHERE category != '' GROUP BY column_name, category"""


def _correlations_sql(table: str, pairs: Iterable[tuple[str, str]]) -> str:
    structs = ", ".join(
        f"{{a: '{a}', b: '{b}', x: {a}::DOUBLE, y: {b}::DOUBLE}}" for a, b in pairs
    )
    return f"""
    SELECT a AS column_a, b AS column_b, regr_count(x, y)::BIGINT AS pair_count,
        {round_half_even(number("corr(x, y)"), 2)} AS correlation
    FROM (
        SELECT p.a, p.b, {number("p.x")} AS x, {number("p.y")} AS y
        FROM (SELECT unnest([{structs}]) AS p FROM {padded(table)}))
    GROUP BY a, b"""


CORRELATION_MATRIX = _correlations_sql("raw_transactions", product(_NUMBERS, repeat=2))

FEATURE_CORRELATIONS = _correlations_sql(
    "labelled_customers", combinations((*MODEL_FEATURES, LABEL), 2)
)

FRAUD_CORRELATIONS = f"""
SELECT column_a AS column_name, correlation,
    (row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_a))::INT AS rank_no
FROM ({CORRELATION_MATRIX}) WHERE column_b = 'fraud_result'"""

FRAUD_COMPARISON = f"""
SELECT fraud_result, avg(amount) AS avg_amount, avg(txn_value) AS avg_value,
    count(transaction_id) AS transaction_count,
    CASE fraud_result WHEN 0 THEN 'Not Fraud' WHEN 1 THEN 'Fraud' END AS fraud_label
FROM {UNPARSED_TRANSACTIONS} WHERE fraud_result IS NOT NULL GROUP BY fraud_result"""

FRAUD_RATE_BY_CATEGORY = f"""
SELECT *,
    (row_number() OVER (ORDER BY fraud_rate DESC NULLS LAST, product_category))::INT AS rank_no
FROM (
    SELECT product_category, count(fraud_result) AS flag_count,
        coalesce(sum(fraud_result), 0)::BIGINT AS fraud_count,
        fraud_count / nullif(flag_count, 0) AS fraud_rate
    FROM {UNPARSED_TRANSACTIONS} WHERE product_category IS NOT NULL GROUP BY product_category)"""

FEATURE_PROFILE_BY_LABEL = f"""
WITH t AS (FROM labelled_customers UNION ALL BY NAME SELECT unnest([0, 1]) AS is_high_risk)
SELECT name AS feature, is_high_risk, {summary_stats_sql(None)}
FROM ({unpivot_sql("t", MODEL_FEATURES, "is_high_risk,")})
WHERE is_high_risk IN (0, 1) GROUP BY name, is_high_risk"""

INFERRED_CSV_PROFILE_JOB = rf"""
WITH split AS {SPLIT_LINES},
headers AS (FROM split WHERE line_no = 1 AND line_text != '' AND fields IS NOT NULL),
names AS (SELECT DISTINCT name FROM (SELECT unnest(fields) AS name FROM headers) WHERE name != ''),
cells AS (
    SELECT file_id, body.line_no, name, body.fields[list_position(headers.fields, name)] AS given,
        if(given IN ('', '?', 'tbc'), NULL, given) AS spelled,
        if(regexp_full_match(spelled, '[+-]?\d+'), try_cast(spelled AS BIGINT), NULL) AS whole,
        if(regexp_full_match(spelled, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(spelled AS DOUBLE)), try_cast(spelled AS DOUBLE), NULL) AS x
    FROM split body JOIN headers USING (file_id), names
    WHERE body.line_no > 1 AND body.line_text != '' AND len(body.fields) <= len(headers.fields)),
kinds AS (
    SELECT name, CASE
        WHEN name = 'amount' OR count(spelled) = 0 THEN 'double'
        WHEN count(whole) = count(spelled) THEN 'bigint'
        WHEN count(x) = count(spelled) THEN 'double' ELSE 'string' END AS kind
    FROM names LEFT JOIN cells USING (name) GROUP BY name),
typed AS (
    SELECT file_id, line_no, name, kind, spelled, if(kind = 'string', NULL, x) AS x
    FROM kinds LEFT JOIN cells USING (name)),
fraud AS (SELECT file_id, line_no, x AS y FROM typed WHERE name = 'fraud_result')
SELECT name AS column_name, kind AS column_type,
    if(kind = 'string', count(spelled), count(x)) AS value_count,
    count(line_no) - value_count AS missing_count,
    avg(x) AS mean, min(x) AS minimum, max(x) AS maximum,
    if(isnan(corr(x, y)), NULL, {round_half_even("corr(x, y)", 2)}) AS fraud_correlation
FROM typed LEFT JOIN fraud USING (file_id, line_no) GROUP BY name, kind"""

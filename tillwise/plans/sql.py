"""Reference SQL (DuckDB dialect) stating what the simpler queries return.

Each constant runs over the data folder's tables registered as views under
their own names (`shop_events`, `item_catalog`, `train_samples`,
`score_samples`, `label_lines`). The tests compare the Spark queries with
these statements on small and odd tables.
"""

_PURCHASES = "SELECT * FROM shop_events WHERE event_type = 'purchase'"
_AMOUNT = "CAST(price AS DECIMAL(18,2))"
_UTC = "timezone('UTC', event_time)"
_FACT = (
    "SELECT event_time, event_type, product_id, price, user_id, user_session "
    "FROM shop_events WHERE starts_with(source_file, 'data_20')"
)
_KEYS = "event_type, product_id, price, user_id, user_session"
_CLEAN = f"""
    WITH f AS ({_FACT}),
    d AS (SELECT DISTINCT {_KEYS}, event_time FROM f WHERE event_time IS NOT NULL),
    w AS (SELECT *, LEAD(event_time) OVER (PARTITION BY {_KEYS} ORDER BY event_time) AS nxt FROM d)
    SELECT event_time, {_KEYS} FROM w WHERE nxt IS NULL OR nxt - event_time > INTERVAL 1 SECOND
    UNION ALL
    SELECT event_time, {_KEYS} FROM f WHERE event_time IS NULL
"""
_LABEL_BLANKS = "' ' || chr(9) || chr(10) || chr(13)"
_PAIRS = f"""
    SELECT t.line_no, trim(t.label, {_LABEL_BLANKS}) AS truth, trim(p.label, {_LABEL_BLANKS}) AS prediction
    FROM (SELECT * FROM label_lines WHERE source = 'truth') t
    JOIN (SELECT * FROM label_lines WHERE source = 'predictions') p ON t.line_no = p.line_no
"""


def _box(values: str, col: str, whis: float) -> str:
    return f"""
    WITH v AS ({values}),
    q AS (SELECT COUNT(*) AS n, quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.5) AS med,
                 quantile_cont({col}, 0.75) AS q3 FROM v)
    SELECT q.n, q.q1, q.med AS median, q.q3,
           LEAST(MIN({col}) FILTER (WHERE {col} >= q1 - {whis} * (q3 - q1)), q1) AS lower_whisker,
           GREATEST(MAX({col}) FILTER (WHERE {col} <= q3 + {whis} * (q3 - q1)), q3) AS upper_whisker,
           COUNT(*) FILTER (WHERE {col} < q1 - {whis} * (q3 - q1) OR {col} > q3 + {whis} * (q3 - q1)) AS n_outliers
    FROM v, q GROUP BY q.n, q.q1, q.med, q.q3
    """


PURCHASE_EVENTS = f"SELECT event_time, product_id, price, user_id, user_session FROM ({_PURCHASES})"

EVENT_TYPE_SHARE = """
    SELECT event_type, COUNT(*) AS n, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct
    FROM shop_events WHERE event_type IS NOT NULL GROUP BY event_type
"""

DAILY_BUYERS = f"""
    SELECT CAST({_UTC} AS DATE) AS event_date, COUNT(DISTINCT user_id) AS buyers
    FROM ({_PURCHASES}) WHERE event_time IS NOT NULL GROUP BY 1
"""

MONTHLY_REVENUE = f"""
    SELECT strftime({_UTC}, '%Y-%m') AS month, CAST(SUM({_AMOUNT}) AS DOUBLE) AS revenue,
           CAST(SUM({_AMOUNT}) AS DOUBLE) / 1000000.0 AS revenue_millions
    FROM ({_PURCHASES}) WHERE event_time IS NOT NULL GROUP BY 1
"""

DAILY_SPEND_PER_BUYER = f"""
    SELECT CAST({_UTC} AS DATE) AS event_date,
           CAST(SUM({_AMOUNT}) AS DOUBLE) / NULLIF(COUNT(DISTINCT user_id), 0) AS average_spent
    FROM ({_PURCHASES}) WHERE event_time IS NOT NULL GROUP BY 1
"""

PURCHASE_TOTALS = f"""
    SELECT CAST(SUM({_AMOUNT}) AS DOUBLE) AS revenue, COUNT(*) AS n_purchases, COUNT(user_id) AS n_with_user
    FROM ({_PURCHASES})
"""

PRICE_SUMMARY = f"""
    WITH v AS (SELECT price FROM ({_PURCHASES}) WHERE price IS NOT NULL)
    SELECT COUNT(*) AS n, CAST(SUM({_AMOUNT}) AS DOUBLE) AS total,
           CAST(SUM({_AMOUNT}) AS DOUBLE) / NULLIF(COUNT(*), 0) AS mean, STDDEV_POP(price) AS std,
           MIN(price) AS min, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
           quantile_cont(price, 0.75) AS q3, MAX(price) AS max
    FROM v
"""

PRICE_BOX = _box(f"SELECT price FROM ({_PURCHASES}) WHERE price IS NOT NULL", "price", 1.5)

PRICE_OUTLIERS = f"""
    WITH q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
               FROM ({_PURCHASES}) WHERE price IS NOT NULL)
    SELECT e.event_time, e.product_id, e.price, e.user_id, e.user_session
    FROM ({_PURCHASES}) e, q
    WHERE e.price < q.q1 - 1.5 * (q.q3 - q.q1) OR e.price > q.q3 + 1.5 * (q.q3 - q.q1)
"""

_BASKETS = f"""
    SELECT user_id, SUM(CASE WHEN event_type = 'cart' THEN {_AMOUNT}
                             WHEN event_type = 'remove_from_cart' THEN -{_AMOUNT} END) AS basket
    FROM shop_events WHERE event_type IN ('cart', 'remove_from_cart') GROUP BY user_id
"""

NET_BASKET = f"SELECT user_id, CAST(basket AS DOUBLE) AS basket FROM ({_BASKETS}) WHERE basket > 0 AND basket <= 100"

BASKET_BOX = _box(f"SELECT basket FROM ({NET_BASKET})", "basket", 1.0)

PURCHASES_PER_USER = f"SELECT user_id, COUNT(*) AS n FROM ({_PURCHASES}) WHERE user_id IS NOT NULL GROUP BY user_id"

FREQUENCY_HISTOGRAM = f"""
    SELECT CAST(floor(n / 10) AS BIGINT) AS bucket, COUNT(*) AS customers
    FROM ({PURCHASES_PER_USER}) GROUP BY 1
"""

SPEND_HISTOGRAM = f"""
    WITH s AS (SELECT user_id, SUM({_AMOUNT}) AS spend FROM ({_PURCHASES})
               WHERE user_id IS NOT NULL GROUP BY user_id)
    SELECT CAST(floor((spend + 25) / 50) AS BIGINT) AS bucket, COUNT(*) AS customers
    FROM s WHERE spend IS NOT NULL AND spend >= 0 AND spend <= 225 GROUP BY 1
"""

MONTHLY_USER_FREQUENCY = f"""
    SELECT user_id, CAST(date_trunc('month', {_UTC}) AS DATE) AS month, COUNT(*) AS n,
           CAST(SUM(COUNT(*)) OVER (PARTITION BY user_id) AS BIGINT) AS total
    FROM ({_PURCHASES}) WHERE user_id IS NOT NULL GROUP BY 1, 2
"""

DISTINCT_EVENTS = """
    SELECT DISTINCT event_time, event_type, product_id, price, user_id, user_session, source_file FROM shop_events
"""

BUILD_EVENT_FACT = _FACT

TRIM_AFTER_CUTOFF = f"""
    SELECT * FROM ({_FACT}) WHERE event_time IS NULL OR event_time < TIMESTAMPTZ '2023-02-01 00:00:00+00'
"""

RECONCILE_COUNTS = f"""
    WITH f AS ({_FACT})
    SELECT n_before, n_after, n_before = n_after AS ok FROM
      (SELECT COUNT(*) AS n_before FROM f), (SELECT COUNT(*) AS n_after FROM (SELECT DISTINCT * FROM f))
"""

COLLAPSE_ITEMS = """
    SELECT CAST(product_id AS BIGINT) AS product_id,
      string_agg(DISTINCT CAST(category_id AS VARCHAR), ', ' ORDER BY CAST(category_id AS VARCHAR)) AS category_id,
      string_agg(DISTINCT category_code, ', ' ORDER BY category_code) FILTER (WHERE category_id IS NOT NULL) AS category_code,
      string_agg(DISTINCT brand, ', ' ORDER BY brand) AS brand
    FROM item_catalog GROUP BY product_id
"""

DEDUPE_EVENT_FACT = f"SELECT event_time, {_KEYS} FROM ({_CLEAN})"

CLEAN_DAILY_SPEND = f"""
    SELECT CAST({_UTC} AS DATE) AS event_date,
           CAST(SUM({_AMOUNT}) AS DOUBLE) / NULLIF(COUNT(DISTINCT user_id), 0) AS average_spent
    FROM ({_CLEAN}) WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY 1
"""

ALIGN_LABELS = _PAIRS

CONFUSION_MATRIX = f"""
    WITH p AS ({_PAIRS}),
    g AS (SELECT t.c AS truth, q.c AS prediction
          FROM (VALUES ('Raider'), ('Vanguard')) t(c), (VALUES ('Raider'), ('Vanguard')) q(c))
    SELECT g.truth, g.prediction, COUNT(p.line_no) AS n
    FROM g LEFT JOIN p ON p.truth = g.truth AND p.prediction = g.prediction GROUP BY 1, 2
"""

BINARY_METRICS = f"""
    WITH p AS ({_PAIRS}),
    s AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE truth = prediction) AS hit,
                 COUNT(*) FILTER (WHERE truth = 'Vanguard' AND prediction = 'Vanguard') AS tp,
                 COUNT(*) FILTER (WHERE prediction = 'Vanguard') AS pp,
                 COUNT(*) FILTER (WHERE truth = 'Vanguard') AS tt FROM p),
    r AS (SELECT COALESCE(hit / NULLIF(n, 0), 0) AS accuracy, COALESCE(tp / NULLIF(pp, 0), 0) AS precision,
                 COALESCE(tp / NULLIF(tt, 0), 0) AS recall FROM s)
    SELECT accuracy, precision,
           CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
    FROM r
"""

ENCODE_LABEL = """
    SELECT row_id, faction, CASE faction WHEN 'Vanguard' THEN 1 WHEN 'Raider' THEN 0 END AS faction_num
    FROM train_samples
"""

FEATURE_PAIRS = """
    SELECT row_id, 'agility' AS x_name, 'reflex' AS y_name, agility AS x, reflex AS y, faction AS class FROM train_samples
    UNION ALL
    SELECT row_id, 'focus', 'stamina', focus, stamina, faction FROM train_samples
"""

PREVIEW_FEATURES = "SELECT * FROM score_samples ORDER BY row_id LIMIT 3"

"""The warehouse's results written as plain SQL for DuckDB, used as tests.

Each constant is one query over the raw tables registered as views named
``site_events``, ``catalog_items``, ``site_users`` and ``event_feed``. They
state what the Spark jobs compute in the most direct relational form: global
window numbering, window dedup and correlated subqueries, which are fine on a
single machine for test data but are not how the Spark jobs scale.
``QUERIES`` maps each job name to its SQL.
"""


def _int(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END)"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')"


def _mean(total: str, n: str) -> str:
    # Half-up rounding to 6 places of a non-negative money total / count.
    return f"((CAST({total} * 100 AS BIGINT) * 20000 + {n}) // (2 * {n}) / 1e6)"


STAR_CTES = f"""
kept AS (SELECT * FROM site_events WHERE NOT {_missing('country')}),
numbered AS (SELECT row_number() OVER (ORDER BY load_seq) AS event_id, * FROM kept),
cleaned AS (
  SELECT event_id, user_id, ga_session_id, country, device, type, item_id, date FROM numbered
  QUALIFY row_number() OVER (PARTITION BY ga_session_id, user_id, item_id, type, device, date
                             ORDER BY event_id) = 1),
items_t AS (
  SELECT DISTINCT {_int('item_id')} AS item_id, name, brand, variant, category, price_in_usd
  FROM catalog_items WHERE {_int('item_id')} IS NOT NULL),
dim_item AS (
  SELECT item_id, name, category, brand, price_in_usd FROM items_t
  WHERE item_id IN (SELECT item_id FROM items_t GROUP BY item_id HAVING count(*) = 1)),
users_t AS (
  SELECT DISTINCT {_int('user_id')} AS user_id, ltv, date FROM site_users
  WHERE {_int('user_id')} IS NOT NULL),
latest AS (
  SELECT {_int('user_id')} AS user_id, event_id, country, device, type, date FROM cleaned
  WHERE {_int('user_id')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_int('user_id')}
                             ORDER BY date DESC NULLS LAST, event_id DESC) = 1),
dim_users AS (
  SELECT u.user_id, u.ltv, u.date, l.country, l.device
  FROM users_t u LEFT JOIN latest l ON u.user_id = l.user_id
  WHERE u.user_id IN (SELECT user_id FROM users_t GROUP BY user_id HAVING count(*) = 1)),
dim_date AS (
  SELECT DISTINCT date AS date_id, CAST(year(date) AS INTEGER) AS year,
         CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
         dayname(date) AS day_of_week
  FROM cleaned WHERE date IS NOT NULL),
purchases AS (
  SELECT event_id, {_int('user_id')} AS uid, {_int('item_id')} AS iid,
         {_int('ga_session_id')} AS sid, ga_session_id, device, country, date
  FROM cleaned WHERE type = 'purchase'),
fact AS (
  SELECT row_number() OVER (ORDER BY p.event_id) AS fact_id, p.uid AS user_id, p.iid AS item_id,
         i.price_in_usd, i.brand, i.category, p.device, p.country, u.ltv,
         p.sid AS ga_session_id, p.date AS date_id,
         CAST(month(p.date) AS INTEGER) AS month, CAST(day(p.date) AS INTEGER) AS day,
         dayname(p.date) AS day_of_week
  FROM purchases p JOIN dim_item i ON p.iid = i.item_id JOIN dim_users u ON p.uid = u.user_id
  WHERE p.uid IS NOT NULL AND p.iid IS NOT NULL AND (p.ga_session_id IS NULL OR p.sid IS NOT NULL)
    AND i.price_in_usd IS NOT NULL),
mart_facts AS (SELECT * FROM fact WHERE ga_session_id IS NOT NULL),
customer_mart AS (
  SELECT user_id, country, device, count(DISTINCT ga_session_id) AS total_sessions,
         sum(price_in_usd) AS total_revenue,
         {_mean('sum(price_in_usd)', 'count(*)')} AS avg_purchase_value
  FROM mart_facts GROUP BY user_id, country, device),
product_mart AS (
  SELECT i.category, i.name, i.brand, count(*) AS purchase_count,
         sum(f.price_in_usd) AS total_revenue,
         {_mean('sum(f.price_in_usd)', 'count(*)')} AS avg_item_price
  FROM mart_facts f JOIN dim_item i ON f.item_id = i.item_id
  GROUP BY i.category, i.name, i.brand),
ltv_mart AS (
  SELECT u.user_id, u.ltv AS lifetime_value, count(*) AS total_sessions,
         sum(f.price_in_usd) AS total_revenue,
         {_mean('sum(f.price_in_usd)', 'count(*)')} AS avg_purchase_value
  FROM mart_facts f JOIN dim_users u ON f.user_id = u.user_id
  GROUP BY u.user_id, u.ltv)"""

_W = "WITH " + STAR_CTES + "\n"

EVENTS_MISSING_COUNTRY = f"SELECT * FROM site_events WHERE {_missing('country')}"

EVENTS_WITH_COUNTRY = f"SELECT * FROM site_events WHERE NOT {_missing('country')}"

EVENT_SURROGATE_KEY = _W + "SELECT load_seq, event_id FROM numbered"

DEDUP_EVENTS = _W + "SELECT * FROM cleaned"

DEDUP_REMOVED_EVENTS = _W + """
SELECT n.event_id, n.load_seq, k.event_id AS kept_event_id,
       coalesce(n.country = k.country, false) AS same_country
FROM numbered n JOIN cleaned k
  ON n.ga_session_id IS NOT DISTINCT FROM k.ga_session_id AND n.user_id IS NOT DISTINCT FROM k.user_id
 AND n.item_id IS NOT DISTINCT FROM k.item_id AND n.type IS NOT DISTINCT FROM k.type
 AND n.device IS NOT DISTINCT FROM k.device AND n.date IS NOT DISTINCT FROM k.date
WHERE n.event_id <> k.event_id"""

COUNTRY_CONFLICT_DUPLICATES = _W + """
SELECT n.event_id, k.event_id AS kept_event_id, n.country, k.country AS kept_country
FROM numbered n JOIN cleaned k
  ON n.ga_session_id IS NOT DISTINCT FROM k.ga_session_id AND n.user_id IS NOT DISTINCT FROM k.user_id
 AND n.item_id IS NOT DISTINCT FROM k.item_id AND n.type IS NOT DISTINCT FROM k.type
 AND n.device IS NOT DISTINCT FROM k.device AND n.date IS NOT DISTINCT FROM k.date
WHERE n.event_id <> k.event_id AND NOT coalesce(n.country = k.country, false)"""

DUPLICATE_EVENTS = _W + """
SELECT user_id, ga_session_id, country, device, type, item_id, date, count(*) AS duplicate_count
FROM kept GROUP BY ALL HAVING count(*) > 1"""

LATE_ARRIVALS = """
SELECT load_seq, date, newest_before, date_diff('second', date, newest_before) / 3600.0 AS hours_late
FROM (SELECT load_seq, date,
             max(date) OVER (ORDER BY load_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM site_events)
WHERE date_diff('second', date, newest_before) >= 3600"""

DUPLICATE_ITEM_ROWS = """
SELECT item_id, name, brand, variant, category, price_in_usd, count(*) AS duplicate_count
FROM catalog_items GROUP BY ALL HAVING count(*) > 1"""

DUPLICATE_USER_ROWS = """
SELECT user_id, ltv, date, count(*) AS duplicate_count FROM site_users GROUP BY ALL HAVING count(*) > 1"""

DUPLICATE_ITEM_KEYS = """
SELECT item_id, count(*) AS duplicate_count FROM catalog_items GROUP BY item_id HAVING count(*) > 1"""

DUPLICATE_USER_KEYS = """
SELECT user_id, count(*) AS duplicate_count FROM site_users GROUP BY user_id HAVING count(*) > 1"""


def _profile(table: str, label: str, text_cols: list[str], other_cols: list[str]) -> str:
    parts = [
        f"SELECT '{label}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS missing_count FROM {table}"
        for c in text_cols
    ] + [
        f"SELECT '{label}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing_count FROM {table}"
        for c in other_cols
    ]
    return "\nUNION ALL ".join(parts)


MISSING_VALUE_PROFILE = "\nUNION ALL ".join(
    [
        _profile("site_events", "events", ["user_id", "ga_session_id", "country", "device", "type", "item_id"], ["date"]),
        _profile("catalog_items", "items", ["item_id", "name", "brand", "variant", "category"], ["price_in_usd"]),
        _profile("site_users", "users", ["user_id"], ["ltv", "date"]),
    ]
)

MISSING_VALUE_REPORT = f"SELECT * FROM ({MISSING_VALUE_PROFILE}) WHERE missing_count > 0"

STAGE_ROW_COUNTS = _W + """
SELECT 'raw' AS stage, (SELECT count(*) FROM site_events) AS row_count
UNION ALL SELECT 'quarantined', (SELECT count(*) FROM site_events) - (SELECT count(*) FROM kept)
UNION ALL SELECT 'kept', (SELECT count(*) FROM kept)
UNION ALL SELECT 'deduplicated', (SELECT count(*) FROM cleaned)
UNION ALL SELECT 'facts', (SELECT count(*) FROM fact)
UNION ALL SELECT 'dim_users', (SELECT count(*) FROM dim_users)
UNION ALL SELECT 'dim_item', (SELECT count(*) FROM dim_item)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date)"""

_ACTIVE = f"(SELECT DISTINCT {_int('user_id')} AS user_id FROM cleaned WHERE {_int('user_id')} IS NOT NULL)"

USERS_WITHOUT_EVENTS = _W + f"""
SELECT count(*) FILTER (WHERE a.user_id IS NULL) AS users_without_events, count(*) AS total_users,
       CAST(round(100.0 * count(*) FILTER (WHERE a.user_id IS NULL) / nullif(count(*), 0), 4) AS DECIMAL(7,4))
         AS proportion_without_events
FROM dim_users d LEFT JOIN {_ACTIVE} a ON d.user_id = a.user_id"""

INACTIVE_USER_LIST = _W + f"""
SELECT d.user_id, d.ltv, d.date FROM dim_users d
WHERE d.user_id NOT IN {_ACTIVE}"""

LATEST_EVENT_PER_USER = _W + "SELECT * FROM latest"
DIM_USERS = _W + "SELECT * FROM dim_users"
DIM_ITEM = _W + "SELECT * FROM dim_item"
DIM_DATE = _W + "SELECT * FROM dim_date"
FACT_SALES = _W + "SELECT * FROM fact"

UNMATCHED_PURCHASES = _W + """
SELECT event_id, reason FROM (
  SELECT p.event_id,
    CASE WHEN p.uid IS NULL OR p.iid IS NULL OR (p.ga_session_id IS NOT NULL AND p.sid IS NULL) THEN 'bad_id'
         WHEN i.item_id IS NULL THEN 'no_item'
         WHEN u.user_id IS NULL THEN 'no_user'
         WHEN i.price_in_usd IS NULL THEN 'null_price' END AS reason
  FROM purchases p LEFT JOIN dim_item i ON p.iid = i.item_id LEFT JOIN dim_users u ON p.uid = u.user_id)
WHERE reason IS NOT NULL"""

CUSTOMER_PURCHASE_SUMMARY = _W + "SELECT * FROM customer_mart"
SALES_BY_ITEM_CATEGORY = _W + "SELECT * FROM product_mart"
USER_LTV_SUMMARY = _W + "SELECT * FROM ltv_mart"

MART_REVENUE_RECONCILIATION = _W + """
SELECT (SELECT count(*) FROM mart_facts) AS fact_rows,
       (SELECT coalesce(sum(price_in_usd), 0) FROM mart_facts) AS fact_revenue,
       (SELECT coalesce(sum(total_revenue), 0) FROM customer_mart) AS customer_mart_revenue,
       (SELECT coalesce(sum(total_revenue), 0) FROM product_mart) AS product_mart_revenue,
       (SELECT coalesce(sum(total_revenue), 0) FROM ltv_mart) AS ltv_mart_revenue"""

MART_PUBLISH = _W + """
SELECT 'CustomerPurchaseSummary' AS mart_name, count(*) AS row_count, sum(total_revenue) AS total_revenue FROM customer_mart
UNION ALL SELECT 'SalesByItemCategory', count(*), sum(total_revenue) FROM product_mart
UNION ALL SELECT 'UserLTVSummary', count(*), sum(total_revenue) FROM ltv_mart"""

PK_VIOLATIONS = f"""
SELECT 'items_text' AS check_name, item_id AS key_value, count(*) AS occurrences FROM catalog_items
GROUP BY item_id HAVING count(*) > 1 OR item_id IS NULL
UNION ALL
SELECT 'users_text', user_id, count(*) FROM site_users GROUP BY user_id HAVING count(*) > 1 OR user_id IS NULL
UNION ALL
SELECT 'items_integer', CAST({_int('item_id')} AS VARCHAR), count(*) FROM catalog_items
WHERE {_int('item_id')} IS NOT NULL GROUP BY {_int('item_id')} HAVING count(*) > 1
UNION ALL
SELECT 'users_integer', CAST({_int('user_id')} AS VARCHAR), count(*) FROM site_users
WHERE {_int('user_id')} IS NOT NULL GROUP BY {_int('user_id')} HAVING count(*) > 1"""

FK_VIOLATIONS = _W + """
SELECT 'site_events.user_id' AS relation, user_id AS key_value, count(*) AS orphan_rows FROM site_events
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM site_users WHERE user_id IS NOT NULL)
GROUP BY user_id
UNION ALL
SELECT 'site_events.item_id', item_id, count(*) FROM site_events
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM catalog_items WHERE item_id IS NOT NULL)
GROUP BY item_id
UNION ALL
SELECT 'factsales.user_id', CAST(user_id AS VARCHAR), count(*) FROM fact
WHERE user_id NOT IN (SELECT user_id FROM dim_users) GROUP BY user_id
UNION ALL
SELECT 'factsales.item_id', CAST(item_id AS VARCHAR), count(*) FROM fact
WHERE item_id NOT IN (SELECT item_id FROM dim_item) GROUP BY item_id
UNION ALL
SELECT 'factsales.date_id', strftime(date_id, '%Y-%m-%d %H:%M:%S'), count(*) FROM fact
WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date) GROUP BY date_id"""


def _bad_int(c: str) -> str:
    return f"({c} IS NOT NULL AND {_int(c)} IS NULL)"


SCHEMA_VIOLATIONS = _W + f"""
SELECT 'catalog_items' AS table_name, item_id AS row_ref, 'item_id' AS column_name, 'not_integer' AS reason
FROM catalog_items WHERE {_bad_int('item_id')}
UNION ALL SELECT 'catalog_items', item_id, 'name', 'too_long' FROM catalog_items WHERE length(name) > 100
UNION ALL SELECT 'catalog_items', item_id, 'price_in_usd', 'null' FROM catalog_items WHERE price_in_usd IS NULL
UNION ALL SELECT 'site_users', user_id, 'user_id', 'not_integer' FROM site_users WHERE {_bad_int('user_id')}
UNION ALL SELECT 'events', CAST(event_id AS VARCHAR), 'user_id', 'not_integer' FROM cleaned
  WHERE type = 'purchase' AND {_bad_int('user_id')}
UNION ALL SELECT 'events', CAST(event_id AS VARCHAR), 'item_id', 'not_integer' FROM cleaned
  WHERE type = 'purchase' AND {_bad_int('item_id')}
UNION ALL SELECT 'events', CAST(event_id AS VARCHAR), 'ga_session_id', 'not_integer' FROM cleaned
  WHERE type = 'purchase' AND {_bad_int('ga_session_id')}
UNION ALL SELECT 'events', CAST(event_id AS VARCHAR), 'country', 'too_long' FROM cleaned
  WHERE type = 'purchase' AND length(country) > 50
UNION ALL SELECT 'events', CAST(event_id AS VARCHAR), 'device', 'too_long' FROM cleaned
  WHERE type = 'purchase' AND length(device) > 50
UNION ALL SELECT 'events', CAST(event_id AS VARCHAR), 'user_id', 'null' FROM cleaned
  WHERE type = 'purchase' AND user_id IS NULL
UNION ALL SELECT 'events', CAST(event_id AS VARCHAR), 'item_id', 'null' FROM cleaned
  WHERE type = 'purchase' AND item_id IS NULL"""

SOURCE_QUALITY_AUDIT = f"""
WITH profile AS ({MISSING_VALUE_PROFILE}),
fk AS ({FK_VIOLATIONS}),
sv AS ({SCHEMA_VIOLATIONS}),
de AS ({DUPLICATE_EVENTS}),
rels(subject) AS (VALUES ('site_events.user_id'), ('site_events.item_id'), ('factsales.user_id'),
                         ('factsales.item_id'), ('factsales.date_id')),
tabs(subject) AS (VALUES ('catalog_items'), ('site_users'), ('events'))
SELECT 'missing' AS check_name, table_name || '.' || column_name AS subject, missing_count AS violations FROM profile
UNION ALL SELECT 'duplicate_rows', 'items', coalesce((SELECT sum(duplicate_count - 1) FROM ({DUPLICATE_ITEM_ROWS})), 0)
UNION ALL SELECT 'duplicate_rows', 'users', coalesce((SELECT sum(duplicate_count - 1) FROM ({DUPLICATE_USER_ROWS})), 0)
UNION ALL SELECT 'duplicate_keys', 'items', (SELECT count(*) FROM ({DUPLICATE_ITEM_KEYS}))
UNION ALL SELECT 'duplicate_keys', 'users', (SELECT count(*) FROM ({DUPLICATE_USER_KEYS}))
UNION ALL SELECT 'duplicate_events', 'events', (SELECT count(*) FROM de)
UNION ALL SELECT 'orphans', r.subject, coalesce((SELECT sum(orphan_rows) FROM fk WHERE fk.relation = r.subject), 0) FROM rels r
UNION ALL SELECT 'schema', t.subject, (SELECT count(*) FROM sv WHERE sv.table_name = t.subject) FROM tabs t"""

REVENUE_BY_COUNTRY_DEVICE = _W + """
SELECT country, device, count(*) AS purchases, sum(price_in_usd) AS revenue,
       100.0 * CAST(sum(price_in_usd) AS DOUBLE)
         / nullif(CAST((SELECT sum(price_in_usd) FROM mart_facts) AS DOUBLE), 0) AS revenue_share_pct
FROM mart_facts GROUP BY country, device"""

PURCHASE_VALUE_VARIANCE = _W + """
SELECT country, device, count(*) AS customers, avg(avg_purchase_value) AS mean_avg_purchase_value,
       var_samp(avg_purchase_value) AS var_avg_purchase_value
FROM customer_mart GROUP BY country, device"""

TOP_DEVICE_BY_COUNTRY = _W + """
SELECT country, device, revenue FROM (
  SELECT country, device, sum(price_in_usd) AS revenue FROM mart_facts GROUP BY country, device)
QUALIFY revenue = max(revenue) OVER (PARTITION BY country)"""

SESSIONS_PER_USER = _W + """
SELECT 'country' AS dimension, country AS value, count(DISTINCT user_id) AS users,
       count(DISTINCT (user_id, ga_session_id)) AS sessions,
       count(DISTINCT (user_id, ga_session_id)) / nullif(count(DISTINCT user_id), 0) AS sessions_per_user
FROM cleaned WHERE ga_session_id IS NOT NULL GROUP BY country
UNION ALL
SELECT 'device', device, count(DISTINCT user_id), count(DISTINCT (user_id, ga_session_id)),
       count(DISTINCT (user_id, ga_session_id)) / nullif(count(DISTINCT user_id), 0)
FROM cleaned WHERE ga_session_id IS NOT NULL GROUP BY device"""

LTV_REVENUE_RELATIONSHIP = _W + """
SELECT count(*) AS buyers,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(y, x) END AS correlation,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM (SELECT CAST(lifetime_value AS DOUBLE) AS x, CAST(total_revenue AS DOUBLE) AS y
      FROM ltv_mart WHERE lifetime_value IS NOT NULL)"""

HIGH_LTV_USERS = _W + """,
buyers AS (
  SELECT f.user_id, u.ltv, count(DISTINCT f.ga_session_id) AS sessions, count(*) AS purchases
  FROM mart_facts f JOIN dim_users u ON f.user_id = u.user_id
  WHERE u.ltv IS NOT NULL GROUP BY f.user_id, u.ltv)
SELECT user_id, ltv, sessions, purchases, purchases / sessions AS purchases_per_session
FROM buyers WHERE ltv >= (SELECT quantile_cont(CAST(ltv AS DOUBLE), 0.9) FROM buyers)"""

LTV_BY_COUNTRY = _W + """
SELECT country, count(*) AS users, avg(ltv) AS mean_ltv, min(ltv) AS min_ltv,
       quantile_cont(CAST(ltv AS DOUBLE), 0.25) AS q1_ltv, quantile_cont(CAST(ltv AS DOUBLE), 0.5) AS median_ltv,
       quantile_cont(CAST(ltv AS DOUBLE), 0.75) AS q3_ltv, max(ltv) AS max_ltv
FROM dim_users GROUP BY country"""

_CATEGORY_TOTALS = "(SELECT category, sum(purchase_count) AS purchases, sum(total_revenue) AS revenue FROM product_mart GROUP BY category)"

CATEGORY_REVENUE = _W + f"""
SELECT category, purchases, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM {_CATEGORY_TOTALS}"""

TOP_PRODUCTS_BY_CATEGORY = _W + """
SELECT category, product_rank, name, brand, purchase_count, total_revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY purchase_count DESC,
         name COLLATE C ASC NULLS LAST, brand COLLATE C ASC NULLS LAST) AS INTEGER) AS product_rank
  FROM product_mart)
WHERE product_rank <= 3"""

BEST_CATEGORY_AVG_PRICE = _W + f"""
SELECT category, purchases AS units, revenue, CAST(revenue AS DOUBLE) / purchases AS avg_price
FROM {_CATEGORY_TOTALS} ORDER BY purchases DESC, category COLLATE C ASC NULLS LAST LIMIT 3"""

_DATED = "(SELECT * FROM mart_facts WHERE date_id IS NOT NULL)"

SALES_TREND_DAILY = _W + f"""
SELECT CAST(date_id AS DATE) AS sales_day, count(*) AS units, sum(price_in_usd) AS revenue
FROM {_DATED} GROUP BY 1"""

SALES_TREND_WEEKLY = _W + f"""
SELECT CAST(date_trunc('week', date_id) AS DATE) AS week_start, count(*) AS units, sum(price_in_usd) AS revenue
FROM {_DATED} GROUP BY 1"""

SALES_TREND_MONTHLY = _W + f"""
SELECT CAST(date_trunc('month', date_id) AS DATE) AS month_start, count(*) AS units, sum(price_in_usd) AS revenue
FROM {_DATED} GROUP BY 1"""

SALES_BY_WEEKDAY = _W + f"""
SELECT dayname(date_id) AS day_of_week, CAST(isodow(date_id) AS INTEGER) AS weekday_number,
       count(*) AS units, sum(price_in_usd) AS revenue
FROM {_DATED} GROUP BY 1, 2"""

CATEGORY_SALES_TREND_MONTHLY = _W + f"""
SELECT CAST(date_trunc('month', date_id) AS DATE) AS month_start, category, count(*) AS units,
       sum(price_in_usd) AS revenue
FROM {_DATED} GROUP BY 1, 2"""

PRODUCT_SALES_TREND_DAILY = _W + f"""
SELECT CAST(date_id AS DATE) AS sales_day, item_id, count(*) AS units, sum(price_in_usd) AS revenue
FROM {_DATED} GROUP BY 1, 2"""

FUNNEL_CONVERSION = _W + """,
steps(step_number, step) AS (VALUES (1, 'add_to_cart'), (2, 'begin_checkout'), (3, 'add_shipping_info'),
                                    (4, 'add_payment_info'), (5, 'purchase')),
reached AS (
  SELECT type AS step, count(DISTINCT (user_id, ga_session_id)) AS sessions, count(DISTINCT user_id) AS users
  FROM cleaned WHERE ga_session_id IS NOT NULL GROUP BY type),
funnel AS (
  SELECT s.step_number, s.step, coalesce(r.sessions, 0) AS sessions, coalesce(r.users, 0) AS users
  FROM steps s LEFT JOIN reached r ON s.step = r.step)
SELECT step_number, step, sessions, users,
       sessions / nullif(first_value(sessions) OVER (ORDER BY step_number), 0) AS share_of_first,
       sessions / nullif(lag(sessions) OVER (ORDER BY step_number), 0) AS conversion_from_previous
FROM funnel"""

STAR_SCHEMA_BUILD = _W + """
SELECT 'MissingValuesSummary' AS table_name, 16 AS row_count
UNION ALL SELECT 'events_with_missing_country', (SELECT count(*) FROM site_events) - (SELECT count(*) FROM kept)
UNION ALL SELECT 'events', (SELECT count(*) FROM cleaned)
UNION ALL SELECT 'dim_users', (SELECT count(*) FROM dim_users)
UNION ALL SELECT 'dim_item', (SELECT count(*) FROM dim_item)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'factsales', (SELECT count(*) FROM fact)"""

TABLE_ROUNDTRIP = _W + """
SELECT 'events' AS table_name, (SELECT count(*) FROM cleaned) AS row_count, true AS same_rows
UNION ALL SELECT 'events_with_missing_country', (SELECT count(*) FROM site_events) - (SELECT count(*) FROM kept), true
UNION ALL SELECT 'MissingValuesSummary', 16, true
UNION ALL SELECT 'dim_users', (SELECT count(*) FROM dim_users), true
UNION ALL SELECT 'dim_item', (SELECT count(*) FROM dim_item), true
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date), true
UNION ALL SELECT 'factsales', (SELECT count(*) FROM fact), true"""

FACT_PARTITIONED_WRITE = _W + """
SELECT coalesce(strftime(date_id, '%Y-%m'), 'none') AS year_month, count(*) AS fact_rows,
       sum(price_in_usd) AS revenue, min(fact_id) AS min_fact_id, max(fact_id) AS max_fact_id
FROM fact GROUP BY 1"""

LATEST_EVENT_TIE_AUDIT = _W + f"""
SELECT l.user_id, l.date, count(*) AS tied_events, l.event_id, l.country, l.device,
       count(DISTINCT (coalesce('=' || c.country, ''), coalesce('=' || c.device, ''))) AS profiles
FROM latest l JOIN cleaned c ON {_int('c.user_id')} = l.user_id AND c.date IS NOT DISTINCT FROM l.date
GROUP BY l.user_id, l.date, l.event_id, l.country, l.device HAVING count(*) > 1"""

DIM_USERS_HISTORY = _W + f""",
stamps AS (
  SELECT {_int('user_id')} AS user_id, date, country, device FROM cleaned
  WHERE date IS NOT NULL AND {_int('user_id')} IN (SELECT user_id FROM dim_users)
  QUALIFY row_number() OVER (PARTITION BY {_int('user_id')}, date ORDER BY event_id DESC) = 1),
starts AS (
  SELECT * FROM stamps
  WINDOW w AS (PARTITION BY user_id ORDER BY date)
  QUALIFY row_number() OVER w = 1 OR lag(country) OVER w IS DISTINCT FROM country OR lag(device) OVER w IS DISTINCT FROM device)
SELECT user_id, country, device, date AS valid_from, lead(date) OVER (PARTITION BY user_id ORDER BY date) AS valid_to
FROM starts"""

FIRST_TOUCH_COHORTS = _W + f""",
users AS (SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS cohort_month FROM dim_users WHERE date IS NOT NULL),
seen AS (
  SELECT u.user_id, cohort_month, date_diff('month', cohort_month, date_trunc('month', c.date)) AS months_after, false AS bought, 0 AS revenue
  FROM users u JOIN cleaned c ON {_int('c.user_id')} = u.user_id WHERE c.date IS NOT NULL
  UNION ALL
  SELECT u.user_id, cohort_month, date_diff('month', cohort_month, date_trunc('month', f.date_id)), true, price_in_usd
  FROM users u JOIN mart_facts f ON f.user_id = u.user_id WHERE f.date_id IS NOT NULL)
SELECT cohort_month, CAST(months_after AS INTEGER) AS months_after,
       (SELECT count(*) FROM users u WHERE u.cohort_month = s.cohort_month) AS cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) FILTER (WHERE bought) AS buyers, sum(revenue) AS revenue
FROM seen s GROUP BY ALL"""

PRODUCTS_BOUGHT_TOGETHER = _W + """,
bought AS (
  SELECT DISTINCT f.user_id, f.ga_session_id, i.category, i.name, i.brand
  FROM mart_facts f JOIN dim_item i ON f.item_id = i.item_id)
SELECT a.category, a.name, a.brand, b.category AS other_category, b.name AS other_name, b.brand AS other_brand,
       count(*) AS sessions_together,
       count(*) / (SELECT count(*) FROM bought c WHERE c.category IS NOT DISTINCT FROM a.category
                     AND c.name IS NOT DISTINCT FROM a.name AND c.brand IS NOT DISTINCT FROM a.brand) AS share
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.ga_session_id = b.ga_session_id
WHERE (a.category, a.name, a.brand) IS DISTINCT FROM (b.category, b.name, b.brand)
GROUP BY a.category, a.name, a.brand, b.category, b.name, b.brand"""

PRODUCT_RECOMMENDATIONS = _W + """,
products AS (SELECT min(item_id) AS p, category, name, brand FROM dim_item GROUP BY category, name, brand),
bought AS (
  SELECT DISTINCT f.user_id, f.ga_session_id, p
  FROM mart_facts f JOIN dim_item i ON f.item_id = i.item_id
  JOIN products q ON (i.category, i.name, i.brand) IS NOT DISTINCT FROM (q.category, q.name, q.brand)),
together AS (
  SELECT a.p AS x, b.p AS y, count(*) AS n FROM bought a JOIN bought b USING (user_id, ga_session_id)
  WHERE a.p <> b.p GROUP BY a.p, b.p),
owned AS (SELECT DISTINCT user_id, p FROM bought),
scores AS (SELECT user_id, y AS p, sum(n) AS score FROM owned JOIN together ON p = x GROUP BY user_id, y)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS product_rank, category, name, brand, CAST(score AS BIGINT) AS score
FROM scores s JOIN products USING (p)
WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.user_id = s.user_id AND o.p = s.p)
WINDOW w AS (PARTITION BY user_id ORDER BY score DESC, category NULLS LAST, name NULLS LAST, brand NULLS LAST)
QUALIFY product_rank <= 10"""

FACT_SESSIONS = _W + f""",
visits AS (
  SELECT {_int('user_id')} AS user_id, {_int('ga_session_id')} AS ga_session_id, country, device, date, event_id,
         list_position(['add_to_cart', 'begin_checkout', 'add_shipping_info', 'add_payment_info', 'purchase'], type) AS step
  FROM cleaned WHERE {_int('user_id')} IN (SELECT user_id FROM dim_users) AND {_int('ga_session_id')} IS NOT NULL),
last_seen AS (
  SELECT * FROM visits
  QUALIFY row_number() OVER (PARTITION BY user_id, ga_session_id ORDER BY date DESC NULLS LAST, event_id DESC) = 1)
SELECT v.user_id, v.ga_session_id, any_value(l.country) AS country, any_value(l.device) AS device,
       min(v.date) AS started_at, max(v.date) AS ended_at, count(*) AS events,
       ['add_to_cart', 'begin_checkout', 'add_shipping_info', 'add_payment_info', 'purchase'][nullif(max(v.step), 0)] AS furthest_step,
       (SELECT count(*) FROM mart_facts f WHERE f.user_id = v.user_id AND f.ga_session_id = v.ga_session_id) AS purchases,
       coalesce((SELECT sum(price_in_usd) FROM mart_facts f WHERE f.user_id = v.user_id AND f.ga_session_id = v.ga_session_id), 0) AS revenue
FROM visits v JOIN last_seen l ON v.user_id = l.user_id AND v.ga_session_id = l.ga_session_id
GROUP BY v.user_id, v.ga_session_id"""

CUSTOMER_RFM_SCORES = _W + """,
buyers AS (
  SELECT user_id, max(CAST(date_id AS DATE)) AS day, count(DISTINCT ga_session_id) AS sessions, sum(price_in_usd) AS revenue
  FROM mart_facts WHERE date_id IS NOT NULL GROUP BY user_id)
SELECT user_id, CAST((SELECT max(day) FROM buyers) - day AS INTEGER) AS recency_days, sessions, revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY day) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY sessions) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM buyers"""

ABANDONED_CARTS = _W + f""",
typed AS (SELECT {_int('user_id')} AS user_id, {_int('item_id')} AS item_id, type, date FROM cleaned WHERE date IS NOT NULL),
added AS (SELECT user_id, item_id, max(date) AS last_added FROM typed WHERE type = 'add_to_cart' GROUP BY user_id, item_id)
SELECT a.user_id, a.item_id, last_added, i.name, i.category, i.price_in_usd
FROM added a JOIN dim_item i ON a.item_id = i.item_id JOIN dim_users u ON a.user_id = u.user_id
WHERE NOT EXISTS (SELECT 1 FROM typed t WHERE t.type = 'purchase' AND t.user_id = a.user_id
                    AND t.item_id = a.item_id AND t.date >= last_added)"""

QUERIES = {
    "fact_sessions": FACT_SESSIONS,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES,
    "abandoned_carts": ABANDONED_CARTS,
    "events_missing_country": EVENTS_MISSING_COUNTRY,
    "events_with_country": EVENTS_WITH_COUNTRY,
    "event_surrogate_key": EVENT_SURROGATE_KEY,
    "dedup_events": DEDUP_EVENTS,
    "dedup_removed_events": DEDUP_REMOVED_EVENTS,
    "country_conflict_duplicates": COUNTRY_CONFLICT_DUPLICATES,
    "duplicate_events": DUPLICATE_EVENTS,
    "late_arrivals": LATE_ARRIVALS,
    "duplicate_item_rows": DUPLICATE_ITEM_ROWS,
    "duplicate_user_rows": DUPLICATE_USER_ROWS,
    "duplicate_item_keys": DUPLICATE_ITEM_KEYS,
    "duplicate_user_keys": DUPLICATE_USER_KEYS,
    "missing_value_profile": MISSING_VALUE_PROFILE,
    "missing_value_report": MISSING_VALUE_REPORT,
    "stage_row_counts": STAGE_ROW_COUNTS,
    "users_without_events": USERS_WITHOUT_EVENTS,
    "inactive_user_list": INACTIVE_USER_LIST,
    "latest_event_per_user": LATEST_EVENT_PER_USER,
    "dim_users": DIM_USERS,
    "dim_item": DIM_ITEM,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
    "unmatched_purchases": UNMATCHED_PURCHASES,
    "customer_purchase_summary": CUSTOMER_PURCHASE_SUMMARY,
    "sales_by_item_category": SALES_BY_ITEM_CATEGORY,
    "user_ltv_summary": USER_LTV_SUMMARY,
    "mart_revenue_reconciliation": MART_REVENUE_RECONCILIATION,
    "mart_publish": MART_PUBLISH,
    "pk_violations": PK_VIOLATIONS,
    "fk_violations": FK_VIOLATIONS,
    "schema_violations": SCHEMA_VIOLATIONS,
    "source_quality_audit": SOURCE_QUALITY_AUDIT,
    "revenue_by_country_device": REVENUE_BY_COUNTRY_DEVICE,
    "purchase_value_variance": PURCHASE_VALUE_VARIANCE,
    "top_device_by_country": TOP_DEVICE_BY_COUNTRY,
    "sessions_per_user": SESSIONS_PER_USER,
    "ltv_revenue_relationship": LTV_REVENUE_RELATIONSHIP,
    "high_ltv_users": HIGH_LTV_USERS,
    "ltv_by_country": LTV_BY_COUNTRY,
    "category_revenue": CATEGORY_REVENUE,
    "top_products_by_category": TOP_PRODUCTS_BY_CATEGORY,
    "best_category_avg_price": BEST_CATEGORY_AVG_PRICE,
    "sales_trend_daily": SALES_TREND_DAILY,
    "sales_trend_weekly": SALES_TREND_WEEKLY,
    "sales_trend_monthly": SALES_TREND_MONTHLY,
    "sales_by_weekday": SALES_BY_WEEKDAY,
    "category_sales_trend_monthly": CATEGORY_SALES_TREND_MONTHLY,
    "product_sales_trend_daily": PRODUCT_SALES_TREND_DAILY,
    "funnel_conversion": FUNNEL_CONVERSION,
    "star_schema_build": STAR_SCHEMA_BUILD,
    "table_roundtrip": TABLE_ROUNDTRIP,
    "fact_partitioned_write": FACT_PARTITIONED_WRITE,
}

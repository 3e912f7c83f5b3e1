"""The model's definitions restated in plain SQL (DuckDB dialect).

These texts are an independent statement of what the builds compute, used by
the tests to check each analysis against a second engine over the raw export
tables (`src_orders`, `src_order_items`, ...). Money stays DECIMAL and every
rounded figure is computed with integer arithmetic, so both engines must agree
to the cent.
"""

from __future__ import annotations

# Characters trimmed from raw values: space, tab, newline, carriage return,
# form feed and vertical tab.
WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

TS_PATTERN = "'^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$'"


def clean(x: str) -> str:
    """Trimmed text, NULL when blank."""
    return f"NULLIF(trim({x}, {WS}), '')"


def ts(x: str) -> str:
    """'d-m-yy H:mm' text to a timestamp; NULL when blank, malformed or impossible."""
    t = clean(x)

    def part(i: int) -> str:
        return f"TRY_CAST(regexp_extract({t}, {TS_PATTERN}, {i}) AS INTEGER)"

    year = f"(CASE WHEN {part(3)} < 70 THEN 2000 ELSE 1900 END + {part(3)})"
    return (
        f"(CASE WHEN regexp_matches({t}, {TS_PATTERN}) THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d', "
        f"{year}, {part(2)}, {part(1)}, {part(4)}, {part(5)}), '%Y-%m-%d %H:%M') END)"
    )


def day_key(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


def money(x: str) -> str:
    return f"(CASE WHEN regexp_matches({clean(x)}, '^-?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({clean(x)} AS DECIMAL(10,2)) END)"


def whole(x: str, non_negative: bool = False) -> str:
    v = f"(CASE WHEN regexp_matches({clean(x)}, '^[+-]?[0-9]+$') THEN TRY_CAST({clean(x)} AS INTEGER) END)"
    return f"(CASE WHEN {v} >= 0 THEN {v} END)" if non_negative else v


def coord(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({clean(x)}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
        f"THEN TRY_CAST({clean(x)} AS DECIMAL(30,8)) END)"
    )


def cents(x: str) -> str:
    """A DECIMAL(.,2) amount as an exact integer number of cents."""
    return f"CAST(({x}) * 100 AS HUGEINT)"


def units8(x: str) -> str:
    """A DECIMAL with 8 places as an exact integer count of 1e-8."""
    return f"CAST(CAST({x} AS DECIMAL(28,8)) * 100000000 AS HUGEINT)"


def rdiv(n: str, d: str, factor: int = 1, out: str = "DECIMAL(20,2)", digits: int = 2) -> str:
    """round(factor * n / d / 100, 2) half away from zero for integers n and d (d > 0).

    With n in cents and factor 1 this is an exact money mean; with counts and
    factor 10000 an exact percentage. NULL when d is 0 or NULL.
    """
    num = f"(CAST({n} AS HUGEINT) * {factor})"
    den = f"CAST({d} AS HUGEINT)"
    q = f"(sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})))"
    unit = "0." + "0" * (digits - 1) + "1"
    return f"(CASE WHEN {den} <> 0 THEN CAST(CAST({q} AS DECIMAL(28,0)) * {unit} AS {out}) END)"


def pct(n: str, d: str) -> str:
    """100 * n / d rounded to two places, n and d integers."""
    return rdiv(n, d, 10000)


def count_mean(total: str, n: str) -> str:
    """An integer total divided by a count, rounded to two places."""
    return rdiv(total, n, 100)


def money_mean(total: str, n: str) -> str:
    """A DECIMAL(.,2) total divided by a count, rounded to two places."""
    return rdiv(cents(total), n, 1)


def money_pct(part: str, whole_: str) -> str:
    """100 * part / whole of two DECIMAL(.,2) amounts, rounded to two places."""
    return rdiv(cents(part), cents(whole_), 10000)


def round4(x: str) -> str:
    """A DECIMAL coordinate rounded half away from zero to 4 places."""
    return f"CAST(round({x}, 4) AS DECIMAL(12,4))"


LIFECYCLE = (
    ("order_purchase_timestamp", "purchase"),
    ("order_approved_at", "approved"),
    ("order_delivered_carrier_date", "carrier_delivered"),
    ("order_delivered_customer_date", "customer_delivered"),
    ("order_estimated_delivery_date", "estimated_delivery"),
)

_ts_cols = ",\n    ".join(f"{ts(raw)} AS {name}_ts" for raw, name in LIFECYCLE)
_key_cols = ",\n    ".join(f"{day_key(f'CAST({name}_ts AS DATE)')} AS {name}_date_key" for _, name in LIFECYCLE)
_day_list = ", ".join(f"CAST({ts(raw)} AS DATE)" for raw, _ in LIFECYCLE)

# Common table expressions defining the whole model over the raw exports.
MODEL_CTES = f"""
orders_arrival AS (
  SELECT *, row_number() OVER () AS arrival FROM src_orders
),
orders_latest AS (
  SELECT * FROM orders_arrival
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival DESC) = 1
),
orders_ts AS (
  SELECT order_id, customer_id, lower({clean('order_status')}) AS order_status,
    {_ts_cols}
  FROM orders_latest
),
orders_cur AS (
  SELECT *,
    {_key_cols}
  FROM orders_ts
),
bounds AS (
  SELECT min(least({_day_list})) AS lo, max(greatest({_day_list})) AS hi FROM src_orders
),
dim_date AS (
  SELECT {day_key('d')} AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
    CAST(quarter(d) AS TINYINT) AS quarter, CAST(month(d) AS TINYINT) AS month,
    strftime(d, '%B') AS month_name, CAST(day(d) AS TINYINT) AS day_of_month,
    CAST(dayofweek(d) + 1 AS TINYINT) AS day_of_week, strftime(d, '%A') AS day_name,
    CAST(CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS TINYINT) AS is_weekend
  FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds WHERE lo IS NOT NULL)
),
items_typed AS (
  SELECT DISTINCT ON (order_id, order_item_id) order_id, {whole('order_item_id')} AS order_item_id,
    product_id AS product_key, seller_id AS seller_key,
    {money('price')} AS price, {money('freight_value')} AS freight_value
  FROM src_order_items
),
fact_order_items AS (
  SELECT i.order_id, i.order_item_id, CAST(NULL AS VARCHAR) AS customer_zip_code_prefix,
    o.customer_id AS customer_key, i.product_key, i.seller_key, o.purchase_date_key,
    o.approved_date_key, o.carrier_delivered_date_key, o.customer_delivered_date_key,
    o.estimated_delivery_date_key, o.order_status, i.price, i.freight_value
  FROM items_typed i JOIN orders_cur o ON i.order_id = o.order_id
  WHERE i.price IS NOT NULL AND i.freight_value IS NOT NULL
),
payments_typed AS (
  SELECT DISTINCT ON (order_id, payment_sequential) order_id,
    {whole('payment_sequential')} AS payment_sequential, {clean('payment_type')} AS payment_type,
    {whole('payment_installments')} AS payment_installments, {money('payment_value')} AS payment_value
  FROM src_order_payments
),
fact_order_payments AS (
  SELECT p.order_id, p.payment_sequential, o.customer_id AS customer_key, o.purchase_date_key,
    p.payment_type, p.payment_installments, p.payment_value
  FROM payments_typed p JOIN orders_cur o ON p.order_id = o.order_id
  WHERE p.payment_value IS NOT NULL
),
translation AS (
  SELECT DISTINCT ON (product_category_name) product_category_name AS raw_name,
    product_category_name_english FROM src_category_translation
),
dim_products AS (
  SELECT p.product_id, {clean('p.product_category_name')} AS product_category_name,
    coalesce(t.product_category_name_english, {clean('p.product_category_name')}, 'unknown')
      AS product_category_name_english,
    {whole('p.product_name_lenght', True)} AS product_name_length,
    {whole('p.product_description_lenght', True)} AS product_description_length,
    {whole('p.product_photos_qty', True)} AS product_photos_qty,
    {whole('p.product_weight_g', True)} AS product_weight_g,
    {whole('p.product_length_cm', True)} AS product_length_cm,
    {whole('p.product_height_cm', True)} AS product_height_cm,
    {whole('p.product_width_cm', True)} AS product_width_cm
  FROM (SELECT DISTINCT ON (product_id) * FROM src_products) p
  LEFT JOIN translation t ON {clean('p.product_category_name')} = t.raw_name
),
dim_geolocation AS (
  SELECT {clean('geolocation_zip_code_prefix')} AS geolocation_zip_code_prefix,
    TRY_CAST({rdiv(units8(f"sum({coord('geolocation_lat')})"), f"count({coord('geolocation_lat')})", 1, "DECIMAL(20,8)", 8)} AS DECIMAL(10,8)) AS geolocation_lat,
    TRY_CAST({rdiv(units8(f"sum({coord('geolocation_lng')})"), f"count({coord('geolocation_lng')})", 1, "DECIMAL(20,8)", 8)} AS DECIMAL(11,8)) AS geolocation_lng,
    max({clean('geolocation_city')}) AS geolocation_city,
    max({clean('geolocation_state')}) AS geolocation_state
  FROM src_geolocation GROUP BY 1
),
dim_customers AS (
  SELECT {clean('c.customer_id')} AS customer_id, {clean('c.customer_unique_id')} AS customer_unique_id,
    {clean('c.customer_zip_code_prefix')} AS customer_zip_code_prefix,
    {clean('c.customer_city')} AS customer_city, {clean('c.customer_state')} AS customer_state,
    g.geolocation_lat AS latitude, g.geolocation_lng AS longitude
  FROM src_customers c LEFT JOIN dim_geolocation g
    ON {clean('c.customer_zip_code_prefix')} = g.geolocation_zip_code_prefix
),
dim_sellers AS (
  SELECT {clean('s.seller_id')} AS seller_id, {clean('s.seller_zip_code_prefix')} AS seller_zip_code_prefix,
    {clean('s.seller_city')} AS seller_city, {clean('s.seller_state')} AS seller_state,
    g.geolocation_lat AS latitude, g.geolocation_lng AS longitude
  FROM src_sellers s LEFT JOIN dim_geolocation g
    ON {clean('s.seller_zip_code_prefix')} = g.geolocation_zip_code_prefix
),
live_items AS (
  SELECT *, price + freight_value AS rev FROM fact_order_items
  WHERE order_status IS NOT NULL AND order_status <> 'cancelled'
)"""


def with_model(body: str) -> str:
    """A full query: the model CTEs, then `body` (more CTEs may precede its SELECT)."""
    return f"WITH {MODEL_CTES}\n{body}"

"""Reference SQL for the fixed-parameter listings, in DuckDB's dialect."""

_CATALOG_SELECT = """
  p.id AS product_id, p.name, p.price, p.category, p.unit, p.available_quantity, p.farmer_id,
  (SELECT u.name FROM users u WHERE u.id = p.farmer_id) AS farmer_name,
  (SELECT u.phone FROM users u WHERE u.id = p.farmer_id) AS farmer_phone,
  (SELECT u.image_url FROM users u WHERE u.id = p.farmer_id) AS farmer_image_url,
  p.district_id, (SELECT d.name FROM districts d WHERE d.id = p.district_id) AS district_name
"""

CATALOG_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY p.price ASC NULLS LAST, p.id) AS INTEGER) AS position, """ + _CATALOG_SELECT + """
  FROM products p
  WHERE p.is_active AND (lower(p.name) LIKE '%rice%' OR lower(p.description) LIKE '%rice%')
    AND p.price >= 50.00 AND p.price <= 500.00)
WHERE position BETWEEN 21 AND 40
"""

CATALOG_PAGE_COUNT_SQL = """
SELECT 2 AS page, 20 AS "limit", count(*) AS total, CAST(ceil(count(*) / 20.0) AS BIGINT) AS pages
FROM products p
WHERE p.is_active AND (lower(p.name) LIKE '%rice%' OR lower(p.description) LIKE '%rice%')
  AND p.price >= 50.00 AND p.price <= 500.00
"""

ALL_PRODUCTS_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY p.name ASC NULLS LAST, p.id) AS INTEGER) AS position, """ + _CATALOG_SELECT + """
  FROM products p WHERE lower(p.name) LIKE '%mango%' OR lower(p.description) LIKE '%mango%')
WHERE position <= 50
"""

DISTRICT_PRODUCTS_PAGE_SQL = """
WITH top AS (
  SELECT d.id FROM districts d
  ORDER BY (SELECT count(*) FROM products p WHERE p.district_id = d.id AND p.is_active) DESC, d.name, d.id LIMIT 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY p.name ASC NULLS LAST, p.id) AS INTEGER) AS position, """ + _CATALOG_SELECT + """
  FROM products p WHERE p.is_active AND p.district_id = (SELECT id FROM top))
WHERE position <= 20
"""

FARMER_PRODUCTS_PAGE_SQL = """
WITH top AS (
  SELECT u.id FROM users u WHERE u.role = 'farmer'
  ORDER BY (SELECT count(*) FROM products p WHERE p.farmer_id = u.id) DESC, u.id LIMIT 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY p.created_at DESC NULLS FIRST, p.id) AS INTEGER) AS position,
    p.id AS product_id, p.name, p.price, p.is_active, p.created_at,
    (SELECT d.name FROM districts d WHERE d.id = p.district_id) AS district_name
  FROM products p WHERE p.farmer_id = (SELECT id FROM top))
WHERE position <= 20
"""

ALL_USERS_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY u.registration_date DESC NULLS FIRST, u.id) AS INTEGER) AS position,
    u.id AS user_id, u.name, u.phone, u.registration_date,
    (SELECT d.name FROM districts d WHERE d.id = u.district_id) AS district_name
  FROM users u
  WHERE u.role = 'agent' AND u.is_active = true AND (lower(u.name) LIKE '%017%' OR lower(u.phone) LIKE '%017%'))
WHERE position <= 20
"""

ALL_ORDERS_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY o.total_price DESC NULLS FIRST, o.id) AS INTEGER) AS position,
    o.id AS order_id, o.total_price, o.created_at, p.name AS product_name, f.name AS farmer_name,
    d.name AS district_name, c.name AS customer_name, a.name AS agent_name
  FROM market_orders o
  LEFT JOIN products p ON p.id = o.product_id
  LEFT JOIN users f ON f.id = p.farmer_id
  LEFT JOIN districts d ON d.id = p.district_id
  LEFT JOIN users c ON c.id = o.customer_id
  LEFT JOIN users a ON a.id = o.agent_id
  WHERE o.status = 'delivered')
WHERE position <= 20
"""

ORDER_DETAILS_EXPORT_SQL = """
SELECT o.id AS order_id, o.status, o.quantity, o.total_price, o.commission, o.created_at, o.product_id,
  p.name AS product_name, p.price AS product_price, p.farmer_id, f.name AS farmer_name, f.phone AS farmer_phone,
  d.name AS district_name, o.customer_id, c.name AS customer_name, c.phone AS customer_phone,
  o.agent_id, a.name AS agent_name, a.phone AS agent_phone
FROM market_orders o
LEFT JOIN products p ON p.id = o.product_id
LEFT JOIN users f ON f.id = p.farmer_id
LEFT JOIN districts d ON d.id = p.district_id
LEFT JOIN users c ON c.id = o.customer_id
LEFT JOIN users a ON a.id = o.agent_id
"""

DISTRICT_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS position, id AS district_id, name FROM districts
"""

DISTRICT_AGENTS_SQL = """
SELECT u.district_id, CAST(row_number() OVER (PARTITION BY u.district_id ORDER BY u.name, u.id) AS INTEGER) AS position,
  u.id AS agent_id, u.name, u.phone
FROM users u WHERE u.role = 'agent' AND u.is_active AND u.district_id IN (SELECT id FROM districts)
"""

PRODUCT_DETAILS_SQL = """
WITH ids AS (
  SELECT DISTINCT regexp_extract(path, '^/api/v1/products/([0-9a-fA-F-]{36})$', 1) AS product_id
  FROM api_requests WHERE method = 'GET' AND regexp_matches(path, '^/api/v1/products/[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'))
SELECT ids.product_id, CASE WHEN p.id IS NULL THEN 'PRODUCT_NOT_FOUND' ELSE 'OK' END AS code,
  p.name, p.price, p.category, p.unit, p.available_quantity, f.name AS farmer_name, f.phone AS farmer_phone,
  d.name AS district_name
FROM ids
LEFT JOIN products p ON p.id = ids.product_id AND p.is_active
LEFT JOIN users f ON f.id = p.farmer_id
LEFT JOIN districts d ON d.id = p.district_id
"""

ORDER_LOOKUP_SQL = """
WITH asks AS (
  SELECT DISTINCT actor_id, regexp_extract(path, '^/api/v1/orders/([^/?]+)/status', 1) AS order_id
  FROM api_requests
  WHERE method = 'PUT' AND regexp_matches(path, '^/api/v1/orders/[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}/status$')
    AND actor_id IS NOT NULL)
SELECT a.actor_id, a.order_id,
  CASE WHEN u.id IS NULL THEN 'USER_NOT_FOUND'
       WHEN o.id IS NULL THEN 'ORDER_NOT_FOUND'
       WHEN u.role = 'admin' OR o.customer_id = a.actor_id OR o.agent_id = a.actor_id OR p.farmer_id = a.actor_id THEN 'OK'
       ELSE 'ACCESS_DENIED' END AS code,
  CASE WHEN code = 'OK' THEN o.status END AS status,
  CASE WHEN code = 'OK' THEN o.total_price END AS total_price
FROM asks a
LEFT JOIN users u ON u.id = a.actor_id
LEFT JOIN market_orders o ON o.id = a.order_id
LEFT JOIN products p ON p.id = o.product_id
"""

PROFILE_EXTRACT_SQL = """
SELECT id, name, phone, role, language, image_url, nid, district_id, registration_date, is_active FROM users
"""

AGENT_DIRECTORY_SQL = """
WITH agents AS (
  SELECT *, row_number() OVER (PARTITION BY district_id ORDER BY name, id) AS nth,
    count(*) OVER (PARTITION BY district_id) AS n
  FROM users WHERE role = 'agent' AND is_active AND district_id IS NOT NULL)
SELECT d.id AS district_id, 'OK' AS code, d.name AS district_name, coalesce(a.n, 0) AS total,
  (coalesce(a.n, 0) + 19) // 20 AS pages, (a.nth + 19) // 20 AS page, a.nth AS position, a.id AS agent_id, a.name,
  a.phone, a.image_url, a.registration_date
FROM districts d LEFT JOIN agents a ON a.district_id = d.id
UNION ALL
SELECT district_id, 'DISTRICT_NOT_FOUND', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM (SELECT district_id FROM users UNION SELECT district_id FROM products)
WHERE district_id IS NOT NULL AND district_id NOT IN (SELECT id FROM districts)
"""

"""Reference SQL for the data-quality jobs, in DuckDB's dialect."""

CHECK_UNIQUE_SQL = """
SELECT 'districts' AS table_name, 'id' AS column_name, id AS value, count(*) AS rows FROM districts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'districts', 'name', name, count(*) FROM districts WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'users', 'id', id, count(*) FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'users', 'phone', phone, count(*) FROM users WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) > 1
UNION ALL SELECT 'products', 'id', id, count(*) FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'market_orders', 'id', id, count(*) FROM market_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'order_items', 'id', id, count(*) FROM order_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

CHECK_REFERENCES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, id AS row_id, 'district_id' AS column_name, district_id AS value FROM users t
    WHERE district_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM districts d WHERE d.id = t.district_id)
  UNION ALL SELECT 'products', id, 'farmer_id', farmer_id FROM products t
    WHERE farmer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = t.farmer_id)
  UNION ALL SELECT 'products', id, 'district_id', district_id FROM products t
    WHERE district_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM districts d WHERE d.id = t.district_id)
  UNION ALL SELECT 'market_orders', id, 'product_id', product_id FROM market_orders t
    WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = t.product_id)
  UNION ALL SELECT 'market_orders', id, 'customer_id', customer_id FROM market_orders t
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = t.customer_id)
  UNION ALL SELECT 'market_orders', id, 'agent_id', agent_id FROM market_orders t
    WHERE agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = t.agent_id)
  UNION ALL SELECT 'order_items', id, 'order_id', order_id FROM order_items t
    WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM market_orders o WHERE o.id = t.order_id)
  UNION ALL SELECT 'order_items', id, 'product_id', product_id FROM order_items t
    WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = t.product_id))
"""

CHECK_ROWS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'districts' AS table_name, id AS row_id, 'name' AS column_name, 'not_null' AS rule FROM districts WHERE name IS NULL
  UNION ALL SELECT 'districts', id, 'name', 'length' FROM districts WHERE length(name) > 100
  UNION ALL SELECT 'users', id, c, 'not_null' FROM (
    SELECT id, 'name' AS c FROM users WHERE name IS NULL UNION ALL SELECT id, 'phone' FROM users WHERE phone IS NULL
    UNION ALL SELECT id, 'role' FROM users WHERE role IS NULL)
  UNION ALL SELECT 'users', id, 'name', 'length' FROM users WHERE length(name) > 255
  UNION ALL SELECT 'users', id, 'phone', 'length' FROM users WHERE length(phone) > 20
  UNION ALL SELECT 'users', id, 'language', 'length' FROM users WHERE length(language) > 10
  UNION ALL SELECT 'users', id, 'nid', 'length' FROM users WHERE length(nid) > 20
  UNION ALL SELECT 'users', id, 'role', 'domain' FROM users WHERE role NOT IN ('farmer', 'agent', 'customer', 'admin')
  UNION ALL SELECT 'products', id, c, 'not_null' FROM (
    SELECT id, 'farmer_id' AS c FROM products WHERE farmer_id IS NULL UNION ALL SELECT id, 'name' FROM products WHERE name IS NULL
    UNION ALL SELECT id, 'price' FROM products WHERE price IS NULL UNION ALL SELECT id, 'district_id' FROM products WHERE district_id IS NULL)
  UNION ALL SELECT 'products', id, 'name', 'length' FROM products WHERE length(name) > 255
  UNION ALL SELECT 'products', id, 'category', 'length' FROM products WHERE length(category) > 100
  UNION ALL SELECT 'products', id, 'unit', 'length' FROM products WHERE length(unit) > 50
  UNION ALL SELECT 'products', id, 'price', 'positive' FROM products WHERE price <= 0
  UNION ALL SELECT 'market_orders', id, c, 'not_null' FROM (
    SELECT id, 'product_id' AS c FROM market_orders WHERE product_id IS NULL
    UNION ALL SELECT id, 'customer_id' FROM market_orders WHERE customer_id IS NULL
    UNION ALL SELECT id, 'quantity' FROM market_orders WHERE quantity IS NULL
    UNION ALL SELECT id, 'unit_price' FROM market_orders WHERE unit_price IS NULL
    UNION ALL SELECT id, 'total_price' FROM market_orders WHERE total_price IS NULL)
  UNION ALL SELECT 'market_orders', id, 'quantity', 'positive' FROM market_orders WHERE quantity <= 0
  UNION ALL SELECT 'market_orders', id, 'status', 'domain' FROM market_orders
    WHERE status NOT IN ('booked', 'confirmed', 'picked', 'delivered', 'cancelled')
  UNION ALL SELECT 'order_items', id, 'quantity', 'positive' FROM order_items WHERE quantity <= 0)
"""

NORMALIZE_PHONES_SQL = """
SELECT id AS user_id, phone,
  CASE WHEN phone IS NULL THEN NULL WHEN starts_with(phone, '+88') THEN phone ELSE '+88' || phone END AS phone_normalized,
  coalesce(regexp_full_match(phone, '(\\+88)?01[3-9][0-9]{8}'), false) AS valid
FROM users
"""

ORDER_PRICE_CHECK_SQL = """
SELECT * EXCLUDE (rate_ok) FROM (
  SELECT id AS order_id, total_price,
    CAST(round(unit_price * quantity, 2) AS DECIMAL(20,2)) AS expected_total, commission,
    CAST(CASE WHEN agent_id IS NULL THEN 0 ELSE round(unit_price * quantity * 0.05, 2) END AS DECIMAL(20,2)) AS expected_commission,
    coalesce(total_price = round(unit_price * quantity, 2), false) AS total_ok,
    coalesce(commission IS NOT NULL AND CASE WHEN agent_id IS NULL THEN commission = 0
      ELSE commission = round(unit_price * quantity * 0.05, 2) OR commission = round(total_price * 0.05, 2) END, false) AS commission_ok,
    coalesce(commission_rate = 5.00, false) AS rate_ok
  FROM market_orders)
WHERE NOT total_ok OR NOT commission_ok OR NOT rate_ok
"""

AGENT_DISTRICT_MISMATCH_SQL = """
SELECT o.id AS order_id, o.agent_id,
  CASE WHEN a.id IS NULL OR a.role IS DISTINCT FROM 'agent' OR NOT coalesce(a.is_active, false) THEN 'AGENT_NOT_FOUND'
       ELSE 'AGENT_DISTRICT_MISMATCH' END AS code
FROM market_orders o
LEFT JOIN users a ON a.id = o.agent_id
LEFT JOIN products p ON p.id = o.product_id
WHERE o.agent_id IS NOT NULL
  AND (a.id IS NULL OR a.role IS DISTINCT FROM 'agent' OR NOT coalesce(a.is_active, false)
       OR a.district_id IS NULL OR p.district_id IS NULL OR a.district_id <> p.district_id)
"""

ITEM_SUBTOTAL_CHECK_SQL = """
SELECT id AS item_id, order_id, subtotal, CAST(round(unit_price * quantity, 2) AS DECIMAL(20,2)) AS expected_subtotal,
  coalesce(subtotal = round(unit_price * quantity, 2), false) AS subtotal_ok, count(*) AS copies
FROM order_items
GROUP BY ALL
HAVING NOT subtotal_ok OR count(*) > 1
"""

"""Reference SQL for the visibility and access audits, in DuckDB's dialect."""

RESOLVE_ACTORS_SQL = """
SELECT r.request_id, r.actor_id,
  CASE WHEN r.actor_id IS NULL THEN 'ANONYMOUS' WHEN u.id IS NULL THEN 'USER_NOT_FOUND'
       WHEN u.is_active IS DISTINCT FROM true THEN 'ACCOUNT_INACTIVE' ELSE 'OK' END AS code,
  u.role
FROM (SELECT DISTINCT request_id, actor_id FROM api_requests) r LEFT JOIN users u ON u.id = r.actor_id
"""

EFFECTIVE_ROLES_SQL = """
SELECT a.actor_id, coalesce(u.role, 'customer') AS effective_role, u.id IS NOT NULL AS known
FROM (SELECT DISTINCT actor_id FROM api_requests WHERE actor_id IS NOT NULL) a LEFT JOIN users u ON u.id = a.actor_id
"""

VISIBLE_ROWS_BY_VIEWER_SQL = """
SELECT v.id AS viewer_id,
  CASE WHEN coalesce(v.role, 'customer') = 'admin' THEN (SELECT count(*) FROM users) ELSE 1 END AS visible_users,
  CASE WHEN coalesce(v.role, 'customer') = 'admin' THEN (SELECT count(*) FROM products)
       ELSE (SELECT count(*) FROM products p WHERE p.is_active OR p.farmer_id = v.id) END AS visible_products,
  (SELECT count(*) FROM districts) AS visible_districts
FROM users v
"""

VISIBLE_ORDERS_SQL = """
SELECT viewer_id, order_id FROM (
  SELECT customer_id AS viewer_id, id AS order_id FROM market_orders
  UNION SELECT agent_id, id FROM market_orders
  UNION SELECT farmer_id, market_orders.id FROM market_orders INNER JOIN products ON products.id = product_id)
SEMI JOIN (SELECT id FROM users WHERE role IS DISTINCT FROM 'admin') AS viewers ON viewers.id = viewer_id
"""

VISIBLE_ORDER_ITEMS_SQL = """
SELECT DISTINCT vo.viewer_id, i.id AS item_id
FROM (""" + VISIBLE_ORDERS_SQL + """) vo JOIN order_items i ON i.order_id = vo.order_id
"""

_UUID = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"

AUDIT_ROLES_SQL = """
WITH r AS (SELECT DISTINCT request_id, actor_id, method, split_part(path, '?', 1) AS p FROM api_requests),
g AS (
  SELECT *, CASE
    WHEN (method = 'POST' AND p = '/api/v1/products')
      OR (method IN ('PUT', 'DELETE') AND regexp_full_match(p, '/api/v1/products/""" + _UUID + """'))
      OR (method = 'GET' AND p = '/api/v1/products/farmer/my-products') THEN ['farmer', 'admin']
    WHEN (method = 'POST' AND p = '/api/v1/orders')
      OR (method = 'PUT' AND regexp_full_match(p, '/api/v1/orders/""" + _UUID + """/assign-agent')) THEN ['customer', 'admin']
    WHEN method = 'PUT' AND regexp_full_match(p, '/api/v1/orders/""" + _UUID + """/status') THEN ['agent', 'farmer', 'admin']
    WHEN p = '/api/v1/admin' OR starts_with(p, '/api/v1/admin/') THEN ['admin']
  END AS allowed FROM r)
SELECT g.request_id, g.actor_id,
  CASE WHEN u.id IS NULL THEN 'USER_NOT_FOUND' WHEN u.is_active IS DISTINCT FROM true THEN 'ACCOUNT_INACTIVE'
       WHEN NOT list_contains(allowed, u.role) OR u.role IS NULL THEN 'INSUFFICIENT_PERMISSIONS' ELSE 'OK' END AS code
FROM g LEFT JOIN users u ON u.id = g.actor_id
WHERE allowed IS NOT NULL
"""

AUDIT_UPLOADS_SQL = """
WITH f AS (
  SELECT upload_id, uploader_id,
    CASE WHEN image_type = 'user' THEN CASE role WHEN 'farmer' THEN 'farmer-user-image' WHEN 'customer' THEN 'customer-image'
      WHEN 'agent' THEN 'agent-user-image' ELSE 'farmer-user-image' END ELSE 'products-image' END AS folder
  FROM uploads)
SELECT f.upload_id, f.folder,
  coalesce(u.id IS NOT NULL AND (f.folder = 'products-image'
    OR (u.role = 'farmer' AND f.folder = 'farmer-user-image') OR (u.role = 'customer' AND f.folder = 'customer-image')
    OR (u.role = 'agent' AND f.folder = 'agent-user-image')), false) AS allowed
FROM f LEFT JOIN users u ON u.id = f.uploader_id
"""

"""Reference SQL (DuckDB) for the merging of accounts."""

MERGE_DUPLICATE_ACCOUNTS_SQL = r"""
WITH ranked AS (
    SELECT id, first_value(id) OVER (
        PARTITION BY role, right(phone, 11) ORDER BY coalesce(is_active, false) DESC, created_at, id) AS kept_id
    FROM users WHERE regexp_full_match(phone, '(\+88)?01[3-9][0-9]{8}'))
SELECT id AS user_id, kept_id,
    (SELECT count(*) FROM products WHERE farmer_id = r.id) AS products,
    (SELECT count(*) FROM market_orders WHERE customer_id = r.id) AS orders,
    (SELECT count(*) FROM market_orders WHERE agent_id = r.id) AS deliveries
FROM ranked AS r WHERE id != kept_id
"""

"""Reference SQL for the image-store jobs, in DuckDB's dialect."""

SCAN_UPLOADS_SQL = """
SELECT upload_id,
  CASE WHEN mimetype IS NULL OR NOT starts_with(mimetype, 'image/') THEN 'INVALID_FILE_TYPE'
       WHEN length > 10485760 THEN 'FILE_TOO_LARGE' ELSE 'OK' END AS code,
  coalesce(starts_with(mimetype, 'image/'), false) AND length <= 10485760 AS admitted
FROM uploads
"""

_PATH = """
  CASE WHEN contains(image_url, 'farmer-user-image') THEN 'farmer-user-image'
       WHEN contains(image_url, 'customer-image') THEN 'customer-image'
       WHEN contains(image_url, 'agent-user-image') THEN 'agent-user-image'
       ELSE 'products-image' END || '/' || regexp_extract(image_url, '[^/]*$')
"""

STORAGE_PATHS_SQL = """
SELECT 'user' AS owner_kind, id AS owner_id, """ + _PATH + """ AS path FROM users WHERE image_url IS NOT NULL
UNION ALL
SELECT 'product', id, """ + _PATH + """ FROM products WHERE image_url IS NOT NULL
"""

STALE_IMAGES_SQL = """
SELECT path, size, last_modified FROM stored_objects
WHERE path NOT IN (
  SELECT """ + _PATH + """ FROM users WHERE image_url IS NOT NULL
  UNION ALL
  SELECT """ + _PATH + """ FROM products WHERE image_url IS NOT NULL AND is_active IS DISTINCT FROM false)
"""

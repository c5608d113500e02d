-- One row per distinct fit text with its SHA-256 key.
SELECT sha256(fit) AS fit_id, fit FROM (SELECT DISTINCT fit FROM product_meta WHERE fit IS NOT NULL)

-- Assets with provenance and whether a direct parent's name contains 'Gamma'.
WITH a AS (SELECT DISTINCT ON (asset_id) * FROM data_assets),
e AS (SELECT asset_id, unnest(provenance) AS parent_id FROM a WHERE len(provenance) > 0)
SELECT e.asset_id, coalesce(bool_or(contains(p.name, 'Gamma')), false) AS has_gamma_parent
FROM e LEFT JOIN a p ON p.asset_id = e.parent_id GROUP BY e.asset_id

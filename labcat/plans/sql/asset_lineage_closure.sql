-- Every ancestor of every asset along provenance edges, with the fewest hops.
WITH RECURSIVE
a AS (SELECT DISTINCT ON (asset_id) * FROM data_assets),
e AS (SELECT DISTINCT asset_id, parent_id FROM (SELECT asset_id, unnest(provenance) AS parent_id FROM a WHERE len(provenance) > 0)
      WHERE parent_id IS NOT NULL),
walk(asset_id, ancestor_id, hops) USING KEY (asset_id, ancestor_id) AS (
  SELECT asset_id, parent_id, 1 FROM e
  UNION
  SELECT w.asset_id, e.parent_id, w.hops + 1 FROM walk w JOIN e ON e.asset_id = w.ancestor_id
  WHERE NOT EXISTS (SELECT 1 FROM recurring.walk x WHERE x.asset_id = w.asset_id AND x.ancestor_id = e.parent_id))
SELECT asset_id, ancestor_id, CAST(min(hops) AS INTEGER) AS hops,
       ancestor_id NOT IN (SELECT asset_id FROM e) AS root_ancestor
FROM walk GROUP BY asset_id, ancestor_id

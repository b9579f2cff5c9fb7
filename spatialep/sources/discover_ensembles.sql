WITH f AS (
  SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory FROM model_files),
m AS (SELECT DISTINCT directory, path AS marker FROM f WHERE ends_with(path, '.hcm')),
chk AS (
  SELECT directory, marker,
         EXISTS (SELECT 1 FROM f x WHERE x.path = m.marker || '.smooth.cif')
         AND EXISTS (SELECT 1 FROM f x WHERE x.path = m.marker || '.smooth.txt') AS ok
  FROM m)
SELECT directory,
       replace(CASE WHEN starts_with(directory, '/archive/') THEN substr(directory, 10) ELSE directory END, '/', '_')
         AS ensemble_id,
       CAST(count(DISTINCT marker) AS INTEGER) AS n_models, bool_and(ok) AS has_all_sidecars
FROM chk GROUP BY directory

WITH t AS (
  SELECT ensemble_id, name, string_split(name, '_') AS tok FROM ensemble_heads),
p AS (
  SELECT *, len(tok) AS n, TRY_CAST(tok[len(tok) - 1] AS BIGINT) AS s, TRY_CAST(tok[len(tok)] AS BIGINT) AS e
  FROM t),
v AS (SELECT *, n IN (12, 13) AND s IS NOT NULL AND e IS NOT NULL AS valid FROM p)
SELECT ensemble_id, name, CASE WHEN valid THEN tok[2] END AS cell_line, CASE WHEN valid THEN tok[3] END AS species,
       CASE WHEN valid THEN CASE WHEN n = 12 THEN 'ref' WHEN tok[7] = 'ref2' THEN 'ref' ELSE tok[7] END END
         AS variant,
       CASE WHEN valid THEN tok[n - 2] END AS chromosome, CASE WHEN valid THEN s END AS start,
       CASE WHEN valid THEN e END AS "end", valid
FROM v

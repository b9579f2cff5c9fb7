WITH t AS (
  SELECT path, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS l
  FROM model_files WHERE ends_with(path, '.hcm.smooth.txt')),
v AS (
  SELECT path, TRY_CAST(trim(l[1]) AS INTEGER) AS n,
         TRY_CAST(regexp_split_to_array(trim(l[2]), '\s+')[4] AS BIGINT) AS fb,
         TRY_CAST(regexp_split_to_array(trim(l[3]), '\s+')[4] AS BIGINT) AS sb
  FROM t)
SELECT regexp_replace(path, '\.txt$', '.cif') AS path, n AS n_beads, fb AS first_bin,
       fb + (n - 1) * (sb - fb) AS last_bin, sb - fb AS resolution
FROM v

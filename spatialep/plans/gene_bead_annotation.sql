WITH gtf AS (
  SELECT dataset, line_no, string_split(line, chr(9)) AS f
  FROM gtf_lines WHERE NOT starts_with(line, '#')),
gtf_genes AS (
  SELECT dataset, line_no, CASE WHEN regexp_matches(f[9], '(^|[;\s])gene_id\s+"([^"]*)"')
            THEN regexp_extract(f[9], '(^|[;\s])gene_id\s+"([^"]*)"', 2) END AS gene_id,
         CASE WHEN regexp_matches(f[9], '(^|[;\s])gene_type\s+"([^"]*)"')
            THEN regexp_extract(f[9], '(^|[;\s])gene_type\s+"([^"]*)"', 2) END AS gene_type,
         CASE WHEN regexp_matches(f[9], '(^|[;\s])gene_name\s+"([^"]*)"')
            THEN regexp_extract(f[9], '(^|[;\s])gene_name\s+"([^"]*)"', 2) END AS gene_name,
         f[1] AS gene_chr, CAST(f[4] AS BIGINT) - 1 AS gene_start, CAST(f[5] AS BIGINT) AS gene_end,
         f[7] AS gene_strand
  FROM gtf
  WHERE len(f) = 9 AND regexp_matches(f[4], '^[+-]?[0-9]+$') AND regexp_matches(f[5], '^[+-]?[0-9]+$')
    AND f[3] = 'gene'),
pairs AS (
  SELECT CASE WHEN regexp_matches(gene_info, '(^|[;\s])gene_id\s+"([^"]*)"')
            THEN regexp_extract(gene_info, '(^|[;\s])gene_id\s+"([^"]*)"', 2) END AS gene_id, CASE WHEN regexp_matches(gene_info, '(^|[;\s])gene_name\s+"([^"]*)"')
            THEN regexp_extract(gene_info, '(^|[;\s])gene_name\s+"([^"]*)"', 2) END AS gene_name
  FROM gene_annotation
  UNION ALL SELECT gene_id, gene_name FROM gtf_genes),
symbols AS (SELECT gene_id, min(gene_name) AS symbol FROM pairs
            WHERE gene_id IS NOT NULL AND gene_name IS NOT NULL GROUP BY gene_id),
g AS (SELECT DISTINCT ensemble_id, gene_id, gene_start, gene_end, gene_TSS_pos, gene_model_position,
             gene_model_coloring_start, gene_model_coloring_end FROM distance_store)
SELECT g.*, s.symbol FROM g LEFT JOIN symbols s USING (gene_id)

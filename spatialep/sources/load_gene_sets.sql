WITH latest AS (
  SELECT project.id AS pid, max({'s': submitted_at, 'r': request_id}).r AS cur
  FROM project_requests GROUP BY project.id),
flat AS (
  SELECT request_id, project.id AS project_id, CAST(pos - 1 AS INTEGER) AS pos, datasets[pos] AS ds,
         configuration
  FROM (SELECT *, generate_subscripts(datasets, 1) AS pos FROM project_requests)),
flat_ds AS (
  SELECT f.request_id, f.pos, f.project_id, f.ds.ensemble_id AS ensemble_id,
         f.ds.ensemble_region.chromosome AS chromosome, f.ds.ensemble_region.start AS start,
         f.ds.ensemble_region."end" AS "end", f.ds.enhancer_atlas_dataset_name AS enhancer_dataset,
         coalesce(f.ds.enhancer_atlas_dataset_type, 'bed') AS enhancer_type,
         f.ds.gencode_annotation_dataset_name AS gene_dataset,
         coalesce(f.ds.gencode_annotation_dataset_type, 'gtf') AS gene_type,
         f.configuration.base_pair_linear_distance_threshold AS threshold,
         CAST(coalesce(f.configuration.enhancer_promoter_pairs_chunk_size, 10000) AS INTEGER) AS chunk_size,
         f.request_id = l.cur AS is_current
  FROM flat f LEFT JOIN latest l ON l.pid = f.project_id),
enh_req AS (SELECT DISTINCT enhancer_dataset AS dataset, enhancer_type AS dataset_type FROM flat_ds),
gene_req AS (SELECT DISTINCT gene_dataset AS dataset, gene_type AS dataset_type FROM flat_ds),
gtf AS (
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
lift AS (
  SELECT a.dataset, r.dataset_type, CASE WHEN regexp_matches(a.gene_info, '(^|[;\s])gene_id\s+"([^"]*)"')
            THEN regexp_extract(a.gene_info, '(^|[;\s])gene_id\s+"([^"]*)"', 2) END AS gene_id,
         CASE WHEN regexp_matches(a.gene_info, '(^|[;\s])gene_type\s+"([^"]*)"')
            THEN regexp_extract(a.gene_info, '(^|[;\s])gene_type\s+"([^"]*)"', 2) END AS gene_type,
         CASE WHEN r.dataset_type = 'tsv_liftovered_mod' THEN a.gene_chr_mod ELSE a.gene_chr_ref END AS gene_chr,
         CASE WHEN r.dataset_type = 'tsv_liftovered_mod' THEN a.gene_start_mod ELSE a.gene_start_ref END AS gene_start,
         CASE WHEN r.dataset_type = 'tsv_liftovered_mod' THEN a.gene_end_mod ELSE a.gene_end_ref END AS gene_end,
         a.gene_strand, a.gene_info
  FROM gene_annotation a JOIN gene_req r USING (dataset)
  WHERE r.dataset_type IN ('tsv_liftovered_ref', 'tsv_liftovered_mod')),
rows AS (
  SELECT dataset, dataset_type, gene_id, gene_type, gene_chr, gene_start, gene_end, gene_strand FROM lift
  WHERE gene_info IS NOT NULL AND gene_strand IS NOT NULL AND gene_chr IS NOT NULL AND gene_start IS NOT NULL
    AND gene_end IS NOT NULL
  UNION ALL
  SELECT g.dataset, r.dataset_type, g.gene_id, g.gene_type, g.gene_chr, g.gene_start, g.gene_end, g.gene_strand
  FROM gtf_genes g JOIN gene_req r USING (dataset) WHERE r.dataset_type = 'gtf'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, dataset_type, gene_id, gene_start, gene_end
                               ORDER BY gene_type NULLS FIRST, gene_strand NULLS FIRST, gene_chr NULLS FIRST) AS rn
  FROM rows)
SELECT dataset, gene_id, gene_type, gene_chr, gene_start, gene_end, gene_strand, dataset_type
FROM ranked WHERE rn = 1

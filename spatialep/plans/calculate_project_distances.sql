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
latest AS (
  SELECT project.id AS pid, max({'s': submitted_at, 'r': request_id}).r AS rid
  FROM project_requests GROUP BY project.id),
run AS (SELECT max(submitted_at) AS ts FROM project_requests),
cur AS (SELECT r.* FROM project_requests r JOIN latest l ON r.request_id = l.rid),
flat AS (
  SELECT request_id, project, configuration, CAST(pos - 1 AS INTEGER) AS pos, datasets[pos] AS ds
  FROM (SELECT *, generate_subscripts(datasets, 1) AS pos FROM cur)),
ds_all AS (
  SELECT f.project.id AS project_id, f.project.authors AS project_authors, f.project.species AS project_species,
         f.project.cell_lines AS project_cell_lines, f.pos, f.ds.ensemble_id AS ensemble_id,
         f.ds.ensemble_region.chromosome AS region_chr, f.ds.ensemble_region.start AS region_start,
         f.ds.ensemble_region."end" AS region_end, f.ds.enhancer_atlas_dataset_name AS enh_ds,
         coalesce(f.ds.enhancer_atlas_dataset_type, 'bed') AS enh_type,
         f.ds.gencode_annotation_dataset_name AS gene_ds,
         coalesce(f.ds.gencode_annotation_dataset_type, 'gtf') AS gene_ds_type,
         f.configuration.base_pair_linear_distance_threshold AS threshold, h.first_bin, h.last_bin, h.resolution
  FROM flat f JOIN ensemble_heads h ON h.ensemble_id = f.ds.ensemble_id
  WHERE f.ds.ensemble_region.start < f.ds.ensemble_region."end"),
ds AS (SELECT * FROM ds_all),
enh_rows AS (
  SELECT a.dataset, r.enh_type AS dataset_type,
         a.chr || ':' || CAST(a.start AS VARCHAR) || '-' || CAST(a."end" AS VARCHAR) AS enh_id,
         CASE WHEN r.enh_type = 'tsv_liftovered_mod' THEN a.chr_mod ELSE a.chr END AS enh_chr,
         CASE WHEN r.enh_type = 'tsv_liftovered_mod' THEN a.start_mod ELSE a.start END AS enh_start,
         CASE WHEN r.enh_type = 'tsv_liftovered_mod' THEN a.end_mod ELSE a."end" END AS enh_end,
         a.score AS enh_score
  FROM enhancer_atlas a JOIN (SELECT DISTINCT enh_ds, enh_type FROM ds) r ON a.dataset = r.enh_ds
  WHERE r.enh_type IN ('bed', 'tsv_liftovered_ref', 'tsv_liftovered_mod')),
enh_sets AS (
  SELECT dataset, dataset_type, enh_id, enh_start, enh_end, max(enh_score) AS enh_score,
         arg_max(enh_chr, (enh_score, enh_chr)) AS enh_chr
  FROM enh_rows WHERE enh_id IS NOT NULL AND enh_chr IS NOT NULL AND enh_start IS NOT NULL
    AND enh_end IS NOT NULL AND enh_score IS NOT NULL
  GROUP BY dataset, dataset_type, enh_id, enh_start, enh_end),
lift AS (
  SELECT a.dataset, r.gene_ds_type AS dataset_type, CASE WHEN regexp_matches(a.gene_info, '(^|[;\s])gene_id\s+"([^"]*)"')
            THEN regexp_extract(a.gene_info, '(^|[;\s])gene_id\s+"([^"]*)"', 2) END AS gene_id,
         CASE WHEN regexp_matches(a.gene_info, '(^|[;\s])gene_type\s+"([^"]*)"')
            THEN regexp_extract(a.gene_info, '(^|[;\s])gene_type\s+"([^"]*)"', 2) END AS gene_type,
         CASE WHEN r.gene_ds_type = 'tsv_liftovered_mod' THEN a.gene_chr_mod ELSE a.gene_chr_ref END AS gene_chr,
         CASE WHEN r.gene_ds_type = 'tsv_liftovered_mod' THEN a.gene_start_mod ELSE a.gene_start_ref END AS gene_start,
         CASE WHEN r.gene_ds_type = 'tsv_liftovered_mod' THEN a.gene_end_mod ELSE a.gene_end_ref END AS gene_end,
         a.gene_strand, a.gene_info
  FROM gene_annotation a JOIN (SELECT DISTINCT gene_ds, gene_ds_type FROM ds) r ON a.dataset = r.gene_ds
  WHERE r.gene_ds_type IN ('tsv_liftovered_ref', 'tsv_liftovered_mod')),
gene_rows AS (
  SELECT dataset, dataset_type, gene_id, gene_type, gene_chr, gene_start, gene_end, gene_strand FROM lift
  WHERE gene_info IS NOT NULL AND gene_strand IS NOT NULL AND gene_chr IS NOT NULL AND gene_start IS NOT NULL
    AND gene_end IS NOT NULL
  UNION ALL
  SELECT g.dataset, 'gtf', g.gene_id, g.gene_type, g.gene_chr, g.gene_start, g.gene_end, g.gene_strand
  FROM gtf_genes g JOIN (SELECT DISTINCT gene_ds FROM ds WHERE gene_ds_type = 'gtf') r ON g.dataset = r.gene_ds),
gene_sets AS (
  SELECT * FROM gene_rows
  QUALIFY row_number() OVER (PARTITION BY dataset, dataset_type, gene_id, gene_start, gene_end
                             ORDER BY gene_type NULLS FIRST, gene_strand NULLS FIRST, gene_chr NULLS FIRST) = 1),
genes_in AS (
  SELECT d.project_id, d.ensemble_id, d.pos, d.first_bin, d.resolution, g.gene_id, g.gene_type, g.gene_chr,
         g.gene_start, g.gene_end, g.gene_strand
  FROM ds d JOIN gene_sets g ON g.dataset = d.gene_ds AND g.dataset_type = d.gene_ds_type
    AND g.gene_chr = d.region_chr AND g.gene_start >= d.first_bin AND g.gene_end <= d.last_bin
  WHERE g.gene_strand IN ('+', '-')
  QUALIFY row_number() OVER (PARTITION BY d.project_id, d.ensemble_id, d.pos, g.gene_id
                             ORDER BY g.gene_start, g.gene_end, g.gene_chr, g.gene_strand,
                                      g.gene_type NULLS FIRST) = 1),
genes AS (
  SELECT *, CASE WHEN gene_strand = '+' THEN gene_start ELSE gene_end END AS tss,
         CAST(floor((CASE WHEN gene_strand = '+' THEN gene_start ELSE gene_end END - first_bin) / resolution)
              AS INTEGER) + 1 AS gpos,
         CAST(floor((gene_start - first_bin) / resolution) AS INTEGER) + 1 AS gcs,
         CAST(floor((gene_end - first_bin) / resolution) AS INTEGER) + 1 AS gce
  FROM genes_in),
enh_in AS (
  SELECT d.project_id, d.ensemble_id, d.pos, d.first_bin, d.resolution, e.enh_id, e.enh_chr, e.enh_start, e.enh_end,
         e.enh_score
  FROM ds d JOIN enh_sets e ON e.dataset = d.enh_ds AND e.dataset_type = d.enh_type
    AND e.enh_chr = d.region_chr AND e.enh_start >= d.first_bin AND e.enh_end <= d.last_bin
  QUALIFY row_number() OVER (PARTITION BY d.project_id, d.ensemble_id, d.pos, e.enh_id
                             ORDER BY e.enh_start, e.enh_end, e.enh_chr, e.enh_score) = 1),
enhs AS (
  SELECT *, CAST(floor((enh_start + enh_end) / 2) AS BIGINT) AS centre,
         CAST(floor((CAST(floor((enh_start + enh_end) / 2) AS BIGINT) - first_bin) / resolution) AS INTEGER) + 1
           AS epos,
         CAST(floor((enh_start - first_bin) / resolution) AS INTEGER) + 1 AS ecs,
         CAST(floor((enh_end - first_bin) / resolution) AS INTEGER) + 1 AS ece
  FROM enh_in),
pairs AS (
  SELECT d.project_id, d.project_authors, d.project_species, d.project_cell_lines,
         CAST((SELECT ts FROM run) AS TIMESTAMP) AS project_executed_at, d.ensemble_id,
         d.region_chr || ':' || CAST(d.region_start AS VARCHAR) || '-' || CAST(d.region_end AS VARCHAR) AS region_id,
         d.region_chr, d.region_start, d.region_end,
         g.gene_id, g.gene_chr, g.gene_strand, g.gene_type, g.gene_start, g.gene_end, g.tss AS gene_TSS_pos,
         g.gpos AS gene_model_position, g.gcs AS gene_model_coloring_start, g.gce AS gene_model_coloring_end,
         e.enh_id, e.enh_chr,
         e.enh_chr || ':' || CAST(e.enh_start AS VARCHAR) || '-' || CAST(e.enh_end AS VARCHAR) AS enh_loci,
         e.enh_start, e.enh_end, e.centre AS enh_center_position, e.centre AS enh_center_pos,
         abs(g.tss - e.centre) AS enh_tSS_distance, e.enh_score, e.epos AS enh_model_position,
         e.ecs AS enh_model_coloring_start, e.ece AS enh_model_coloring_end
  FROM ds d JOIN genes g USING (project_id, ensemble_id, pos) JOIN enhs e USING (project_id, ensemble_id, pos)
  WHERE g.gpos <> e.epos AND (d.threshold IS NULL OR abs(g.tss - e.centre) <= d.threshold)
  QUALIFY row_number() OVER (PARTITION BY d.project_id, d.ensemble_id, g.gene_id, e.enh_id ORDER BY d.pos) = 1),
models AS (SELECT DISTINCT ensemble_id, model_id FROM ensemble_beads),
per_model AS (
  SELECT p.project_id, p.ensemble_id, p.region_id, p.gene_id, p.enh_id, m.model_id,
         sqrt(power(CAST(gb.x AS DOUBLE) - CAST(eb.x AS DOUBLE), 2) + power(CAST(gb.y AS DOUBLE) - CAST(eb.y AS DOUBLE), 2)
              + power(CAST(gb.z AS DOUBLE) - CAST(eb.z AS DOUBLE), 2)) AS d
  FROM pairs p JOIN models m ON m.ensemble_id = p.ensemble_id
  LEFT JOIN ensemble_beads gb ON gb.ensemble_id = p.ensemble_id AND gb.model_id = m.model_id
    AND gb.bead_idx = p.gene_model_position
  LEFT JOIN ensemble_beads eb ON eb.ensemble_id = p.ensemble_id AND eb.model_id = m.model_id
    AND eb.bead_idx = p.enh_model_position),
dist AS (
  SELECT project_id, ensemble_id, region_id, gene_id, enh_id, avg(d) AS avg_dist, var_pop(d) AS var_dist,
         list(d ORDER BY model_id) AS dist, CAST(count(*) AS INTEGER) AS number_bins
  FROM per_model GROUP BY ALL),
facts AS (
  SELECT p.*, dist.avg_dist, dist.var_dist, dist.dist, dist.number_bins
  FROM pairs p JOIN dist USING (project_id, ensemble_id, region_id, gene_id, enh_id))
SELECT * FROM facts

WITH facts AS (
  SELECT *, project_cell_lines[1] AS cell_line, split_part(ensemble_id, '_', 3) AS species,
         CASE WHEN split_part(ensemble_id, '_', 4) = 'mod' THEN 'mod' ELSE 'ref' END AS variant
  FROM distance_store),
links AS (
  SELECT DISTINCT split_part(file_name, '_', 1) AS cell_line,
         split_part(split_part(name, '_', 1), '.', 1) AS gene_base,
         chrom || ':' || CAST(start AS VARCHAR) || '-' || CAST("end" AS VARCHAR) AS enh_id
  FROM link_calls),
cut(cell_line, species, cutoff) AS (
  VALUES ('HX11', 'Nean', CAST(1.12 AS DOUBLE)), ('HX11', 'Deni', CAST(1.27 AS DOUBLE)),
         ('KM27', 'Nean', CAST(0.74 AS DOUBLE)), ('KM27', 'Deni', CAST(0.81 AS DOUBLE)),
         ('WT05', 'Nean', CAST(1.58 AS DOUBLE)), ('WT05', 'Deni', CAST(1.49 AS DOUBLE))),
prepared AS (
  SELECT f.project_id, f.ensemble_id, f.cell_line, f.region_id, split_part(f.gene_id, '.', 1) AS gene_id,
         f.enh_id, f.avg_dist,
         EXISTS (SELECT 1 FROM links l WHERE l.cell_line = f.cell_line
                 AND l.gene_base = split_part(f.gene_id, '.', 1) AND l.enh_id = f.enh_id) AS has_link
  FROM facts f JOIN cut c ON c.cell_line = f.cell_line AND c.species = f.species
  WHERE f.variant = 'ref' AND f.species = 'Nean' AND f.gene_type = 'protein_coding'
    AND f.enh_tSS_distance < 1000000 AND f.avg_dist > c.cutoff),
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
pc AS (SELECT split_part(gene_id, '.', 1) AS gene_id, min({'c': gene_chr, 's': gene_start, 'e': gene_end}) AS g
       FROM gtf_genes WHERE gene_type = 'protein_coding' GROUP BY 1),
coords AS (
  SELECT p.project_id, p.ensemble_id, p.region_id, p.cell_line, p.gene_id, p.enh_id, pc.g.c AS gene_chr,
         pc.g.s AS gene_start, pc.g.e AS gene_end,
         NULLIF(regexp_extract(p.enh_id, '^(.*):(-?\d+)-(-?\d+)$', 1), '') AS enh_chr,
         CAST(NULLIF(regexp_extract(p.enh_id, '^(.*):(-?\d+)-(-?\d+)$', 2), '') AS BIGINT) AS enh_start,
         CAST(NULLIF(regexp_extract(p.enh_id, '^(.*):(-?\d+)-(-?\d+)$', 3), '') AS BIGINT) AS enh_end
  FROM prepared p LEFT JOIN pc USING (gene_id)),
active AS (
  SELECT DISTINCT cell_line, chrom, start, "end", name FROM chromatin_segments
  WHERE name IN ('TssA', 'TssAFlnk', 'TxFlnk', 'Tx', 'TxWk', 'EnhG', 'EnhG1', 'EnhG2', 'Enh', 'EnhA1', 'EnhA2')),
flags AS (
  SELECT c.project_id, c.ensemble_id, c.region_id, c.gene_id, c.enh_id,
         coalesce(EXISTS (SELECT 1 FROM active a WHERE a.cell_line = c.cell_line AND a.chrom = c.gene_chr
                          AND c.gene_start < a."end" AND a.start < c.gene_end), false) AS gene_active,
         coalesce(EXISTS (SELECT 1 FROM active a WHERE a.cell_line = c.cell_line AND a.chrom = c.enh_chr
                          AND c.enh_start < a."end" AND a.start < c.enh_end), false) AS enh_active
  FROM coords c)
SELECT *, gene_active AND enh_active AS active FROM flags

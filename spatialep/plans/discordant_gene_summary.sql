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
a AS (SELECT * FROM prepared WHERE cell_line = 'HX11'),
b AS (SELECT * FROM prepared WHERE cell_line = 'WT05'),
disc AS (
  SELECT a.region_id, a.gene_id, a.enh_id, a.ensemble_id AS ensemble_a, b.ensemble_id AS ensemble_b,
         a.avg_dist AS avg_a, b.avg_dist AS avg_b, CASE WHEN a.has_link THEN 'HX11' ELSE 'WT05' END AS linked_in
  FROM a JOIN b USING (region_id, gene_id, enh_id) WHERE a.has_link <> b.has_link),
long AS (SELECT 'HX11' AS cell_line, gene_id, avg_a AS v FROM disc UNION ALL
         SELECT 'WT05' AS cell_line, gene_id, avg_b AS v FROM disc)
SELECT cell_line, gene_id, avg(v) AS mean_dist, min(v) AS min_dist, max(v) AS max_dist, count(v) AS n
FROM long GROUP BY cell_line, gene_id

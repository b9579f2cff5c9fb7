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
la AS (SELECT DISTINCT region_id, gene_id, enh_id FROM prepared WHERE cell_line = 'HX11' AND has_link),
lb AS (SELECT DISTINCT region_id, gene_id, enh_id FROM prepared WHERE cell_line = 'WT05' AND has_link),
keys AS (
  SELECT region_id, gene_id, enh_id, 'both' AS membership FROM (SELECT * FROM la INTERSECT SELECT * FROM lb)
  UNION ALL SELECT region_id, gene_id, enh_id, 'only_a' FROM (SELECT * FROM la EXCEPT SELECT * FROM lb)
  UNION ALL SELECT region_id, gene_id, enh_id, 'only_b' FROM (SELECT * FROM lb EXCEPT SELECT * FROM la)),
ma AS (SELECT region_id, gene_id, enh_id, avg(avg_dist) AS avg_a FROM prepared WHERE cell_line = 'HX11'
       GROUP BY ALL),
mb AS (SELECT region_id, gene_id, enh_id, avg(avg_dist) AS avg_b FROM prepared WHERE cell_line = 'WT05'
       GROUP BY ALL),
overlap AS (
  SELECT k.region_id, k.gene_id, k.enh_id, k.membership, ma.avg_a, mb.avg_b
  FROM keys k LEFT JOIN ma USING (region_id, gene_id, enh_id) LEFT JOIN mb USING (region_id, gene_id, enh_id))
SELECT region_id, gene_id, enh_id, avg_a, avg_b FROM overlap WHERE membership = 'only_a' AND avg_b IS NOT NULL

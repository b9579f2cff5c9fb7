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
summary AS (
  SELECT cell_line, gene_id, avg(avg_dist) AS avg_dist, min(avg_dist) AS min_dist, max(avg_dist) AS max_dist,
         count(*) AS n_pairs, bool_or(has_link) AS has_link
  FROM prepared GROUP BY cell_line, gene_id),
groups AS (
  SELECT cell_line, has_link, count(*) AS n, min(min_dist) AS low, max(min_dist) AS high,
         stddev_samp(min_dist) * pow(count(*), -0.2) AS h
  FROM summary GROUP BY cell_line, has_link HAVING count(*) >= 3 AND min(min_dist) < max(min_dist)),
places AS (
  SELECT cell_line, has_link, n, h, CAST(point AS INTEGER) AS point,
         low - 2 * h + (high - low + 4 * h) * point / 99 AS x
  FROM groups, range(100) t(point))
SELECT p.cell_line, p.has_link, p.point, p.x,
       sum(exp(-pow((p.x - s.min_dist) / p.h, 2) / 2)) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM places p JOIN summary s ON s.cell_line = p.cell_line AND s.has_link = p.has_link
GROUP BY p.cell_line, p.has_link, p.point, p.x, p.n, p.h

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
g AS (
  SELECT cell_line, has_link, count(*) AS n, min(min_dist) AS min_value, quantile_cont(min_dist, 0.25) AS q25,
         quantile_cont(min_dist, 0.5) AS median, quantile_cont(min_dist, 0.75) AS q75, max(min_dist) AS max_value
  FROM summary GROUP BY cell_line, has_link HAVING count(*) >= 3),
b AS (
  SELECT s.cell_line, s.has_link,
         CASE WHEN g.max_value = g.min_value THEN 1
              ELSE CAST(least(10, greatest(1, floor((s.min_dist - g.min_value)
                                                    / ((g.max_value - g.min_value) / 10.0)) + 1)) AS INTEGER) END AS bin
  FROM summary s JOIN g USING (cell_line, has_link)),
c AS (SELECT cell_line, has_link, bin, count(*) AS k FROM b GROUP BY ALL),
h AS (
  SELECT g.cell_line, g.has_link,
         list(coalesce(c.k, 0) ORDER BY i.bin) AS hist
  FROM g CROSS JOIN (SELECT range + 1 AS bin FROM range(10)) i
  LEFT JOIN c ON c.cell_line = g.cell_line AND c.has_link = g.has_link AND c.bin = i.bin
  GROUP BY g.cell_line, g.has_link)
SELECT g.cell_line, g.has_link, g.n, g.min_value, g.q25, g.median, g.q75, g.max_value, h.hist
FROM g JOIN h USING (cell_line, has_link)

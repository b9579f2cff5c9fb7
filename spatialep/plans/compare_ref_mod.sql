WITH facts AS (
  SELECT *, project_cell_lines[1] AS cell_line, split_part(ensemble_id, '_', 3) AS species,
         CASE WHEN split_part(ensemble_id, '_', 4) = 'mod' THEN 'mod' ELSE 'ref' END AS variant
  FROM distance_store),
ref AS (SELECT project_id, cell_line, species, region_id, gene_id, enh_id, dist FROM facts WHERE variant = 'ref'),
mod AS (SELECT project_id, cell_line, species, region_id, gene_id, enh_id, dist FROM facts WHERE variant = 'mod'),
joined AS (
  SELECT r.project_id, r.cell_line, r.species, r.region_id, r.gene_id, r.enh_id,
         r.dist AS dist_ref, m.dist AS dist_mod,
         list_transform(range(1, len(r.dist) + 1), lambda i: abs(r.dist[i] - m.dist[i])) AS d
  FROM ref r JOIN mod m USING (project_id, cell_line, species, region_id, gene_id, enh_id)
  WHERE len(r.dist) = len(m.dist)),
compared AS (
  SELECT project_id, cell_line, species, region_id, gene_id, enh_id,
         list_avg(dist_ref) AS avg_ref, list_aggregate(dist_ref, 'var_pop') AS var_ref,
         list_avg(dist_mod) AS avg_mod, list_aggregate(dist_mod, 'var_pop') AS var_mod,
         list_avg(d) AS avg_diff, list_aggregate(d, 'var_pop') AS var_diff
  FROM joined)
SELECT * FROM compared

WITH best AS (
  SELECT project.id AS pid, max({'s': submitted_at, 'r': request_id}).r AS rid
  FROM project_requests GROUP BY project.id)
SELECT project.id AS project_id, request_id, submitted_at, project.authors AS authors,
       project.species AS species, project.cell_lines AS cell_lines, CAST(len(datasets) AS INTEGER) AS n_datasets,
       configuration.base_pair_linear_distance_threshold AS base_pair_linear_distance_threshold,
       CAST(coalesce(configuration.enhancer_promoter_pairs_chunk_size, 10000) AS INTEGER)
         AS enhancer_promoter_pairs_chunk_size
FROM project_requests JOIN best ON request_id = best.rid

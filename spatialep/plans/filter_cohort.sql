SELECT project_id, ensemble_id, region_id, gene_id, enh_id, avg_dist FROM distance_store
WHERE (project_id = 'prj_pilot_consortium' AND starts_with(ensemble_id, 'results_KM27_Nean_'))
   OR starts_with(ensemble_id, 'results_HX11_Deni_mod_')

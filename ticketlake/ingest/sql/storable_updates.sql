-- The closed versions in the update feed whose texts all fit their columns.
SELECT * FROM {{stored_updates}}
WHERE {{closed_condition}}
  AND coalesce(length(criticite), 0) <= 50
  AND coalesce(greatest(length(etat), length(categ), length(niveau_resolution)), 0) <= 100
  AND greatest(length(numero_ticket), length(id), length(client), length(site_client), length(service),
               length(famille_probleme), length(acces_last_mile), length(rsp), length(site_client_corresp_local_2),
               length(type_produit), length(type_ticket), length(engagement), length(source_file)) <= 255

-- An expression: whether the row misses the restore commitment.
coalesce(criticite = 'Bloquant' AND duree_traitement_mn_oceane > 240 AND {{responsible_party}} = 'Opérateur', false)

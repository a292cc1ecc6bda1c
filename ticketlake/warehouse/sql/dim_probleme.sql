SELECT DISTINCT dim_probleme_id, famille_probleme, detail_probleme, description, criticite FROM {{keyed_tickets}}

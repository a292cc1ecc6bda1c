SELECT * REPLACE (
    coalesce(client, 'Inconnu') AS client,
    coalesce(site_client, 'Inconnu') AS site_client,
    coalesce(service, 'Non renseigné') AS service,
    lower(trim(criticite, ' ')) AS criticite,
    lower(trim(etat, ' ')) AS etat
) RENAME (id AS ticket_id_source)
FROM tickets
WHERE numero_ticket IS NOT NULL

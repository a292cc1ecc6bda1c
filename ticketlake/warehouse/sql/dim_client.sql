SELECT dim_client_id, client, site_client, categ, rsp, site_client_corresp_local_2
FROM {{keyed_tickets}}
QUALIFY numero_ticket = max(numero_ticket) OVER (PARTITION BY client, site_client)

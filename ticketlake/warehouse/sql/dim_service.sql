SELECT DISTINCT dim_service_id, service, detail_service, type_ticket, engagement, type_produit FROM {{keyed_tickets}}

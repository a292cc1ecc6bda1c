SELECT numero_ticket, client, service, year_cloture, rsp, description
FROM tickets
WHERE contains(description, '0%') AND contains(lower(service), 'é') AND contains(year_cloture::VARCHAR, '202')

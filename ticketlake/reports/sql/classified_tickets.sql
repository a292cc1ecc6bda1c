-- Every ticket with its closing month, its responsible party and whether it is an incident or a breach.
SELECT *,
       month(date_cloture)::INT AS month_no,
       coalesce(regexp_full_match(lower(type_ticket), '[\s\pZ\x0B\x85]*incident[\s\pZ\x0B\x85]*'), false) AS incident,
       {{responsible_party}} AS responsibility,
       {{breach_condition}} AS breach
FROM tickets

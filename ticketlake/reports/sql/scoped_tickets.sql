-- The tickets that the standard reports count.
SELECT * FROM {{classified_tickets}}
WHERE client IS NOT NULL AND date_cloture IS NOT NULL AND year_cloture IN (2023, 2024)

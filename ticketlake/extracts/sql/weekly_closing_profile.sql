SELECT week::INT AS week_cloture, count(numero_ticket) AS n
FROM range(1, 54) weeks(week) LEFT JOIN tickets ON tickets.week_cloture = week
GROUP BY week

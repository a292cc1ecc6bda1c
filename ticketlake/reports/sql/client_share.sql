-- An expression: n as a percentage of the client's rows, to one decimal with halves going up.
((2000 * n + sum(n) OVER (PARTITION BY client)) // (2 * sum(n) OVER (PARTITION BY client)))::DOUBLE / 10

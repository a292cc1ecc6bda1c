-- An expression: whether the row's state is a closed one.
coalesce(trim(etat, ' ') IN ('Clos', 'Clos pour tableaux de bord'), false)

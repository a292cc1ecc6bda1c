-- An expression: who answers for the row's root-cause family.
CASE
    WHEN famille_probleme IN (
        'CLIENTS',
        'Aucune anomalie côté Opérateur : Configuration client',
        'Aucune anomalie côté Opérateur : Environnement client'
    ) THEN 'Client'
    WHEN famille_probleme IN (
        'Assistance',
        'AUTRE',
        'Aucune anomalie côté Opérateur : Assistance',
        'Aucune anomalie côté Opérateur : Autres',
        'Hors Responsabilité Groupe Opérateur'
    ) THEN 'Autres'
    ELSE 'Opérateur'
END

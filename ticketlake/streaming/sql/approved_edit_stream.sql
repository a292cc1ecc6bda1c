WITH edits AS (SELECT * FROM edit_queue),
applied AS (
    SELECT id, numero_ticket
    FROM {{assessed_edits}} e
    WHERE status = 'PENDING' AND NOT bad_value AND numero_ticket <> '' AND EXISTS (
        FROM edit_decisions approval
        WHERE approval.edit_id = e.id AND approval.verdict = 'approve' AND NOT EXISTS (
            FROM edit_decisions earlier
            WHERE earlier.edit_id = approval.edit_id AND earlier.verdict = 'reject'
                AND earlier.decision_id < approval.decision_id
        )
    )
)
SELECT * FROM {{corrected_tickets}}

-- Replays each edit's decisions one at a time.
WITH RECURSIVE edits AS (SELECT * FROM edit_queue),
assessed AS MATERIALIZED (
    SELECT id, status,
           CASE WHEN n_changes = 0 THEN 'no_change'
                WHEN coalesce(numero_ticket, '') = '' THEN 'missing_ticket'
                WHEN n_columns = 0 THEN 'no_column'
                WHEN bad_value THEN 'bad_value'
                ELSE 'approved' END AS if_approved
    FROM {{assessed_edits}}
),
clicks AS (
    SELECT *, row_number() OVER (PARTITION BY edit_id ORDER BY decision_id) AS turn
    FROM (SELECT DISTINCT decision_id, edit_id, verdict FROM edit_decisions)
),
replay AS (
    SELECT edit_id, 0::BIGINT AS turn, NULL::BIGINT AS decision_id, if_approved, NULL::VARCHAR AS outcome, status
    FROM clicks LEFT JOIN assessed ON id = edit_id
    WHERE turn = 1
    UNION ALL
    SELECT c.edit_id, c.turn, c.decision_id, if_approved,
           CASE WHEN verdict = 'reject' THEN 'rejected'
                WHEN verdict = 'approve' AND status = 'PENDING' THEN if_approved
                ELSE 'not_found' END AS result,
           if(result IN ('rejected', 'approved') AND if_approved IS NOT NULL, result, status)
    FROM replay r JOIN clicks c ON c.edit_id = r.edit_id AND c.turn = r.turn + 1
)
SELECT decision_id, edit_id, outcome, first_value(status) OVER (PARTITION BY edit_id ORDER BY turn DESC) AS final_status
FROM replay
WHERE turn > 0

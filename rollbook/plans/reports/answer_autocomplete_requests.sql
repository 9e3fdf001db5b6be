-- The ten suggestions of every autocomplete request.
-- uses: request_matches
SELECT request_id, id, name
FROM request_matches
WHERE action_name = 'autocomplete'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY id) <= 10

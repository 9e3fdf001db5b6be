-- The terms that match nothing.
-- uses: request_terms, request_matches
SELECT entity, term, count(*) AS requests FROM request_terms ANTI JOIN request_matches USING (request_id) GROUP BY ALL

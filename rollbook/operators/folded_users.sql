-- Each user's full name, as stored and as searches compare it.
-- uses: latin_accents
SELECT id, firstname, lastname, firstname || ' ' || lastname AS name,
       (SELECT translate(lower(firstname || ' ' || lastname), accented, plain) FROM latin_accents) AS folded
FROM wh_users

-- Each course's full name, as stored and as searches compare it.
-- uses: latin_accents
SELECT id, fullname AS name, (SELECT translate(lower(fullname), accented, plain) FROM latin_accents) AS folded
FROM wh_courses

-- The accented lower-case Latin letters, and the plain letters that searches take them for.
SELECT string_agg(letter, '' ORDER BY letter) || 'ς' AS accented,
       string_agg(strip_accents(letter), '' ORDER BY letter) || 'σ' AS plain
FROM (SELECT chr(code::INTEGER) AS letter FROM range(192, 384) AS codes(code))
WHERE letter = lower(letter) AND strip_accents(letter) <> letter

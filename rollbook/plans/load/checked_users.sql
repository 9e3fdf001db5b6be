-- The undeleted source users, with the first rule that each breaks as [reason, column].
SELECT DISTINCT *, CASE
    WHEN firstname IS NULL THEN ['missing', 'firstname']
    WHEN lastname IS NULL THEN ['missing', 'lastname']
    WHEN email IS NULL THEN ['missing', 'email']
    WHEN city IS NULL THEN ['missing', 'city']
    WHEN length(firstname) > 255 THEN ['too_long', 'firstname']
    WHEN length(lastname) > 255 THEN ['too_long', 'lastname']
    WHEN length(email) > 255 THEN ['too_long', 'email']
    WHEN length(city) > 255 THEN ['too_long', 'city']
  END AS fault
FROM src_users
WHERE deleted = 0

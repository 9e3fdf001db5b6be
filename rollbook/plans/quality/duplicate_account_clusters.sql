-- The accounts chained together by e-mail, or by name and city.
-- uses: latin_accents
WITH RECURSIVE given AS (
  SELECT id, unnest([[email], [firstname, lastname, city]]) AS parts,
         (SELECT accented FROM latin_accents) AS accented, (SELECT plain FROM latin_accents) AS plain
  FROM wh_users
), traits AS (
  SELECT id, [translate(lower(trim(part, ' ')), accented, plain) FOR part IN parts] AS trait
  FROM given
  WHERE NOT list_contains(trait, '')
), stars AS (
  SELECT id, min(id) OVER (PARTITION BY trait) AS hub FROM traits
), links AS (
  SELECT id AS a, hub AS b FROM stars UNION SELECT hub, id FROM stars
), reached AS (
  SELECT id, id AS origin FROM wh_users
  UNION SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size FROM reached GROUP BY id

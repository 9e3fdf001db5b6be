-- The source courses, with the first rule that each breaks as [reason, column].
SELECT DISTINCT *, CASE
    WHEN fullname IS NULL THEN ['missing', 'fullname']
    WHEN shortname IS NULL THEN ['missing', 'shortname']
    WHEN length(fullname) > 255 THEN ['too_long', 'fullname']
    WHEN length(shortname) > 100 THEN ['too_long', 'shortname']
    WHEN strlen(summary) > 65535 THEN ['too_long', 'summary']
    WHEN category NOT BETWEEN -2147483648 AND 2147483647 THEN ['out_of_range', 'category']
    WHEN visible NOT BETWEEN -128 AND 127 THEN ['out_of_range', 'visible']
    WHEN startdate NOT BETWEEN -30610224000 AND 253402300799 THEN ['out_of_range', 'startdate']
    WHEN enddate NOT BETWEEN -30610224000 AND 253402300799 THEN ['out_of_range', 'enddate']
  END AS fault
FROM src_courses

-- The catalogue.
SELECT id, fullname FROM wh_courses

-- The source's course dates as wall time in São Paulo.
SELECT *, strftime(start_local, '%Y-%m-%d %H:%M:%S') AS start_text, strftime(end_local, '%Y-%m-%d %H:%M:%S') AS end_text
FROM (
  SELECT DISTINCT id, snapshot_at,
         timezone('America/Sao_Paulo', to_timestamp(try_cast(startdate AS INTEGER))) AS start_local,
         timezone('America/Sao_Paulo', to_timestamp(try_cast(enddate AS INTEGER))) AS end_local
  FROM src_courses
)

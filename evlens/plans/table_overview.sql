-- Row count of the registration table with each column's position, name and Spark type name.
WITH cols AS (
  SELECT row_number() OVER () AS position, column_name, column_type FROM (DESCRIBE ev_registrations)
)
SELECT CAST(position AS INTEGER) AS position,
       column_name,
       CASE column_type
            WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'DATE' THEN 'date'
            ELSE lower(column_type) END AS data_type,
       (SELECT CAST(count(*) AS BIGINT) FROM ev_registrations) AS n_rows
FROM cols

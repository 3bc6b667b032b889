-- Columns of the extract with position, name, SQL type and nullability.
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp'
            WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type,
       is_nullable = 'YES' AS nullable
FROM information_schema.columns WHERE table_name = 'subscriber_months'

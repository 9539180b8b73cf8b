-- The data lines of the transaction files, split into their seven fields.
WITH lines AS (
    SELECT run_ts, file_name, unnest(regexp_split_to_array(decode(file_bytes), '\r?\n')[2:]) AS line
    FROM drop_files WHERE starts_with(file_name, 'transact')
),
split AS (
    SELECT run_ts, file_name,
           [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS found,
           CASE WHEN len(found) = 7 THEN found END AS fields
    FROM lines WHERE line <> ''
)
SELECT run_ts, file_name, fields[1] AS transaction_id, fields[2] AS transaction_date, fields[3] AS amount,
       fields[4] AS card_num, fields[5] AS oper_type, fields[6] AS oper_result, fields[7] AS terminal,
       fields IS NOT NULL AS well_formed
FROM split

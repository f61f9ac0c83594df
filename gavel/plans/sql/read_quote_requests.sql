WITH lines AS (
    SELECT file_name, unnest(regexp_split_to_array(body, '\r?\n')[2:]) AS line FROM request_files
), parsed AS (
    SELECT file_name,
        list_transform(
            string_split(line, ','),
            lambda field: CASE WHEN regexp_full_match(trim(field, ' '), '[+-]?\d+|"[+-]?\d+"')
                THEN try_cast(trim(field, ' "') AS BIGINT)
            END
        ) AS numbers,
        len(numbers) = 2 AND list_count([numbers[1], try_cast(numbers[2] AS INT)]) = 2 AS is_valid
    FROM lines
    WHERE trim(line, ' ') != ''
)
SELECT file_name, CASE WHEN is_valid THEN numbers[1] END AS item_id,
    CASE WHEN is_valid THEN numbers[2]::INT END AS quantity, is_valid
FROM parsed

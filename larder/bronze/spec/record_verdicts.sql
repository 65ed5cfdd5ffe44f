-- Every record after a header, split into its fields, with what is wrong with it.
WITH split AS (
    SELECT record_id, folder, file_name, record_no, record_text, source, layout,
           [nullif(nullif(IF(f LIKE '"%",', replace(f[2:-3], '""', '"'), f[1:-2]), ''), 'null')
            FOR f IN regexp_extract_all(record_text || ',', '(?:"(?:[^"]|"")*"|[^,]*),')] AS field
    FROM landing_records
    JOIN source_layouts ON list_contains(file_names, file_name)
    WHERE record_no > 1
), cells AS (
    SELECT record_id, generate_subscripts(field, 1) AS place, unnest(field) AS text,
           string_split(unnest(layout), ':') AS rule
    FROM split
    WHERE len(field) = len(layout)
), faults AS (
    SELECT record_id, arg_min(rule[1], place) AS column_name
    FROM (
        SELECT *, text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS is_number
        FROM cells
    )
    WHERE text IS NOT NULL AND CASE rule[2]
        WHEN 'double' THEN is_number
        WHEN 'integer' THEN is_number
            AND try_cast(try_cast(text AS DECIMAL(38, 0)) AS BIGINT) IS NOT NULL
            AND abs(try_cast(text AS DECIMAL(38, 0))) < 10 ** coalesce(rule[3]::INT, 19)
        WHEN 'boolean' THEN lower(text) IN ('true', 'false', 'yes', 'no', '1', '0')
        WHEN 'date' THEN text SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(text AS DATE) IS NOT NULL
        WHEN 'time'
            THEN text SIMILAR TO '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
            AND try_cast(text AS TIMESTAMP) IS NOT NULL
        WHEN 'json' THEN json_valid(text)
        WHEN 'text' THEN length(text) <= rule[3]::INT
        ELSE true END IS NOT TRUE
    GROUP BY record_id
)
SELECT split.*, column_name,
       CASE WHEN len(field) <> len(layout) THEN 'field_count'
            WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason
FROM split
LEFT JOIN faults USING (record_id)

-- Each user's newest usable response, with its games as a list of JSON values.
WITH parsed AS (
    SELECT response_id, regexp_replace(user_id, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS user_id,
        CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM inventory_responses
)
SELECT response_id, user_id,
    CASE WHEN json_type(document, '$.response.games') = 'ARRAY' THEN document -> '$.response.games[*]' END AS games
FROM parsed
WHERE user_id <> '' AND json_type(document, '$.response') = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY response_id DESC) = 1

SELECT user_id, count(*) AS lines
FROM (SELECT regexp_replace(raw_line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS user_id FROM user_id_lines)
WHERE user_id <> ''
GROUP BY user_id

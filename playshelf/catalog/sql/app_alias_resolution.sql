WITH RECURSIVE answers AS (
    SELECT requested_id, arg_max(steam_appid, line_id) AS target FROM used_details GROUP BY requested_id
), walks AS (
    SELECT requested_id, requested_id AS reached, []::BIGINT[] AS passed FROM answers
    UNION ALL
    SELECT walks.requested_id, target, list_append(passed, reached)
    FROM walks
    JOIN answers ON answers.requested_id = reached
    WHERE target <> reached AND NOT list_contains(passed, reached)
), ends AS (
    SELECT *, list_contains(passed, reached) AS looped FROM walks
    QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY requested_id)
)
SELECT requested_id,
    CASE WHEN looped THEN list_min(passed[list_position(passed, reached):]) ELSE reached END AS canonical_id,
    CASE WHEN NOT looped THEN len(passed)::INT END AS hops, looped
FROM ends

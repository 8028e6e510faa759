WITH acquired AS (
    SELECT user_id, appid FROM read_holdings QUALIFY first_seen > min(first_seen) OVER (PARTITION BY user_id)
), counters AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(read_at)))::DATE AS week_start FROM read_counters
), active AS (
    SELECT user_id, appid, week_start FROM read_gains
    UNION
    SELECT user_id, appid, week_start FROM counters JOIN acquired USING (user_id, appid)
    QUALIFY read_at = min(read_at) OVER (PARTITION BY user_id, appid) AND counter > 0
), starts AS (
    SELECT user_id, appid, min(week_start) AS cohort_week FROM active GROUP BY user_id, appid
), observed AS (
    SELECT *, unnest(range(((SELECT max(week_start) FROM counters) - cohort_week) // 7 + 1))::INT AS weeks_later
    FROM starts
)
SELECT appid, cohort_week, weeks_later, count(active.user_id) AS players, players / count(*) AS retention
FROM (SELECT *, cohort_week + 7 * weeks_later AS week_start FROM observed)
LEFT JOIN active USING (user_id, appid, week_start)
GROUP BY appid, cohort_week, weeks_later

WITH weeks AS (
    SELECT week_start, appid, sum(gain)::BIGINT AS minutes, count(DISTINCT user_id) AS players
    FROM read_gains
    GROUP BY week_start, appid
), rises AS (
    SELECT this.*, this.minutes - coalesce(previous.minutes, 0) AS rise
    FROM weeks this
    LEFT JOIN weeks previous ON previous.appid = this.appid AND previous.week_start = this.week_start - 7
)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, appid))::INT AS rank,
    appid, minutes, players, rise
FROM rises
WHERE rise > 0
QUALIFY rank <= 20

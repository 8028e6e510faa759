SELECT ['type_year', 'type', 'year', 'all'][grouping(type, release_year) + 1] AS level, type, release_year,
    count(*) AS apps, count(*) FILTER (initial_price = 0) AS free_apps,
    avg(initial_price) FILTER (initial_price > 0) AS mean_price, avg(score) AS mean_score,
    sum(windows)::BIGINT AS windows_apps, sum(mac)::BIGINT AS mac_apps, sum(linux)::BIGINT AS linux_apps
FROM (SELECT *, year(release_date)::INT AS release_year FROM app_table)
GROUP BY CUBE (type, release_year)
HAVING count(*) > 0

"""Test detection of playtime counters that increase faster than elapsed time, using synthetic readings."""

import re

from playshelf.players.readings import find_suspicious_users
from tests.support import assert_rows_equal, timestamp_at, table


def test_partition_count_scales_with_row_count_despite_hot_key(spark, capsys):
    rows = [
        ("hot", 1, 10 * hour if hour != 48 else 0, timestamp_at(hours=hour))
        for hour in range(100)
    ]
    rows += [
        (f"user{user}", 2, hour * (70 if user else 5), timestamp_at(hours=hour))
        for user in range(50)
        for hour in range(2)
    ]
    suspicious_df = find_suspicious_users(
        table(spark, "playtime_readings", rows), hot_pair=20, per_task=2
    )
    suspicious_df.explain()
    partition_counts = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert partition_counts == [str(max(100, spark.sparkContext.defaultParallelism))]
    assert_rows_equal(
        suspicious_df,
        [("hot", 99, 1, 1, 1), *((f"user{user}", 1, 1, 0, 1) for user in range(1, 50))],
    )

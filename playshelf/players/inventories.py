"""Parse landed inventories, select one line per user, and extract owned and played games."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    exists,
    explode,
    get,
    greatest,
    inline,
    lit,
    map_from_entries,
    map_zip_with,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from playshelf.functions.reuse import evaluate_once
from playshelf.operators.joins import skew_safe_join
from playshelf.operators.ordered import id_slice, with_previous_row
from playshelf.operators.ranking import with_dense_index, latest_per_key
from playshelf.session import task_count
from playshelf.sources.landings import check_inventories
from playshelf.sources.quarantine import Quarantine, select_valid_rows
from playshelf.sources.scratch import materialize

_BUCKETS_PER_TASK = 8


def is_played(entry: Column) -> Column:
    return entry["appid"].isNotNull() & (entry["playtime_forever"] > 0)


def has_played_entry() -> Column:
    return exists("games", is_played).eqNullSafe(True)


def parse_inventories(
    lines: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Return one row per valid line with its original columns, user_id and `games`. Supports batch and streaming.

    If `quarantine` is given, invalid lines are written to it, along with entries of valid lines that have no appid.
    """
    checked = check_inventories(lines)
    return (
        select_valid_rows(checked)
        if quarantine is None
        else screen_inventories(materialize(checked), quarantine)
    )


def screen_inventories(checked: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Like `parse_inventories`, but for the output of `check_inventories`. `checked` should be materialized."""
    quarantine.keep(checked, "inventories")
    inventories = select_valid_rows(checked)
    entries = inventories.select(
        "line_id", "user_id", posexplode("games").alias("position", "entry")
    )
    checked_entries = entries.withColumn(
        "reason", when(col("entry.appid").isNull(), "no_app_id")
    )
    quarantine.note(checked_entries, "inventory_entries", entries.columns)
    return inventories


def chosen_lines(inventories: DataFrame) -> DataFrame:
    """Return each user's latest line with a played game. Users who later go private keep their earlier ratings."""
    return latest_per_key(
        inventories.filter(has_played_entry()), ["user_id"], "line_id"
    )


def filter_played_entries(inventories: DataFrame) -> DataFrame:
    """Filter `games` to played entries, which are all that line selection and rating extraction need."""
    return inventories.withColumn("games", F.filter("games", is_played))


def filter_visible_lines(inventories: DataFrame) -> DataFrame:
    """Return the lines with a non-null `games` array, including empty libraries."""
    return inventories.filter(col("games").isNotNull())


def extract_ratings(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return (user_id, appid, playtime, *extra_columns) for every played entry. Apps are not deduplicated."""
    entries = lines.select(
        "user_id", *extra_columns, explode("games").alias("entry")
    ).filter(is_played(col("entry")))
    return entries.select(
        "user_id",
        "entry.appid",
        col("entry.playtime_forever").alias("playtime"),
        *extra_columns,
    )


def with_rating_summary(lines: DataFrame) -> DataFrame:
    """Add each line's number of ratings (`count`) and maximum rating (`highest`)."""
    playtimes = F.filter("games", is_played)["playtime_forever"]
    return lines.withColumns(
        {"count": array_size(playtimes), "highest": array_max(playtimes)}
    )


def extract_holdings(lines: DataFrame) -> DataFrame:
    """Return distinct (user_id, appid) pairs with their maximum playtime as `minutes`, or 0 if never played."""
    entries = lines.select("user_id", inline("games")).filter(col("appid").isNotNull())
    return entries.groupBy("user_id", "appid").agg(
        greatest(F.max("playtime_forever"), lit(0)).alias("minutes")
    )


def merge_editions(holdings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Aggregate played holdings by user and canonical app ID into (user_id, appid, playtime, editions).

    `aliases` has one canonical_id per requested_id. Apps without an alias keep their own ID.
    """
    canonical_ids = aliases.select(
        col("requested_id").alias("appid"), "canonical_id"
    ).filter("appid != canonical_id")
    plays = skew_safe_join(
        holdings.filter(col("minutes") > 0), canonical_ids, "appid", "left"
    )
    grouped_plays = plays.groupBy(
        "user_id", coalesce("canonical_id", "appid").alias("appid")
    )
    return grouped_plays.agg(
        F.sum("minutes").alias("playtime"), count("*").alias("editions")
    )


def index_users(inventories: DataFrame) -> DataFrame:
    """Return (user_id, user_idx, lines, has_ratings) for every user, with a dense zero-based `user_idx`."""
    users = inventories.groupBy("user_id").agg(
        count("*").alias("lines"), bool_or(has_played_entry()).alias("has_ratings")
    )
    indexed_users = with_dense_index(materialize(users), "user_id", "user_idx")
    return indexed_users.select(
        "user_id", col("user_idx").cast("int"), "lines", "has_ratings"
    )


def _with_minutes_by_app(
    lines: DataFrame, output_col: str, appids_col: str, playtimes_col: str
) -> DataFrame:
    """Add `output_col`, a map from each app ID in a line to its maximum playtime, clipped to a minimum of 0."""
    clipped_entries = zip_with(
        appids_col,
        playtimes_col,
        lambda appid, minutes: struct(appid.alias("appid"), greatest(minutes, lit(0))),
    )
    valid_entries = F.filter(clipped_entries, lambda entry: entry["appid"].isNotNull())
    with_sorted_entries = evaluate_once(lines, entries=sort_array(valid_entries))
    deduplicated = F.filter(
        "entries",
        lambda entry, i: ~entry["appid"].eqNullSafe(get("entries", i + 1)["appid"]),
    )
    return with_sorted_entries.withColumn(
        output_col, map_from_entries(deduplicated)
    ).drop("entries")


def _with_previous_line(
    lines: DataFrame, columns: list[str], hot_user: int
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the user's previous line. `lines` should be materialized.

    To detect skew, users are hashed into a few buckets per task and the bucket counts are collected. A bucket is hot
    if it has more than `hot_user` lines and more than twice the average. Only hot buckets are split by line_id range.
    """
    partition_keys = ["user_id"]
    num_tasks = task_count(lines.sparkSession)
    num_buckets = _BUCKETS_PER_TASK * num_tasks
    bucket = pmod(xxhash64(*partition_keys), num_buckets)
    bucket_sizes = dict(lines.groupBy(bucket).count().collect())
    skew_threshold = max(hot_user, 2 * sum(bucket_sizes.values()) / num_buckets)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    if not hot_buckets:
        return with_previous_row(lines, partition_keys, "line_id", None, columns)
    unskewed = with_previous_row(
        lines.filter(~bucket.isin(hot_buckets)).repartition(num_tasks, *partition_keys),
        partition_keys,
        "line_id",
        None,
        columns,
    )
    return unskewed.union(
        with_previous_row(
            lines.filter(bucket.isin(hot_buckets)),
            partition_keys,
            "line_id",
            id_slice("line_id"),
            columns,
        )
    )


def compute_library_changes(
    inventories: DataFrame, hot_user: int = 10_000
) -> DataFrame:
    """Return the apps 'added', 'removed', 'played' or 'lowered' between each user's consecutive visible lines.

    Libraries are shuffled as arrays and compared within a row, so only the differences become rows. One shuffle
    co-locates each user's lines; spreading a hot user's lines across tasks requires a second.
    """
    library_columns = {
        "appids": col("games.appid"),
        "playtimes": col("games.playtime_forever"),
    }
    lines = materialize(
        filter_visible_lines(inventories)
        .withColumns(library_columns)
        .select("line_id", "user_id", "run_at", *library_columns)
    )
    changed_lines = _with_previous_line(lines, list(library_columns), hot_user).filter(
        col("previous") != struct(*library_columns)
    )
    changed_lines = _with_minutes_by_app(
        changed_lines, "earlier", "previous.appids", "previous.playtimes"
    )
    changed_lines = _with_minutes_by_app(changed_lines, "later", "appids", "playtimes")
    zipped_minutes = map_zip_with(
        "earlier",
        "later",
        lambda _, before, after: struct(before.alias("before"), after.alias("after")),
    )
    app_minutes = changed_lines.select(
        "line_id",
        "user_id",
        "run_at",
        explode(zipped_minutes).alias("appid", "minutes"),
    )
    before = col("minutes.before")
    after = col("minutes.after")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(after > before, "played")
        .otherwise("lowered")
    )
    return app_minutes.filter(~before.eqNullSafe(after)).select(
        "line_id",
        "appid",
        "user_id",
        "run_at",
        change_type.alias("change"),
        before.alias("minutes_before"),
        after.alias("minutes_after"),
    )

"""Crawler worklists: pending app requests and users to recrawl."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    replace,
    unix_micros,
    when,
)

from playshelf.functions.dates import to_microseconds
from playshelf.settings import URL_TEMPLATES
from playshelf.sources.landings import check_details, check_inventories, check_pages
from playshelf.sources.quarantine import select_valid_rows

STALE_AFTER = timedelta(days=28)


def is_details_response() -> Column:
    """Check whether a validated details line is a response to its request, even one without app data."""
    return col("reason").isNull() | (col("reason") == "no_app_id")


def find_missing_fetches(
    apps: DataFrame,
    detail_lines: DataFrame,
    page_lines: DataFrame,
    url_templates: Mapping[str, str] = URL_TEMPLATES,
) -> DataFrame:
    """Return (kind, app_id, url) for the details and pages of `apps` that have no landed response yet.

    A response without useful data, such as an error page or details without an app, still counts as fetched
    because a retry would return the same result.
    """
    detail_responses = check_details(detail_lines).filter(is_details_response())
    landed = detail_responses.select(
        lit("details").alias("kind"), col("requested_id").alias("app_id")
    ).union(
        select_valid_rows(check_pages(page_lines)).select(lit("page"), "steam_appid")
    )
    template_map = create_map(
        *(lit(text) for kind_and_url in url_templates.items() for text in kind_and_url)
    )
    expected = (
        apps.select("app_id")
        .distinct()
        .select("app_id", explode(template_map).alias("kind", "template"))
    )
    url = replace("template", lit("[app_id]"), col("app_id").cast("string"))
    return expected.join(landed.distinct(), ["kind", "app_id"], "left_anti").select(
        "kind", "app_id", url.alias("url")
    )


def find_users_to_recrawl(
    ids: DataFrame, inventory_lines: DataFrame, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Return (user_id, reason, last_run_at) for listed users whose inventory 'never' landed or is 'stale'.

    Age is measured from the latest run rather than the current time, so results for an old archive are reproducible.
    """
    latest_run = inventory_lines.select(F.max(unix_micros("run_at"))).scalar()
    valid_lines = select_valid_rows(check_inventories(inventory_lines))
    last_landed = valid_lines.groupBy("user_id").agg(
        F.max("run_at").alias("last_run_at")
    )
    is_stale = latest_run - unix_micros("last_run_at") > to_microseconds(stale_after)
    reason = when(col("last_run_at").isNull(), "never").when(is_stale, "stale")
    listed_users = ids.distinct().join(last_landed, "user_id", "left")
    return listed_users.select("user_id", reason.alias("reason"), "last_run_at").filter(
        col("reason").isNotNull()
    )

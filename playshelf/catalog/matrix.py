"""Wide-format exports: the one-hot tag matrix and the master table.

Joins and shuffles use the compact form, one tag array per app. It is expanded into columns only at write time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    explode,
    from_json,
    inline,
    lit,
    map_from_arrays,
    size,
    to_json,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from playshelf.catalog.apps import APP_COLUMNS
from playshelf.session import task_count

MAX_TAG_COLUMNS = 100_000


def build_master_table(apps: DataFrame, tag_lists: DataFrame) -> DataFrame:
    """Left join apps to their `tags`, defaulting to an empty array. Tags of unknown apps are dropped."""
    joined = apps.join(tag_lists, "steam_appid", "left")
    return joined.select(*APP_COLUMNS, coalesce("tags", array()).alias("tags"))


@dataclass(frozen=True)
class TagColumns:
    """The layout of a wide table: one column for each of `tags`, in that order."""

    tags: Sequence[str]

    @classmethod
    def of(cls, tag_lists: DataFrame, max_tags: int = MAX_TAG_COLUMNS) -> "TagColumns":
        """Build one column per distinct tag, collecting only the header. Raises ValueError above `max_tags`."""
        tags = tag_lists.select(explode("tags").alias("tag")).distinct()
        tag_rows = tags.take(max_tags + 1)
        if len(tag_rows) > max_tags:
            count = tags.count()
            raise ValueError(
                f"{count} tags are more than the {max_tags} that a wide table can have; use app_tags"
            )
        return cls(sorted(row.tag for row in tag_rows))

    @property
    def names(self) -> list[str]:
        """Output column names. A tag that collides with an app column becomes tag-<name>; no real tag has a hyphen."""
        return [f"tag-{tag}" if tag in APP_COLUMNS else tag for tag in self.tags]

    def widen(self, df: DataFrame) -> DataFrame:
        """Replace the `tags` array with one column per tag: 1 if the row has the tag, otherwise null.

        Parsing {tag: 1} into a struct fills all columns with one expression, whereas a pivot needs one per column.
        """
        base_columns = [name for name in df.columns if name != "tags"]
        tag_map = map_from_arrays("tags", array_repeat(lit(1), size("tags")))
        schema = ArrayType(
            StructType([StructField(tag, IntegerType()) for tag in self.tags])
        )
        one_hot = inline(
            from_json(
                to_json(tag_map), schema, {"columnNameOfCorruptRecord": "not-a-tag"}
            )
        )
        # Repartition first: the compact rows are so small that Spark would expand them in very few tasks.
        repartitioned = df.repartition(task_count(df.sparkSession), "steam_appid")
        return (
            repartitioned.select(*base_columns, one_hot).toDF(
                *base_columns, *self.names
            )
            if self.tags
            else df.select(base_columns)
        )

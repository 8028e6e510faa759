"""Alternating least squares (ALS): solve for the user or app factors while holding the other side fixed.

Ratings are partitioned into blocks once per side. After that only factor vectors are shuffled, packed and without their
ids, one copy per block that needs them. The block count is as low as the cores and task memory allow, because each
extra block adds replication. A vector depends on its ratings only through a few sums, its normal equations, so hot keys
are salted across many blocks and only their partial sums are merged where the vector is needed.

Spark ML's ALS cannot split a hot key, needs 32-bit ids, and fails on extreme playtimes. Its initial factors also
depend on the number of blocks, whereas here they depend only on the ratings and the seed.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, pairwise
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from playshelf.functions import parcels, vectors
from playshelf.recommend import blocks, seeds
from playshelf.session import run_concurrently
from playshelf.settings import Training
from playshelf.sources.scratch import materialize, materialize_all

RATINGS_PER_BLOCK = 5_000_000

_LEAST_RATINGS_PER_TASK = 25_000
_RATINGS_PER_PART = 250_000
_CHECKPOINT_INTERVAL = 5
_PACKED_BLOCK_SCHEMA = (
    "block int, piece int, counts binary, hot binary, slots binary, sent binary, sent_counts binary, "
    "ratings binary, keys binary"
)


@dataclass(frozen=True)
class UpdateRule:
    """Update rule for factor vectors of length `size`. `solve` takes the per-key rating counts and normal equations.

    If `grow` is set, the other side sends seeds, which that function expands into factor vectors.
    """

    size: int
    solve: Callable[[np.ndarray, np.ndarray], np.ndarray]
    confidence: float | None = None
    grow: Callable[[np.ndarray], np.ndarray] | None = None

    @classmethod
    def of(cls, training: Training) -> Self:
        return cls(
            training.factors,
            partial(_solve_ridge, regularisation=training.regularisation),
            training.confidence,
        )

    @property
    def compact(self) -> bool:
        """Whether vectors may be encoded for the shuffle with one exponent shared by all their elements.

        The Gram term keeps implicit equations well conditioned. Explicit ones can amplify rounding errors.
        """
        return self.confidence is not None


def _solve_ridge(
    counts: np.ndarray, equations: np.ndarray, regularisation: float
) -> np.ndarray:
    """Solve a batch of normal equations with ridge regularisation."""
    size = equations.shape[1]
    lhs = equations[:, :, :size]
    rhs = equations[:, :, size:]
    # With very large sums the ridge term would be lost to rounding, leaving the equations singular.
    min_ridge = size * np.finfo(float).eps * np.trace(lhs, axis1=1, axis2=2)
    ridge = np.maximum(regularisation * counts, min_ridge)[:, None, None] * np.eye(size)
    return np.linalg.solve(lhs + ridge, rhs)[:, :, 0]


def _gram_matrix(factors_df: DataFrame, size: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of each factor vector's outer product with itself."""
    exploded_df = factors_df.select(
        "factors", posexplode("factors").alias("row", "factor")
    )
    products = expr(
        f"array({', '.join(f'sum(factor * factors[{column}])' for column in range(size))})"
    )
    rows = dict(exploded_df.groupBy("row").agg(products).collect())
    return np.array([rows.get(row, [0.0] * size) for row in range(size)])


def _implicit_gram_term(fixed_df: DataFrame, rule: UpdateRule) -> np.ndarray | float:
    """Return the term shared by all keys under implicit feedback, where every pair, rated or not, has weight >= 1."""
    return 0.0 if rule.confidence is None else _gram_matrix(fixed_df, rule.size)


@dataclass(frozen=True)
class _BlockSolver:
    """Solves one block from its incoming messages. Partial Gram matrices in the messages are added to `common`."""

    rule: UpdateRule
    common: np.ndarray | float
    block_count: int
    hot_counts: np.ndarray
    other_hot_counts: np.ndarray

    def _opened(
        self, messages: pa.Table
    ) -> tuple[blocks.ReceivedMessages, np.ndarray, np.ndarray | float]:
        """Return the decoded messages, the vectors of the other side's hot keys, and the shared Gram term."""
        size = self.rule.size
        received = blocks.ReceivedMessages(
            blocks.decode_messages(messages, self.rule.grow), size
        )
        gram_term = self.common + sum(
            values.reshape(size, size)
            for _, values in received.of_kind(blocks.PRODUCTS)
        )
        equations = np.zeros((len(self.other_hot_counts), size, size + 1))
        for hot_idx, values in received.of_kind(blocks.HOT_EQUATIONS):
            equations[hot_idx] += values.reshape(size, size + 1)
        hot_vectors = (
            self.rule.solve(self.other_hot_counts, equations)
            if equations.any()
            else equations[:, :, size]
        )
        if self.rule.confidence is not None:
            # Senders could not include the hot keys in the Gram term, as each held only partial equations for them.
            gram_term = gram_term + hot_vectors.T @ hot_vectors
        for hot_idx, values in received.of_kind(blocks.HOT_VECTOR):
            hot_vectors[hot_idx] = values
        return received, hot_vectors, gram_term

    def _solved(
        self, chunks: pa.Table, messages: pa.Table
    ) -> tuple[np.ndarray, list[tuple]]:
        """Return the block's factors (0 for hot keys) and (row index, hot key index, equations) for each hot key."""
        size, (received, hot_vectors, gram_term) = self.rule.size, self._opened(
            messages
        )
        counts, hot = (
            np.asarray(blocks.whole(chunks, name)) for name in ("counts", "hot")
        )
        factors = np.empty((len(counts), size))
        partials = []
        gram_weights = np.ones(len(counts))
        gram_weights[hot >= 0] = counts[hot >= 0] / self.hot_counts[hot[hot >= 0]]
        for keys, equations in blocks.iter_normal_equations(
            chunks, received, hot_vectors, self.rule.confidence
        ):
            equations[:, :, :size] += gram_weights[keys, None, None] * gram_term
            factors[keys] = self.rule.solve(counts[keys], equations)
            partials += [
                (keys.start + i, hot[keys][i], equations[i].copy())
                for i in np.flatnonzero(hot[keys] >= 0)
            ]
        factors[hot >= 0] = 0
        return factors, partials

    def messages(self, chunks: pa.Table, messages: pa.Table) -> pa.Table:
        if not len(chunks):
            return pa.table({})
        factors, partials = self._solved(chunks, messages)
        payloads = [
            (blocks.HOT_EQUATIONS, hot_idx, equations)
            for _, hot_idx, equations in partials
        ]
        if self.rule.confidence is not None:
            payloads.append((blocks.PRODUCTS, 0, factors.T @ factors))
        broadcasts = (
            (block, *payload)
            for block in range(self.block_count)
            for payload in payloads
        )
        routed = blocks.route_factors(chunks, factors, self.rule.compact)
        return blocks.build_message_table(
            chunks["block"][0].as_py(), chain(routed, broadcasts)
        )

    def rows(self, chunks: pa.Table, messages: pa.Table) -> pa.Table:
        """Return (key, ratings, factors, is_part). Rows for hot keys hold partial equations instead of factors."""
        if not len(chunks):
            return pa.table({})
        factors, partials = self._solved(chunks, messages)
        key_columns = {
            "key": blocks.whole(chunks, "keys"),
            "ratings": blocks.whole(chunks, "counts").cast(pa.int64()),
        }
        is_partial = np.asarray(blocks.whole(chunks, "hot")) >= 0
        rows = pa.table(
            {**key_columns, "factors": vectors.as_lists(factors), "is_part": is_partial}
        )
        partial_rows = (
            rows.take([row_idx]).set_column(
                2, "factors", vectors.as_lists(equations.reshape(1, -1))
            )
            for row_idx, _, equations in partials
        )
        return (
            pa.concat_tables([rows.filter(~is_partial), *partial_rows])
            if partials
            else rows
        )

    def error(
        self, chunks: pa.Table, messages: pa.Table, divided: np.ndarray
    ) -> pa.Table:
        """Return the solved block's squared error. `divided` holds hot key vectors, which cannot be solved locally."""
        if not len(chunks):
            return pa.table({})
        factors, partials = self._solved(chunks, messages)
        for row_idx, hot_idx, _ in partials:
            factors[row_idx] = divided[hot_idx]
        received, hot_vectors, _ = self._opened(messages)
        return pa.table(
            {"error": [blocks.squared_error(chunks, received, hot_vectors, factors)]}
        )


def _find_hot_keys(ratings: DataFrame, key: str, limit: int) -> pa.Table:
    """Return (key, count) for keys with more than `limit` ratings. Collects at most one row per `limit` ratings."""
    return (
        ratings.groupBy(key).count().filter(col("count") > limit).toArrow().sort_by(key)
    )


def _collect_total_and_hot_users(counts: DataFrame, limit: int) -> tuple[int, pa.Table]:
    """Return the total rating count and the hot users, as in `_find_hot_keys`, from (user_id, count).

    All other users are aggregated into a single row before collecting.
    """
    is_hot = col("count") > limit
    grouped = counts.groupBy(
        is_hot.alias("is_hot"), when(is_hot, col("user_id")).alias("user_id")
    )
    totals = grouped.agg(F.sum("count").alias("count")).toArrow()
    return sum(totals["count"].to_pylist()), totals.filter(
        totals["is_hot"]
    ).drop_columns("is_hot").sort_by("user_id")


def _apply_cogrouped(
    left: DataFrame, right: DataFrame, func: Callable, schema: str
) -> DataFrame:
    left, right = (df.toDF(*df.columns).groupBy("block") for df in (left, right))
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


class RatingBlocks:
    """Ratings (user_id, appid, rating), partitioned into blocks to solve for the factors of `key`, one of the two ids.

    `ratings` is read several times, so it should be materialized. A task holds at most about `per_block` ratings,
    plus the vectors they reference; the block size affects results only through rounding. Pass `users`, one row per
    user_id with its rating `count`, to skip that aggregation.
    """

    def __init__(
        self,
        ratings: DataFrame,
        key: str,
        per_block: int = RATINGS_PER_BLOCK,
        users: DataFrame | None = None,
    ):
        spark = ratings.sparkSession
        ids = ("user_id", "appid")
        ratings_per_salt = min(per_block, _RATINGS_PER_PART)
        (num_ratings, hot_users), hot_apps = run_concurrently(
            spark,
            partial(
                _collect_total_and_hot_users,
                users or ratings.groupBy("user_id").count(),
                ratings_per_salt,
            ),
            partial(_find_hot_keys, ratings, "appid", ratings_per_salt),
        )
        self._hot = {"user_id": hot_users, "appid": hot_apps}
        self._types = dict(ratings.dtypes)
        parallelism = min(
            spark.sparkContext.defaultParallelism,
            num_ratings // _LEAST_RATINGS_PER_TASK,
        )
        self._tasks = max(
            parallelism, ceil(num_ratings / max(per_block, RATINGS_PER_BLOCK)), 1
        )
        self._block_count = self._tasks * max(
            ceil(num_ratings / per_block / self._tasks), 1
        )
        for side_key, other_key in (ids, ids[::-1]):
            ratings = self._placed(ratings, side_key, other_key, ratings_per_salt)
        self._arranged = dict(
            zip(
                ids,
                materialize_all(
                    *(self._arrange(ratings, *keys) for keys in (ids, ids[::-1]))
                ),
            )
        )
        self._turn_to(key)

    def _block_of(self, key: str, salt: Column) -> Column:
        return pmod(xxhash64(key, salt.cast("int")), self._block_count).cast("int")

    def _placed(
        self, ratings: DataFrame, key: str, other_key: str, ratings_per_salt: int
    ) -> DataFrame:
        """Add each rating's hot key index (-1 if not hot) and block id for the `key` side, salting hot keys."""
        hot_keys = self._hot[key]
        hot_idx = lit(-1)
        salt = lit(0)
        columns = ratings.columns
        if len(hot_keys):
            indexed_keys = hot_keys.append_column(
                "number", pa.array(range(len(hot_keys)), pa.int32())
            )
            ratings = ratings.join(
                broadcast(ratings.sparkSession.createDataFrame(indexed_keys)),
                key,
                "left",
            )
            salt = zeroifnull(
                pmod(
                    xxhash64(other_key, "rating"),
                    F.ceil(col("count") / ratings_per_salt),
                )
            )
            hot_idx = coalesce("number", hot_idx)
        return ratings.select(
            *columns,
            hot_idx.alias(f"{key}_hot"),
            self._block_of(key, salt).alias(f"{key}_block"),
        )

    def _arrange(self, assigned_df: DataFrame, key: str, other_key: str) -> DataFrame:
        df = assigned_df.select(
            *(
                f"{name}{suffix}"
                for name in (key, other_key)
                for suffix in ("", "_hot", "_block")
            ),
            "rating",
        )
        df = df.toDF(
            "key", "hot", "block", "other", "other_hot", "other_block", "rating"
        )
        packed_df = df.mapInArrow(
            partial(parcels.packed_by, group="block"), "block int, parcel binary"
        )
        grouped = packed_df.repartitionById(self._tasks, "block").groupBy("block")
        return grouped.applyInArrow(blocks.arrange_parcels, _PACKED_BLOCK_SCHEMA)

    def _turn_to(self, key: str) -> None:
        self.key, self._other = key, "appid" if key == "user_id" else "user_id"
        self._blocks = self._arranged[key].repartitionById(self._tasks, "block")
        self._routes = self._arranged[self._other].select(
            "block", "piece", "keys", "sent", "sent_counts"
        )

    def opposite(self) -> Self:
        """Return the same ratings, partitioned by the other id."""
        side = copy(self)
        side._turn_to(self._other)
        return side

    @contextmanager
    def kept(self) -> Iterator[Self]:
        """Yield a copy with its blocks and routes persisted to executor disk, so that queries do not reshuffle them.

        Partitions lost with an executor are recomputed from the ratings.
        """
        side = copy(self)
        partitioned_dfs = self._blocks.sortWithinPartitions(
            "block"
        ), self._routes.repartition(self._tasks, "block")
        side._blocks, side._routes = (
            df.persist(StorageLevel.DISK_ONLY) for df in partitioned_dfs
        )
        try:
            # Spark only uses the partitioning of a cached DataFrame once the cache has been populated.
            run_concurrently(
                self._blocks.sparkSession, *(df.count for df in partitioned_dfs)
            )
            yield side
        finally:
            for df in partitioned_dfs:
                df.unpersist()

    def solve(
        self, fixed_df: DataFrame, training: Training, rated_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the (key, ratings, factors) that minimise the training loss with the other side's factors fixed.

        `fixed_df` must have its key as the first column and a vector for every rating. With implicit feedback it is
        read twice. If most of its vectors have no rating, pass the rated subset as `rated_df`.
        """
        rule = UpdateRule.of(training)
        return self.finish(
            self.send(rated_df or fixed_df), rule, _implicit_gram_term(fixed_df, rule)
        )

    def squared_error(
        self, fixed_df: DataFrame, solved_df: DataFrame, training: Training
    ) -> float:
        """Return the sum of squared errors over all ratings, where `solved_df` was solved against `fixed_df`.

        Each block recomputes its vectors, which is cheaper than shuffling them. Hot key vectors are collected.
        """
        rule = UpdateRule.of(training)
        hot_keys = self._hot[self.key]
        hot_vectors = np.empty((0, training.factors))
        if len(hot_keys):
            hot_df = broadcast(solved_df.sparkSession.createDataFrame(hot_keys))
            hot_vectors = vectors.as_matrix(
                solved_df.join(hot_df, self.key).toArrow().sort_by(self.key)["factors"]
            )
        messages = self.send(fixed_df).repartitionById(self._tasks, "block")
        error_fn = partial(
            self._step(rule, _implicit_gram_term(fixed_df, rule)).error,
            divided=hot_vectors,
        )
        return (
            _apply_cogrouped(self._blocks, messages, error_fn, "error double")
            .select(F.sum("error"))
            .first()[0]
            or 0.0
        )

    def send(self, fixed_df: DataFrame, compact: bool = False) -> DataFrame:
        """Route the other side's vectors to this side's blocks as messages. The key must be the first column."""
        hot_keys = self._hot[self._other][self._other].combine_chunks()
        block_count = self._block_count

        def build_messages(chunks: pa.Table, factor_table: pa.Table) -> pa.Table:
            if not len(factor_table):
                return pa.table({})
            factors = vectors.as_matrix(factor_table["factors"])
            ids = factor_table["key"].combine_chunks()
            routed = ()
            if len(chunks):
                # A hot key's vector may be in another block, but hot keys have no routes, so the fill value is unused.
                row_indices = pc.index_in(blocks.whole(chunks, "keys"), ids).fill_null(
                    0
                )
                routed = blocks.route_factors(chunks, factors[row_indices], compact)
            hot = [
                (hot_idx, i)
                for hot_idx, i in enumerate(pc.index_in(hot_keys, ids).to_pylist())
                if i is not None
            ]
            broadcasts = (
                (dst, blocks.HOT_VECTOR, hot_idx, factors[i])
                for dst in range(block_count)
                for hot_idx, i in hot
            )
            return blocks.build_message_table(
                factor_table["block"][0].as_py(), chain(routed, broadcasts)
            )

        keyed_df = fixed_df.select(
            col(fixed_df.columns[0]).cast(self._types[self._other]).alias("key"),
            "factors",
        )
        assigned_df = keyed_df.withColumn("block", self._block_of("key", lit(0)))
        return _apply_cogrouped(
            self._routes, assigned_df, build_messages, blocks.MESSAGE_SCHEMA
        )

    def _step(self, rule: UpdateRule, gram_term: np.ndarray | float) -> _BlockSolver:
        counts = (
            self._hot[name]["count"].to_numpy() for name in (self.key, self._other)
        )
        return _BlockSolver(rule, gram_term, self._block_count, *counts)

    def answer(
        self, messages: DataFrame, rule: UpdateRule, gram_term: np.ndarray | float = 0.0
    ) -> DataFrame:
        """Solve this side against the vectors in `messages` and return the result as messages to the other side."""
        shuffled_df = messages.repartitionById(self._tasks, "block")
        return _apply_cogrouped(
            self._blocks,
            shuffled_df,
            self._step(rule, gram_term).messages,
            blocks.MESSAGE_SCHEMA,
        )

    def finish(
        self, messages: DataFrame, rule: UpdateRule, gram_term: np.ndarray | float = 0.0
    ) -> DataFrame:
        """Solve this side against the vectors in `messages` and return (key, ratings, factors)."""
        shuffled_df = messages.repartitionById(self._tasks, "block")
        schema = f"key {self._types[self.key]}, ratings bigint, factors array<double>"
        df = _apply_cogrouped(
            self._blocks,
            shuffled_df,
            self._step(rule, gram_term).rows,
            f"{schema}, is_part boolean",
        )
        if not len(self._hot[self.key]):
            return df.drop("is_part").withColumnRenamed("key", self.key)

        def solve_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            equations = vectors.as_matrix(batch["factors"]).reshape(
                -1, rule.size, rule.size + 1
            )
            factors = rule.solve(np.asarray(batch["ratings"]), equations)
            return batch.set_column(2, "factors", vectors.as_lists(factors))

        df = materialize(df)
        vector_sum = vector_to_array(Summarizer.sum(array_to_vector(col("factors"))))
        sums_df = (
            df.filter("is_part")
            .groupBy("key")
            .agg(F.sum("ratings").alias("ratings"), vector_sum.alias("factors"))
        )
        hot_factors_df = sums_df.mapInArrow(
            lambda batches: map(solve_batch, batches), schema
        )
        return (
            df.filter("NOT is_part")
            .drop("is_part")
            .union(hot_factors_df)
            .withColumnRenamed("key", self.key)
        )


def _start(ratings: DataFrame, training: Training) -> DataFrame:
    """Initialise user vectors from hashed ids, with a norm of roughly the square root of the user's maximum target.

    The app vectors then get a similar norm, which keeps the equations well conditioned. Explicit ratings are all
    positive, so their initial factors are too. Implicit targets are mostly 0, so their initial factors take any sign.
    """
    draws = [
        xxhash64("user_id", lit(training.seed), lit(i)) / 2.0**63
        for i in range(training.factors)
    ]
    target = lit(1.0)
    if training.confidence is None:
        draws, target = map(F.abs, draws), F.max(F.abs("rating"))
    factors = array(*(draw * sqrt(target / training.factors) for draw in draws))
    return ratings.groupBy("user_id").agg(factors.alias("factors"))


def run_alternating_updates(
    users: DataFrame,
    by_user: RatingBlocks,
    by_app: RatingBlocks,
    rule: UpdateRule,
    iterations: int,
    read_once: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Apply `rule` to the two sides alternately and return the user and app factors.

    Several iterations run as one query, within which Spark shuffles each side's blocks only once. The final app
    factors are always shuffled in full precision, so the user factors are optimal for exactly the app factors returned.
    If `rule.grow` is set, `users` holds seeds. With `read_once`, the user factors are not materialized.
    """
    messages = by_app.send(users, rule.compact)
    gram_term = _implicit_gram_term(users, rule)
    for remaining in reversed(range(iterations)):
        if remaining % _CHECKPOINT_INTERVAL == 0:
            apps = materialize(by_app.finish(messages, rule, gram_term))
            messages = by_user.send(apps, rule.compact and remaining > 0)
            gram_term = _implicit_gram_term(apps, rule)
        else:
            messages = by_app.answer(messages, rule, gram_term)
            gram_term = 0.0
        rule = replace(rule, grow=None)
        if remaining:
            messages = by_user.answer(messages, rule, gram_term)
            gram_term = 0.0
    users = by_user.finish(messages, rule, gram_term)
    return users if read_once else materialize(users), apps


def fit_als(
    ratings: DataFrame,
    by_user: RatingBlocks,
    by_app: RatingBlocks,
    training: Training,
    read_once: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Train with ALS and return the user and app factors."""
    rule = UpdateRule.of(training)
    if training.confidence is None:
        rule = replace(rule, grow=partial(seeds.grown, size=training.factors))
        return run_alternating_updates(
            seeds.build_user_seeds(ratings, training.seed),
            by_user,
            by_app,
            rule,
            training.iterations,
            read_once,
        )
    with by_user.kept() as cached_by_user, by_app.kept() as cached_by_app:
        return run_alternating_updates(
            _start(ratings, training),
            cached_by_user,
            cached_by_app,
            rule,
            training.iterations,
        )


def fit_als_with_snapshots(
    ratings: DataFrame,
    by_user: RatingBlocks,
    by_app: RatingBlocks,
    training: Training,
    iterations: Iterable[int],
) -> dict[int, tuple[DataFrame, DataFrame, float]]:
    """Train once and return the user factors, app factors and sum of squared errors at each count in `iterations`."""
    users = _start(ratings, training)
    rule = UpdateRule.of(training)
    snapshots = {}
    with by_user.kept() as cached_by_user, by_app.kept() as cached_by_app:
        for start, stop in pairwise([0, *sorted(set(iterations))]):
            users, apps = run_alternating_updates(
                users, cached_by_user, cached_by_app, rule, stop - start
            )
            snapshots[stop] = (
                users,
                apps,
                cached_by_user.squared_error(apps, users, training),
            )
    return snapshots

"""Materialized views that a `PaymentTable` maintains incrementally on each commit.

A view processes each payment exactly once, after deduplication, and its changes are committed with the payments.
The tables are the only state: nothing expires, so arbitrarily late rows are still counted, and a batch replayed
after a crash has no new keys and is a no-op. Data files are sorted by user, so a batch that affects only a few
users reads only the pages containing those users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import sum_or_zero
from tillroll.functions.times import (
    MINUTE,
    epoch_micros,
    from_epoch_micros,
    period_index,
)
from tillroll.operators.joins import broadcast_if_small, lookup_join
from tillroll.operators.lookup import prefilter_by_keys
from tillroll.operators.ordered import OrderedGroups, before
from tillroll.operators.sessions import sessionize_spans
from tillroll.operators.timelines import with_micros
from tillroll.plans.reports import risk, trend
from tillroll.plans.selection import filter_with_time, filter_with_amount
from tillroll.schema import KEY, TOTAL_TYPE, to_ddl
from tillroll.sources.payment_table import SEED_SOURCE, Increment, PaymentTable
from tillroll.sources.store import DELETED, Commit, Dataset
from tillroll.workspace import materialize

_USER_DAY_KEY = ("user_id", "spend_date")


class DailyTotals:
    """Incremental view of `trend.aggregate_daily_spend` over the whole table."""

    totals = Dataset(
        "daily_totals",
        f"user_id bigint, spend_date date, txn_count bigint, daily_total {TOTAL_TYPE}",
        key=_USER_DAY_KEY,
    )

    def read(self, table: PaymentTable) -> DataFrame:
        return table.store.read(self.totals)

    def update(self, commit: Commit, increment: Increment) -> None:
        updates_df = trend.aggregate_daily_spend(increment.rows)
        if commit.store.layers(self.totals):
            updates_df = self._plus_stored(updates_df, commit, increment)
        commit.upsert(self.totals, updates_df)

    def _plus_stored(
        self, updates_df: DataFrame, commit: Commit, increment: Increment
    ) -> DataFrame:
        """Add the stored totals to the batch totals for each (user, date) key in the batch.

        Nearly all other dates for the affected users are filtered out before the shuffle.
        """

        def prefilter_stored(df: DataFrame) -> DataFrame:
            candidates_df = (
                df if increment.users.listed is None else increment.users.narrow(df)
            )
            return prefilter_by_keys(
                candidates_df, updates_df.select(*_USER_DAY_KEY), increment.row_count
            )

        stored_df = commit.store.read(self.totals, among=prefilter_stored)
        combined_df = stored_df.unionByName(
            updates_df.withColumn("touched", F.lit(True)), allowMissingColumns=True
        )
        sum_aggs = F.sum("txn_count").alias("txn_count"), sum_or_zero(
            "daily_total"
        ).alias("daily_total")
        return (
            combined_df.groupBy(*_USER_DAY_KEY)
            .agg(*sum_aggs, F.max("touched").alias("touched"))
            .where("touched")
            .drop("touched")
        )


class SpendTrend(DailyTotals):
    """Incremental view of the spend trend over the whole table.

    Also maintains `DailyTotals`, which it uses to determine which days change.
    """

    days = Dataset(
        "trend_days",
        "user_id bigint, spend_date date, daily_total double, rolling_7d_avg double",
        key=_USER_DAY_KEY,
    )

    def read(self, table: PaymentTable) -> DataFrame:
        return table.store.read(self.days)

    def update(self, commit: Commit, increment: Increment) -> None:
        stored_totals_df = _read_for_affected_users(commit, self.totals, increment)
        changes_df = trend.compute_trend_changes(
            stored_totals_df, trend.aggregate_daily_spend(increment.rows)
        )
        value_exprs = "double(new_total) AS daily_total", "new_7d_avg AS rolling_7d_avg"
        commit.upsert(self.days, changes_df.selectExpr(*_USER_DAY_KEY, *value_exprs))
        super().update(commit, increment)


class RiskProfiles:
    """Incremental view of risk profiles over the whole table. Upserts affected users' stats, then re-ranks all users.

    Sums are additive. To compute gaps, the view stores all timestamps in `times`, sorted by user, and reads those of
    affected users. The shortest gap can only decrease, so only timestamps within that gap of the user's time range in
    the batch are shuffled. Users whose gap is already below the reporting threshold skip this lookup, which excludes
    the highest-volume users entirely.
    """

    times = Dataset(
        "payment_times",
        "user_id bigint, transaction_time timestamp_ntz",
        order=("user_id",),
    )
    facts = Dataset(
        "risk_facts", f"user_id bigint, {to_ddl(risk.STATS_TYPES)}", key=("user_id",)
    )
    profiles = Dataset("risk_profiles", f"user_id bigint, {risk.METRICS_SCHEMA}")

    def read(self, table: PaymentTable) -> DataFrame:
        return table.store.read(self.profiles)

    def update(self, commit: Commit, increment: Increment) -> None:
        if commit.store.layers(self.facts):
            self._merge_facts(commit, increment)
        else:
            commit.upsert(self.facts, risk.aggregate_user_stats(increment.rows))
        commit.append(
            self.times,
            filter_with_time(increment.rows).select("user_id", "transaction_time"),
        )
        commit.replace(
            self.profiles, risk.build_ranked_profiles(commit.read(self.facts))
        )

    def _merge_facts(self, commit: Commit, increment: Increment) -> None:
        time_ranges_df = increment.rows.groupBy(F.col("user_id").alias("touched")).agg(
            F.min(epoch_micros()).alias("first"), F.max(epoch_micros()).alias("last")
        )
        time_ranges_df = broadcast_if_small(time_ranges_df, increment.users.count)
        stored_stats_df = materialize(
            _read_for_affected_users(commit, self.facts, increment).join(
                time_ranges_df, F.expr("user_id <=> touched")
            )
        )
        gap_candidates_df = stored_stats_df.where(
            f"shortest_gap IS NULL OR shortest_gap >= {risk.MIN_REPORTED_GAP}"
        )
        nearby_times_df = lookup_join(
            with_micros(commit.store.read(self.times, among=increment.users.narrow)),
            gap_candidates_df.select("user_id", "first", "last", "shortest_gap"),
            ["user_id"],
            spread=["micros"],
            lookup_rows=increment.users.count,
        ).where(
            "shortest_gap IS NULL OR micros BETWEEN first - shortest_gap AND last + shortest_gap"
        )
        # Stored rows have no amounts, so they contribute only to the gap calculation.
        stored_times_df = materialize(
            nearby_times_df.select("user_id", "transaction_time")
        )
        timeline_df = increment.rows.unionByName(
            stored_times_df, allowMissingColumns=True
        )
        combined_stats_df = risk.aggregate_user_stats(timeline_df).unionByName(
            stored_stats_df.select("user_id", *risk.STATS_TYPES)
        )
        commit.upsert(
            self.facts,
            combined_stats_df.groupBy("user_id").agg(*risk.merge_stats_aggs()),
        )


class Sessions:
    """Per-user payment sessions, split at gaps longer than `max_gap` microseconds. A late row may merge two sessions.

    New rows are pre-aggregated into one span per user and time bucket of length `max_gap`, so the number of spans
    and sessions per user is bounded by the time range covered, regardless of payment volume.
    """

    sessions = Dataset(
        "sessions",
        f"user_id bigint, start bigint, end bigint, txn_count bigint, total_amount {TOTAL_TYPE}",
        key=("user_id", "start"),
    )

    def __init__(self, max_gap: int = 30 * MINUTE):
        self.max_gap = max_gap

    def read(self, table: PaymentTable) -> DataFrame:
        boundary_cols = from_epoch_micros("start").alias(
            "session_start"
        ), from_epoch_micros("end").alias("session_end")
        return table.store.read(self.sessions).select(
            "user_id", *boundary_cols, "txn_count", "total_amount"
        )

    def update(self, commit: Commit, increment: Increment) -> None:
        new_spans_df = (
            with_micros(filter_with_time(increment.rows))
            .groupBy("user_id", period_index("micros", self.max_gap).alias("period"))
            .agg(
                F.min("micros").alias("start"),
                F.max("micros").alias("end"),
                F.count("*").alias("txn_count"),
                sum_or_zero().alias("total_amount"),
            )
        )
        spans_df = new_spans_df.unionByName(
            _read_for_affected_users(commit, self.sessions, increment), True
        )
        sessionized_df = sessionize_spans(
            OrderedGroups.bounded(spans_df, ["user_id"], ["start"]), "end", self.max_gap
        )
        # Every span counts toward its session. A stored session that now starts earlier also tombstones its old key.
        keys_expr = "IF(period IS NULL AND start != session, array(session, start), array(session))"
        changes_df = (
            sessionized_df.selectExpr("*", f"explode({keys_expr}) AS key")
            .groupBy(
                "user_id",
                F.col("key").alias("start"),
                F.expr("key != session").alias(DELETED),
            )
            .agg(
                F.max("end").alias("end"),
                F.sum("txn_count").alias("txn_count"),
                sum_or_zero("total_amount").alias("total_amount"),
                F.count("period").alias("new_spans"),
            )
        )
        commit.upsert(
            self.sessions,
            changes_df.where(f"{DELETED} OR new_spans > 0").drop("new_spans"),
        )


class SpikeAlerts:
    """Alerts for incoming payments that exceed the user's previous maximum. Seed rows only update the stored maximums."""

    marks = Dataset(
        "largest_amounts", "user_id bigint, mark decimal(10,2)", ("user_id",)
    )
    alerts = Dataset(
        "spike_alerts",
        f"arrival_id bigint, {KEY} string, user_id bigint, "
        "transaction_amount decimal(10,2), previous_max decimal(10,2)",
        order=("arrival_id",),
    )

    def read(self, table: PaymentTable) -> DataFrame:
        return table.store.read(self.alerts)

    def update(self, commit: Commit, increment: Increment) -> None:
        payments_df = filter_with_amount(increment.rows)
        stored_max_df = _read_for_affected_users(commit, self.marks, increment)
        if commit.summary["action"] != SEED_SOURCE:
            payments_by_user = OrderedGroups.of(
                payments_df, ["user_id"], ["source_id"], row_count=increment.row_count
            )
            # Only payments that set a new running maximum within the batch can trigger an alert, so join only those.
            candidates_df = payments_by_user.running(
                earlier=before("max", "transaction_amount")
            ).rows.where("earlier IS NULL OR transaction_amount > earlier")
            alerts_df = lookup_join(
                candidates_df,
                stored_max_df,
                ["user_id"],
                "left",
                spread=["source_id"],
                lookup_rows=increment.users.count,
            )
            alerts_df = alerts_df.selectExpr(
                "source_id AS arrival_id",
                KEY,
                "user_id",
                "transaction_amount",
                "greatest(earlier, mark) AS previous_max",
            )
            commit.append(
                self.alerts, alerts_df.where("transaction_amount > previous_max")
            )
        amounts_df = payments_df.selectExpr(
            "user_id", "transaction_amount AS mark"
        ).union(stored_max_df)
        commit.upsert(
            self.marks, amounts_df.groupBy("user_id").agg(F.max("mark").alias("mark"))
        )


def _read_for_affected_users(
    commit: Commit, dataset: Dataset, increment: Increment
) -> DataFrame:
    """Read the stored rows for the users in the increment. The user lookup is skipped if the dataset is empty."""
    return commit.store.read(dataset, lambda df: increment.users.pick(df))

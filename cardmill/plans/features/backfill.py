"""Backfill and profiling jobs that span all four feature tables."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.concurrency import run_concurrently
from cardmill.functions.numbers import MONEY_TOTAL_TYPE
from cardmill.functions.sql_text import named_columns
from cardmill.months import Months, MonthSpec
from cardmill.operators.joins import union_by_name
from cardmill.operators.transactions import HotCardCache
from cardmill.plans.features.account import ACCOUNT
from cardmill.plans.features.digital import DIGITAL
from cardmill.plans.features.payment import PAYMENT
from cardmill.plans.features.publishing import FeatureJob, save_profiles
from cardmill.plans.features.spending import SPENDING
from cardmill.session import create_wide_row_session
from cardmill.sources.progress import ProgressLog
from cardmill.workspace import materialize, resolve_target_path

FEATURE_JOBS = {job.name: job for job in (SPENDING, PAYMENT, ACCOUNT, DIGITAL)}
BACKFILL_MONTHS = "202301-202410"


def backfill(
    spark: SparkSession,
    data_dir: str,
    jobs: Sequence[str] = tuple(FEATURE_JOBS),
    months: MonthSpec = BACKFILL_MONTHS,
    target: str | None = None,
    rebuild: bool = False,
    profiles: bool = False,
    months_per_step: int = 24,
    max_steps: int | None = None,
) -> DataFrame:
    """Backfill feature tables for the given months and return control totals of the stored data.

    Each step builds up to `months_per_step` months in one plan and then marks them as complete. Completed
    months are skipped unless `rebuild` is set, so rerunning an interrupted backfill resumes it.
    `max_steps` limits the number of steps per table, to spread a long backfill over several runs.
    If `profiles` is set, each month's profile is also saved.
    """
    requested_months = Months.of(months).labels
    if not jobs or set(jobs) - set(FEATURE_JOBS):
        raise ValueError(
            f"The jobs must be among {list(FEATURE_JOBS)}, not {list(jobs)}"
        )
    selected_jobs = _share_hot_card_cache(
        job for name, job in FEATURE_JOBS.items() if name in jobs
    )
    target = resolve_target_path(spark, target, "features")
    # Generated code is reused only within a session, so all steps share one.
    session = create_wide_row_session(spark)

    def backfill_table(job: FeatureJob) -> None:
        build = job.run if profiles else job.store
        progress = ProgressLog(spark, f"{target}/_progress/{job.name}")
        completed_months = set() if rebuild else progress.finished()
        pending_months = [
            month for month in requested_months if month not in completed_months
        ]
        for start in range(0, len(pending_months), months_per_step)[:max_steps]:
            step_months = pending_months[start : start + months_per_step]
            with progress.working_on(step_months):
                build(session, data_dir, Months.of(step_months), target)

    run_concurrently(spark, [partial(backfill_table, job) for job in selected_jobs])
    return union_by_name(
        _compute_control_totals(job, job.read(spark, target)) for job in selected_jobs
    )


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    jobs: Sequence[str] = tuple(FEATURE_JOBS),
    months: MonthSpec = BACKFILL_MONTHS,
    target: str | None = None,
    repeat: MonthSpec = "202406",
) -> DataFrame:
    """Simulate an interrupted backfill: stop after a third of the months, resume, then rebuild `repeat`.

    The control totals must match those of an uninterrupted `backfill`.
    """
    months = Months.of(months)
    repeat = Months.of(repeat)
    run_backfill = partial(
        backfill,
        spark,
        data_dir,
        jobs,
        target=resolve_target_path(spark, target, "features"),
    )
    run_backfill(months, months_per_step=len(months) // 3 + 1, max_steps=1)
    run_backfill(months)
    return run_backfill(repeat, rebuild=True)


def feature_profiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the four feature tables, profile every numeric column by month, and save the profiles as CSV."""
    target = resolve_target_path(spark, target, "features")

    def build_and_profile(job: FeatureJob) -> DataFrame:
        return materialize(
            job.describe(job.store(spark, data_dir, Months.of(job.months), target))
        )

    jobs = _share_hot_card_cache(FEATURE_JOBS.values())
    profiles = union_by_name(
        run_concurrently(spark, [partial(build_and_profile, job) for job in jobs])
    )
    save_profiles(profiles, target)
    return profiles


def _share_hot_card_cache(jobs: Iterable[FeatureJob]) -> list[FeatureJob]:
    """Bind one `HotCardCache` to the jobs that read transactions, so they do not repeat the same counts."""
    cache = HotCardCache()
    return [
        (
            replace(job, build=partial(job.build, card_counts=cache))
            if "card_transactions" in job.sources
            else job
        )
        for job in jobs
    ]


def _compute_control_totals(job: FeatureJob, stored_df: DataFrame) -> DataFrame:
    # Values are exact to the cent, so summing them as decimals makes the total independent of row order.
    totals_df = stored_df.groupBy("date_of_data").agg(
        *named_columns(
            n_rows="count(*)",
            n_customers="count(DISTINCT customer_id)",
            control_total=F.sum(F.col(job.control_column).cast(MONEY_TOTAL_TYPE)).cast(
                "double"
            ),
        )
    )
    return totals_df.select(F.lit(job.name).alias("feature_table"), "*")

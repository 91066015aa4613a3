"""Registry of the jobs exposed by the CLI, keyed by name."""

from tagtide.learning import (
    answers,
    forecast,
    successors,
    title_language,
    topics,
    trajectories,
)
from tagtide.plans import (
    ai_impact,
    backfill,
    catch_up,
    daily,
    engagement,
    fetch_audits,
    incremental,
    lake_exports,
    lake_migration,
    lake_upkeep,
    language_trends,
    pushes,
    quality,
    questions_and_code,
    queue_audits,
    store_upkeep,
    tag_graph,
    tag_sketches,
    tag_usage,
    versions,
    warehouse,
)
from tagtide.streaming import (
    delivery_match,
    drain,
    lateness,
    live_counts,
    raw_intake,
    redeliveries,
    replay,
)

JOBS = {
    job.__name__: job
    for job in (
        warehouse.history_bootstrap,
        warehouse.all_questions_table,
        warehouse.language_by_month,
        warehouse.focus_language_by_day,
        warehouse.python_by_day,
        warehouse.volume_by_day,
        warehouse.questions_vs_pushes,
        warehouse.warehouse_build,
        warehouse.warehouse_retry,
        versions.question_version_history,
        daily.daily_fetch_publish,
        daily.daily_ingest_run,
        catch_up.scheduled_days_catch_up,
        raw_intake.take_in_raw_files,
        drain.queue_drain_to_store,
        backfill.language_backfill_load,
        backfill.language_backfill_resume,
        backfill.checkpointed_backfill_run,
        backfill.cold_start_rebuild,
        lake_exports.daily_lake_export,
        lake_exports.monthly_lake_export,
        lake_exports.lake_one_month_read,
        lake_upkeep.lake_month_inventory,
        lake_upkeep.store_lake_reconciliation,
        lake_upkeep.lake_gap_repair,
        lake_upkeep.lake_compaction,
        lake_migration.migrate_legacy_lake,
        store_upkeep.normalize_stored_tags,
        store_upkeep.question_latest_upsert,
        incremental.incremental_language_by_month,
        fetch_audits.page_rejects,
        fetch_audits.backfill_page_counters,
        fetch_audits.daily_fetch_window_audit,
        fetch_audits.backfill_request_filter,
        fetch_audits.fetch_run_preview,
        queue_audits.message_rejects,
        queue_audits.ingest_counters,
        quality.source_quality_report,
        quality.dedup_all_questions,
        quality.clean_language_by_month,
        quality.coverage_by_month,
        quality.comparable_volume_by_month,
        language_trends.language_share_rank,
        language_trends.language_year_over_year,
        language_trends.language_fashion_cycles,
        language_trends.vanished_languages,
        language_trends.language_silent_spells,
        language_trends.language_change_point,
        ai_impact.release_before_after,
        ai_impact.release_counterfactual,
        ai_impact.python_ai_tag_share,
        ai_impact.volume_trend_and_anomalies,
        questions_and_code.decline_diagnosis,
        questions_and_code.question_push_lag_correlation,
        questions_and_code.questions_per_push,
        pushes.push_volume_by_month,
        pushes.push_activity_extend,
        pushes.push_volume_byte_weighted,
        pushes.push_concentration,
        pushes.approx_distinct_pushers,
        engagement.answer_rates_rollup,
        engagement.top_questions_by_language,
        engagement.asker_language_migration,
        engagement.approx_question_lifetime_quantiles,
        tag_usage.companion_tags,
        tag_usage.tag_pair_affinity,
        tag_usage.emerging_untracked_tags,
        tag_usage.frequent_tag_stacks,
        tag_sketches.approx_distinct_tags_rollup,
        tag_sketches.approx_heavy_tags,
        tag_graph.tag_centrality,
        tag_graph.tag_ecosystems,
        tag_graph.tag_language_attribution,
        tag_graph.attributed_language_by_month,
        live_counts.stream_daily_language_counts,
        live_counts.stream_trending_tags,
        live_counts.stream_questions_vs_pushes,
        lateness.stream_daily_volume_lateness,
        redeliveries.stream_drop_redeliveries,
        replay.stream_store_replay,
        delivery_match.stream_fetch_delivery_match,
        title_language.language_from_title,
        answers.answer_likelihood,
        forecast.language_volume_forecast,
        trajectories.tag_trajectory_clusters,
        topics.title_topics_over_time,
        successors.successor_tag_discovery,
    )
}

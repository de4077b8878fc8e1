"""Registry of CLI commands. Each command's flags are derived from its function signature."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from changeloom.audits import delivery, fields, revisions, topic
from changeloom.graphs import attention, components, overlap, renames
from changeloom.jobs import (
    backfill,
    chain,
    ingest,
    maintenance,
    relay,
    rollup,
    unify,
    upkeep,
)
from changeloom.models import (
    bots,
    forecast,
    outliers,
    rhythms,
    stories,
    suggestions,
    undo_risk,
)
from changeloom.operators.rollup import in_summary_order, repaired_hourly_counts
from changeloom.reports import categories, domains, editors, pages, trends
from changeloom.sketches import distinct, heavy, lags, seen
from changeloom.streaming import counters, novelty
from changeloom.streaming import pages as live_pages

# Jobs write their own results.
JOBS: dict[str, Callable[..., None]] = {
    "relay": relay.run_relay,
    "ingest": ingest.run_ingest,
    "rollup": rollup.run_rollup,
    "backfill": backfill.run_backfill,
    "feed-to-summary": chain.run_feed_to_summary,
    "continuous": chain.run_continuously,
    "ingest-with-quarantine": ingest.run_ingest_with_quarantine,
    "census": ingest.record_census,
    "tail": ingest.run_tail,
    "follow-files": backfill.follow_files,
    "load-new-files": backfill.load_new_files,
    "republish": backfill.republish_missing,
    "rollup-changed-days": rollup.roll_up_changed_days,
    "merge-summary": rollup.merge_into_summary,
    "unify": unify.merge_into_unified,
    "compact": maintenance.compact_by_day,
    "archive": maintenance.archive_old_events,
    "widen": maintenance.widen_table,
    "redact": maintenance.redact_hidden_fields,
    "upkeep": upkeep.run_upkeep,
    "fold": maintenance.fold_log,
    "live-summary": counters.run_hourly_summary,
    "live-hot-pages": counters.run_hot_pages,
    "live-leaderboard": counters.run_editor_leaderboard,
    "live-surges": counters.run_surge_alerts,
    "live-dedup": novelty.run_dedup_ingest,
    "live-new-editors": novelty.run_new_editors,
    "live-page-state": live_pages.run_page_state,
    "live-episodes": live_pages.run_page_episodes,
    "live-new-page-edits": live_pages.run_new_page_edits,
    "live-heavy-pages": heavy.run_heavy_pages,
    "live-undo-risk": undo_risk.run_undo_risk,
    "train-bot-model": bots.train_bot_model,
    "train-undo-model": undo_risk.train_undo_model,
}

# Analyses return a DataFrame, which the ``analyse`` command writes to a table.
ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "sorted-summary": in_summary_order,
    "repaired-summary": repaired_hourly_counts,
    "reconcile": delivery.reconcile_routes,
    "conflicting-copies": delivery.conflicting_copies,
    "duplicate-inflation": delivery.duplicate_inflation,
    "relay-losses": delivery.relay_losses,
    "backlog": delivery.ingest_backlog,
    "dips": delivery.volume_dips,
    "id-gaps": delivery.change_id_gaps,
    "revision-breaks": revisions.revision_chain_breaks,
    "outages": topic.feed_outages,
    "partition-health": topic.partition_health,
    "lateness": topic.lateness_costs,
    "completeness": topic.rollup_completeness,
    "redelivery": topic.redelivery_delays,
    "schema-drift": fields.payload_schema_drift,
    "field-profile": fields.field_profile,
    "field-agreement": fields.field_agreement,
    "hourly-series": domains.dense_hourly_series,
    "top-domains": domains.top_domains_hourly,
    "spikes": domains.domain_spikes,
    "weekly-growth": domains.domain_weekly_growth,
    "cube": domains.activity_cube,
    "weekly-rhythm": domains.weekly_rhythm,
    "bot-share": domains.bot_share_daily,
    "text-growth": domains.text_growth_daily,
    "categories": categories.category_activity,
    "top-pages": pages.top_pages_daily,
    "cross-site-titles": pages.cross_site_titles,
    "bursts": pages.page_bursts,
    "edit-wars": pages.edit_wars,
    "first-response": pages.new_page_first_response,
    "trending-pages": trends.trending_pages,
    "trending-terms": trends.trending_comment_terms,
    "active-editors": editors.rolling_active_editors,
    "sessions": editors.editor_sessions,
    "retention": editors.editor_retention,
    "concentration": editors.edit_concentration,
    "fast-editors": editors.unflagged_fast_editors,
    "undone-edits": editors.undone_edits,
    "daily-sketches": distinct.daily_sketches,
    "distinct-counts": distinct.roll_up_sketches,
    "heavy-pages": heavy.heavy_pages,
    "lag-quantiles": lags.lag_quantiles,
    "seen-filter": seen.build_seen_filter,
    "screen-records": seen.screen_records,
    "domain-overlap": overlap.domain_editor_overlap,
    "coedited-pages": overlap.coedited_pages,
    "similar-accounts": overlap.similar_accounts,
    "collaboration-groups": components.collaboration_groups,
    "attention-rank": attention.page_attention_rank,
    "rename-chains": renames.page_rename_chains,
    "bot-scores": bots.bot_scores,
    "forecast": forecast.edit_volume_forecast,
    "recommendations": suggestions.page_recommendations,
    "rhythm-clusters": rhythms.domain_rhythm_clusters,
    "stories": stories.detect_stories,
    "unusual-editors": outliers.unusual_editor_scores,
}

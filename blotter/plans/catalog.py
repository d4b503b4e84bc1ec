"""Registry of all batch jobs exposed by the CLI, grouped by subject."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from blotter.plans.analysis import areas, boroughs, budgets, cases
from blotter.plans.forecast import backtests, issues, next_month
from blotter.plans.incremental import efficiency, outcomes, timeline
from blotter.plans.marts import dashboard, drilldown, live_views, panels, seasons
from blotter.plans.models import (
    area_clusters,
    count_forecast,
    outcome_chains,
    penalties,
    seasonal_factors,
    weather_effects,
)
from blotter.plans.quality import estimates, fanout, feeds, lineage, losses
from blotter.plans.staging import cleaning, imports, versions
from blotter.plans.warehouse import (
    advance,
    compaction,
    corrections,
    dimensions,
    force_load,
    full_load,
    further_deliveries,
    geography,
    incidents,
    labels,
    restatements,
    verification,
    withdrawals,
)

Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: dict[str, tuple[Job, ...]] = {
    "staging": (
        imports.stage_feeds,
        imports.import_sender_files,
        imports.stage_street_csv,
        cleaning.clean_incidents,
        cleaning.clean_outcomes,
        cleaning.incident_timeline,
        cleaning.outcome_history,
        cleaning.weather_series,
        versions.incident_versions,
        versions.timeline_as_of,
    ),
    "warehouse": (
        full_load.build_warehouse,
        full_load.resume_warehouse_load,
        force_load.load_first_force,
        force_load.append_second_force,
        further_deliveries.load_delivery,
        further_deliveries.offer_files,
        further_deliveries.intake_log,
        corrections.compare_deliveries,
        corrections.correct_deliveries,
        withdrawals.withdraw_deliveries,
        advance.advance_calendar,
        geography.preview_geography,
        geography.revise_geography,
        restatements.preview_figures,
        restatements.restate_figures,
        compaction.compact_warehouse,
        verification.verify_warehouse,
        verification.repair_warehouse,
        dimensions.dim_borough,
        dimensions.dim_geography,
        dimensions.dim_date,
        dimensions.dim_population,
        dimensions.dim_weather,
        labels.label_dictionaries,
        labels.dictionary_extend,
        labels.label_categories,
        labels.label_rule_audit,
        labels.categories_by_id_lists,
        incidents.dim_crime,
        incidents.fact_crime,
    ),
    "marts": (
        dashboard.dashboard_export,
        dashboard.republish_dashboard,
        panels.police_efficiency,
        panels.weather_trend,
        panels.weather_trend_long,
        seasons.seasonal_profile,
        seasons.seasonal_variation,
        seasons.seasonal_variation_fixed_base,
        seasons.borough_month_change,
        drilldown.incident_detail,
        drilldown.incident_group_totals,
    ),
    "forecast": (
        next_month.weather_change,
        next_month.rate_forecast,
        next_month.count_change_forecast,
        next_month.forecast_change_long,
        next_month.forecast_change_range,
        issues.issue_monthly_forecasts,
        backtests.category_matrix,
        backtests.forecast_backtest,
        backtests.forecast_inaccuracy,
        backtests.rolling_backtest,
        backtests.coefficient_sweep,
    ),
    "published results": (
        dashboard.recover_dashboard,
        dashboard.retract_edition,
        dashboard.list_editions,
        live_views.define_dashboard_views,
        issues.score_forecasts,
    ),
    "quality": (
        feeds.feed_profile,
        feeds.not_null_audit,
        feeds.primary_key_audit,
        feeds.idless_combinations,
        feeds.repeat_conflicts,
        feeds.delivery_completeness,
        fanout.join_fanout_audit,
        fanout.join_row_balance,
        fanout.incident_lookup,
        lineage.row_fates,
        losses.out_of_area_incidents,
        losses.out_of_calendar_incidents,
        losses.reconcile_counts,
        losses.foreign_key_audit,
        losses.panel_completeness,
        estimates.approx_distinct_incidents,
        estimates.approx_feed_overlap,
        estimates.approx_heavy_keys,
    ),
    "incremental": (
        timeline.delivery_merge,
        outcomes.late_outcome_merge,
        efficiency.efficiency_mart_refresh,
    ),
    "analysis": (
        boroughs.borough_league_table,
        boroughs.mix_adjusted_efficiency,
        budgets.budget_efficiency,
        boroughs.season_cube,
        boroughs.trailing_year_change,
        boroughs.weather_correlation,
        areas.area_hotspots,
        areas.area_spikes,
        cases.outcome_category_flow,
        cases.time_to_outcome,
        cases.approx_outcome_delays,
        cases.open_case_backlog,
    ),
    "models": (
        weather_effects.fit_forecast_coefficient,
        weather_effects.weather_rate_regression,
        count_forecast.learned_count_forecast,
        penalties.penalty_propensity,
        seasonal_factors.seasonal_factor_fit,
        area_clusters.area_crime_clusters,
        outcome_chains.outcome_chain_endings,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}

"""Job entry points, each a function ``(spark, data_dir, ...) -> DataFrame``."""

from airmerge.plans.air_masses.learning import air_mass_classifier, air_mass_clusters
from airmerge.plans.air_masses.stratosphere import (
    methane_threshold_fit,
    stratospheric_episodes,
    stratospheric_flags,
)
from airmerge.plans.archive.inventory import (
    archive_completeness,
    flight_manifest,
    revision_diff,
)
from airmerge.plans.archive.readings import (
    approx_channel_quantiles,
    channel_dropouts,
    readings_validation,
)
from airmerge.plans.canisters.compounds import (
    canister_composition,
    canister_locations,
    canister_variables,
    voc_tracer_correlation,
)
from airmerge.plans.canisters.fills import (
    canister_label_audit,
    canister_native_means,
    canister_nested_buckets,
)
from airmerge.plans.canisters.laboratory import (
    canister_reanalysis_upsert,
    lab_file_stack,
    lab_species_long,
)
from airmerge.plans.merge.clock import (
    core_gap_fill,
    core_resample,
    gas_resample,
    instrument_coverage,
    nox_resample,
)
from airmerge.plans.merge.instruments import bucketed_instrument_merge
from airmerge.plans.merge.release import campaign_release_run
from airmerge.plans.merge.stages import (
    campaign_merge,
    campaign_run,
    canister_merge,
    merge_csv_export,
    tidy_aerosol,
    tidy_black_carbon,
)
from airmerge.plans.merge.stale import merge_stale_hours
from airmerge.plans.merge.update import merge_revision_upsert
from airmerge.plans.nox.agreement import lod_segment_agreement
from airmerge.plans.nox.detection import (
    approx_tick_density,
    lod_recovery,
    nox_quality_levels,
    nox_ticks,
    nox_weighted_resample,
)
from airmerge.plans.nox.excerpts import nox_excerpts
from airmerge.plans.nox.exhaust import exhaust_emission_ratios
from airmerge.plans.nox.geography import (
    double_flight_comparison,
    nox_altitude_regression,
    nox_grid_map,
    nox_hotspot_clusters,
    region_altitude_density,
    region_altitude_summary,
    region_level_samples,
)
from airmerge.plans.nox.inference import clean_air_nox_contrast, nox_censored_quantiles
from airmerge.plans.nox.model_evaluation import model_track_evaluation
from airmerge.plans.nox.signal import (
    inlet_lag,
    lag_corrected_gas,
    nox_clipped_background,
    nox_despike,
    nox_geolocate,
    nox_plot_envelope,
    nox_two_sample_deviation,
)
from airmerge.plans.particles.exports import (
    aerosol_file_read,
    black_carbon_file_read,
    flight_relabel_audit,
    particle_file_catalog,
    size_scan_read,
)
from airmerge.plans.particles.sizes import (
    size_altitude_profile,
    size_common_grid,
    size_curve_points,
    size_distributions,
    size_mode_fit,
    size_moments,
    size_scan_merge,
)
from airmerge.plans.particles.smoke import (
    aerosol_source_factors,
    plume_enhancement_ratios,
    smoke_plumes,
)
from airmerge.plans.report.extract import saved_merge_extract
from airmerge.plans.report.periods import period_composition
from airmerge.plans.report.run import report_run
from airmerge.plans.report.series import (
    flight_overview,
    lod_comparison,
    nox_detection_series,
    particle_series,
    report_base,
    stratosphere_series,
    vertical_profiles,
)
from airmerge.plans.tracks.lines import (
    map_layers,
    region_assignment,
    tracks_by_altitude,
    tracks_by_region,
)
from airmerge.plans.tracks.positions import (
    approx_airspace_coverage,
    flight_statistics,
    position_fixes,
    track_simplify,
)
from airmerge.plans.tracks.sampling import (
    altitude_bin_occupancy,
    level_legs,
    region_visits,
    repeat_pass_matches,
)
from airmerge.streaming.replay import (
    stream_airborne_sessions,
    stream_core_resample,
    stream_current_files,
    stream_instrument_join,
    stream_live_merge,
    stream_nox_detection,
    stream_particle_ingest,
    stream_region_coverage,
)

__all__ = [name for name in dir() if not name.startswith("_")]

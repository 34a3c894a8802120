"""Test each job against its SQL statement, or a reference computation if it has none."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from airmerge import jobs
from airmerge.plans.statements import list_statement_names
from tests import brute_force
from tests.support import (
    assert_matches_statement,
    assert_rows,
    connect_duckdb,
    data_folder,
    run_statement,
)

JOBS_WITH_SQL = [name for name in jobs.__all__ if name in list_statement_names()]
CLOCK_KEYS = ["flight_id", "ts"]


def parametrize_job(name):
    return pytest.mark.parametrize("name", [name])


@pytest.fixture(scope="module")
def folders(awkward_dir):
    return {"sample": data_folder("sf0.01"), "awkward": awkward_dir}


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, folders):
    return folders[request.param]


@pytest.fixture(scope="module")
def running(request, spark, folders):
    """Submit the selected jobs to a thread pool, since a single job leaves most cores idle."""

    def run_job(name, folder):
        return getattr(jobs, name)(spark, folder).toArrow()

    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    job_args = [(params["name"], folders[params["data_dir"]]) for params in test_params]
    pool = ThreadPoolExecutor(8)
    yield {args: pool.submit(run_job, *args) for args in job_args}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, name, data_dir):
    return running[name, data_dir].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_statement(result, name, data_dir):
    assert len(result) > 0
    assert_matches_statement(result, name, data_dir)


@parametrize_job("approx_channel_quantiles")
def test_channel_quantiles_are_within_rank_error_tolerance(result, data_dir):
    readings = (
        run_statement("long_readings", data_dir).to_pandas().dropna(subset="value")
    )
    current_readings = readings[
        readings.file_id.isin(run_statement("current_files", data_dir)[0].to_pylist())
    ]
    channels = {
        key: group.value for key, group in current_readings.groupby(["source", "name"])
    }
    assert len(result) == 7 * len(channels)
    for row in result.to_pandas().itertuples():
        values = channels[row.source, row.name]
        probability = row.percentile / 100
        assert row.n_values == len(values)
        assert (values < row.value).mean() <= probability + 0.001
        assert (values <= row.value).mean() >= probability - 0.001


@parametrize_job("approx_airspace_coverage")
def test_airspace_counts_are_within_five_percent(result, data_dir):
    fixes = run_statement("position_fixes", data_dir).to_pandas()
    cells = np.floor(fixes[["lat", "lon", "alt"]] / [1 / 128, 1 / 128, 200])
    periods = {
        "all": cells,
        **{str(year): group for year, group in cells.groupby(fixes.ts.dt.year)},
    }
    expected = [
        (key, len(group), float(len(group.drop_duplicates())))
        for key, group in periods.items()
    ]
    actual = [
        (row["period"], row["n_fixes"], float(row["n_cells"]))
        for row in result.to_pylist()
    ]
    assert_rows(actual, expected, tolerance=0.05)


@parametrize_job("approx_tick_density")
def test_tick_densities_match_brute_force_kde(result, data_dir):
    ticks = (
        run_statement("nox_ticks", data_dir)
        .to_pandas()
        .dropna(subset=["u", "lod"])
        .query("mr > 0")
    )
    log_mr = np.log10(ticks.mr)
    grid = np.linspace(log_mr.min(), log_mr.max(), 512)
    curves = result.to_pandas().sort_values("grid_no").groupby(["species", "below_lod"])
    assert len(curves) == 4
    for key, values in log_mr.groupby([ticks.species, ticks.mr - ticks.u < ticks.lod]):
        curve = curves.get_group(key)
        _, expected = brute_force.direct_density(values.values, grid)
        assert set(curve.n_ticks) == {len(values)}
        np.testing.assert_allclose(
            curve[["x", "density"]].T, [grid, expected], atol=1e-10
        )


@parametrize_job("nox_clipped_background")
def test_backgrounds_match_reference_sigma_clipping(result, data_dir):
    ticks = run_statement("nox_ticks", data_dir).to_pandas().dropna(subset="mr")
    groups = ticks.groupby(["flight_id", "species"]).mr
    assert_rows(
        result,
        [(*key, *brute_force.sigma_clip_stats(group.values)) for key, group in groups],
    )


@parametrize_job("track_simplify")
def test_simplified_tracks_stay_within_100_m(result, data_dir):
    simplified = result.to_pandas().assign(kept=True)
    fixes = (
        run_statement("position_fixes", data_dir)
        .to_pandas()
        .merge(simplified, how="left")
    )
    assert fixes.kept.count() == len(simplified)
    for _, track in fixes.sort_values("ts").groupby("flight_id"):
        retained_indices = np.flatnonzero(track.kept.notna())
        brute_force.assert_valid_simplification(
            track[["lat", "lon"]].values, retained_indices
        )


@parametrize_job("air_mass_clusters")
def test_air_mass_clusters_converge_with_low_inertia(result, data_dir):
    channels = ["o3_teco", "rh_liq", "ch4_drymole"]
    flags = (
        run_statement("stratospheric_flags", data_dir)
        .to_pandas()
        .dropna(subset=channels)
    )
    values = flags.sort_values(CLOCK_KEYS)[channels].values
    actual = result.to_pandas().sort_values(CLOCK_KEYS)
    points = actual[["z_o3", "z_rh", "z_ch4"]].values
    labels = actual.cluster_no.values - 1
    np.testing.assert_allclose(
        points, (values - values.mean(0)) / values.std(0), atol=1e-9
    )

    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert np.square(
        points - centroids[labels]
    ).sum() <= 1.02 * brute_force.min_kmeans_inertia(points, 4)


@parametrize_job("air_mass_classifier")
def test_classifier_meets_accuracy_threshold_on_held_out_flights(result, data_dir):
    conn = connect_duckdb(data_dir)
    conn.register("merged", run_statement("campaign_merge", data_dir))
    expected_labels = conn.sql(
        """SELECT m.flight_id, ts, if(count(DISTINCT air_mass) = 1, min(air_mass), NULL),
               m.flight_id[-1] IN ('2', '7')
           FROM merged m LEFT JOIN air_mass_labels l
               ON m.flight_id = l.flight_id AND ts BETWEEN start_ts AND end_ts
           GROUP BY 1, 2"""
    )
    assert_rows(result.drop_columns("predicted"), expected_labels.to_arrow_table())
    actual = result.to_pandas()
    assert actual.predicted.isin(actual[~actual.held_out].label.dropna()).all()
    test_set = actual[actual.held_out].dropna()
    assert (test_set.predicted == test_set.label).mean() >= 0.85


@parametrize_job("aerosol_source_factors")
def test_two_source_factors_reconstruct_aerosol_samples(result, data_dir):
    species = ["nh4", "no3", "org", "so4"]
    samples = (
        run_statement("tidy_aerosol", data_dir)
        .to_pandas()
        .dropna(subset=species)
        .sort_values(CLOCK_KEYS)
    )
    contributions = (
        result.to_pandas()
        .sort_values([*CLOCK_KEYS, "factor"])[species]
        .values.reshape(-1, 2, 4)
    )
    brute_force.assert_good_factorisation(
        samples[species].values.clip(0), contributions
    )
    assert contributions[:, 0, 2].sum() >= contributions[:, 1, 2].sum()


@parametrize_job("size_mode_fit")
def test_fitted_modes_reconstruct_scans(result, data_dir):
    fits = result.to_pandas().groupby(["path", "scan"])
    for key, bins in (
        run_statement("scan_bins", data_dir).to_pandas().groupby(["path", "scan"])
    ):
        modes = fits.get_group(key)
        if bins.n.max() <= 0:
            assert modes.n_modes.tolist() == [0]
            continue
        centres, widths = np.log10(modes[["diameter_nm", "geometric_sd"]].values.T)
        z = ((bins.low + bins.high).values[:, None] / 2 - centres) / widths
        curve = np.exp(-z * z / 2) @ (modes.number / widths / np.sqrt(2 * np.pi))
        error = np.linalg.norm(bins.n - curve) / np.linalg.norm(bins.n)
        assert modes.relative_error.iloc[0] == pytest.approx(error, abs=1e-9)
        assert error < 0.2 or bins.n.min() < 0


@parametrize_job("map_layers")
def test_map_layers_include_all_geometries(result, data_dir):
    geometries = result.to_pandas()
    point_counts = (
        (geometries.wkt.str.count(",") + 1).groupby(geometries.layer).sum().to_dict()
    )
    canisters = run_statement("canister_merge", data_dir).to_pandas()
    assert point_counts == {
        "region": len(connect_duckdb(data_dir).sql("FROM region_vertices").fetchall()),
        "altitude_track": run_statement("tracks_by_altitude", data_dir)
        .to_pandas()
        .lons.map(len)
        .sum(),
        "region_track": run_statement("tracks_by_region", data_dir)
        .to_pandas()
        .n_points.sum(),
        "canister": len(canisters.dropna(subset=["lon_gin", "lat_gin"])),
    }
    assert not geometries.duplicated(["layer", "flight_id", "day", "feature"]).any()

import math
import random

from cartlake.operators.nearest import nearest_sites
from tests.comparing import assert_rows_equal

PLACES_SCHEMA = "place int, latitude double, longitude double"
SITES_SCHEMA = "site string, weight long, latitude double, longitude double"


def haversine_km(a, b):
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlng = math.sin((lng_b - lng_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlng**2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(abs(haversine))))


def assert_matches_brute_force(spark, places, sites, **options):
    places = [(i, *coords) for i, coords in enumerate(places)]
    sites = [(f"s{i}", 1 + i % 3, *coords) for i, coords in enumerate(sites)]
    expected = []
    for place, *coords in places:
        distances = [
            (haversine_km(coords, site_coords), site, weight)
            for site, weight, *site_coords in sites
        ]
        km, site, _ = min(distances)
        expected.append(
            (place, site, km, sum(weight for km, _, weight in distances if km <= 50))
        )
    result_df = nearest_sites(
        spark.createDataFrame(places, PLACES_SCHEMA),
        spark.createDataFrame(sites, SITES_SCHEMA),
        50,
        **options,
    )
    assert_rows_equal(result_df, expected)


def test_matches_brute_force_for_dense_clusters_pole_and_antimeridian(spark):
    rng = random.Random(0)

    def sample_points(count):
        clusters = [
            (-23.5, -46.6, 0.3),
            (-23.5, -46.6, 0.001),
            (89.8, 10.0, 0.1),
            (5.0, 180.0, 0.4),
            (0.0, 0.0, 40.0),
        ]
        return [
            (rng.gauss(lat, sigma), rng.gauss(lng, sigma))
            for lat, lng, sigma in clusters
            for _ in range(count)
        ]

    shared_points = [(0.0, 0.0), (90.0, 0.0), (-131.5, -38.9)]
    assert_matches_brute_force(
        spark,
        sample_points(40) + shared_points,
        sample_points(80) + shared_points * 2,
        crowded=8,
    )


def test_finds_single_site_near_antipode(spark):
    assert_matches_brute_force(spark, [(10.0, 20.0)], [(-10.5, -160.0)])


def test_returns_no_rows_without_sites(spark):
    places_df = spark.createDataFrame([(1, 0.0, 0.0)], PLACES_SCHEMA)
    assert (
        nearest_sites(places_df, spark.createDataFrame([], SITES_SCHEMA), 50).collect()
        == []
    )

"""The exponential-power law, its noisy version, and the normal quantile column."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecastpool.functions import exppower
from forecastpool.functions.exppower import ExpPower, noisy_cdf, noisy_quantile
from forecastpool.functions.probit import normal_quantile

# Values found by numerical integration of the density; tolerance 1e-4.
KNOWN = [
    (2.0, 0.39894, 0.84134, -1.28155, 0.1, -1.34410, -2.43989),
    (4.25, 0.39110, 0.87465, -1.08594, 0.05, -1.11921, -1.73091),
    (16.0, 0.43454, 0.93296, -0.92143, 0.004, -0.92217, -1.19549),
]


@pytest.mark.parametrize("k,f0,F1,q01,v,g01,g001", KNOWN)
def test_known_values(k, f0, F1, q01, v, g01, g001):
    law = ExpPower(k)
    assert law.pdf(np.array([0.0]))[0] == pytest.approx(f0, abs=1e-4)
    assert law.cdf(np.array([1.0]))[0] == pytest.approx(F1, abs=1e-4)
    assert law.quantile(np.array([0.1]))[0] == pytest.approx(q01, abs=1e-4)
    assert noisy_quantile(k, v, np.array([0.1]))[0] == pytest.approx(g01, abs=1e-4)
    assert noisy_quantile(k, v, np.array([0.01]))[0] == pytest.approx(g001, abs=1e-4)


def test_power_two_is_normal():
    nd = NormalDist()
    p = np.linspace(0.001, 0.999, 997)
    assert ExpPower(2).quantile(p) == pytest.approx([nd.inv_cdf(x) for x in p], abs=1e-12)
    for v in (0.05, 0.3):
        scaled = np.sqrt(1 + v) * np.array([nd.inv_cdf(x) for x in p])
        assert noisy_quantile(2.0, v, p) == pytest.approx(scaled, abs=2e-6)


@settings(max_examples=60, deadline=None)
@given(
    k=st.floats(1.0, 20.0),
    v=st.sampled_from([0.0, 0.004, 0.05, 0.2]),
    p=st.floats(1e-4, 1 - 1e-4),
)
def test_round_trip_and_symmetry(k, v, p):
    x = noisy_quantile(k, v, np.array([p, 1 - p, 0.5]))
    assert noisy_cdf(k, v, x[:1])[0] == pytest.approx(p, abs=1e-9)
    assert x[0] == pytest.approx(-x[1], abs=1e-6)
    assert x[2] == pytest.approx(0.0, abs=1e-9)


def test_monotone():
    p = np.linspace(0.0005, 0.9995, 4001)
    for k in (1.0, 4.25, 16.0):
        for v in (0.0, 0.05):
            assert np.all(np.diff(noisy_quantile(k, v, p)) > 0)


def test_far_tail_stays_finite():
    log_mu, log_rest = ExpPower(16).log_cdf_pair(np.array([3.0, -3.0]))
    assert np.all(np.isfinite(log_mu)) and np.all(np.isfinite(log_rest))
    assert log_rest[0] < -1e5 and log_mu[0] == pytest.approx(0.0)


def test_normal_quantile_column(spark):
    nd = NormalDist()
    ps = [1e-12, 1e-6, 0.001, 0.02, 0.1, 0.3, 0.425, 0.5, 0.575, 0.9, 0.999, 1 - 1e-9]
    df = spark.createDataFrame([(p,) for p in ps] + [(0.0,), (1.0,), (None,)], "p double")
    got = [r[0] for r in df.select(normal_quantile(F.col("p"))).collect()]
    assert got[: len(ps)] == pytest.approx([nd.inv_cdf(p) for p in ps], rel=1e-13, abs=1e-13)
    assert got[len(ps):] == [None, None, None]


def test_noisy_quantiles_go_on_beyond_the_table():
    # For power 2 the sum of both laws is a normal law, whose quantiles are known.
    p = np.array([1e-300, 1e-100, 1e-30, 1e-12, 1e-9])
    assert noisy_quantile(2.0, 0.21, p) == pytest.approx(1.1 * ExpPower(2.0).quantile(p), rel=1e-4)
    far = noisy_quantile(4.25, 0.05, np.array([1e-200, 1e-50, 1e-18, 0.9999e-10, 1.0001e-10, 1e-5]))
    assert np.all(np.diff(far) > 0) and far[4] - far[3] < 1e-4


@pytest.mark.parametrize("k", [1.5, 2.0, 2.25, 4.25, 20.0])
def test_link_of_fits_equals_the_law(k):
    law = ExpPower(k)
    x = np.concatenate([np.linspace(-6.0, 6.0, 5001), [-1e-9, 0.0, 1e-9, 8.0, -8.0]])
    log_mu, log_rest = law.log_cdf_pair(x)
    want = log_mu, log_rest, np.exp(law.log_pdf(x) - log_mu), np.exp(law.log_pdf(x) - log_rest)
    for got, exact in zip(law.link(x), want):
        assert got == pytest.approx(exact, rel=1e-8, abs=1e-11)


def test_tables_of_earlier_variances_are_dropped():
    for v in np.linspace(0.01, 0.2, 100):
        noisy_quantile(4.25, v, np.array([0.3]))
    assert exppower.noisy_table.cache_info().currsize + exppower._inverse_table.cache_info().currsize < 100

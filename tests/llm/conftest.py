from hypothesis import HealthCheck, settings

# Disable timing checks: the first call loads Arrow's kernels, and Spark may compete for CPU.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")

"""Data quality: source checks, the 110 model rules, quarantine and column profiling."""

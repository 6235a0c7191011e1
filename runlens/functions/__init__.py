"""Column expressions shared by the jobs: rounding, percent change, fingerprints, tiers, time parsing."""

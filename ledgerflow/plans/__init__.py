"""Multi-step jobs: the daily load, audit and settlement, and publishing a run."""

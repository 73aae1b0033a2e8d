"""Multi-step jobs: the delay job, the daily refresh, walk-forward evaluation."""

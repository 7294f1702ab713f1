"""DataFrame -> DataFrame operators: deduplication, fits, filling, profiles and outcome breakdowns."""

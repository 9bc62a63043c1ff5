"""The four nightly reports and their backfill."""

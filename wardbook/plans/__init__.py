"""The named jobs: reports, audits, load jobs, snapshots and estimates."""

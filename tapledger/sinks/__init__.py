"""Writers for reports, snapshots, messages and incrementally updated tables. All can be rerun safely."""

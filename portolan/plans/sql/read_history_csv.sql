SELECT * FROM portal_snapshots
